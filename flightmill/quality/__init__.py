"""Data quality checks for delivered files, records and published outputs."""
