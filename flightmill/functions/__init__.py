"""Column expressions for dates, clock times and whole rows."""
