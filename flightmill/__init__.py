"""Load, validate, maintain and analyse flight records with PySpark."""
