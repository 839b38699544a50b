"""Load, validate, clean and analyse raw CSV, JSON and Parquet data with PySpark."""
