"""Column functions that accept columns or column names, like ``pyspark.sql.functions``."""
