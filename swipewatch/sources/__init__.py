"""Data sources: Parquet tables, CSV files, a message topic, and tables replayed as streams."""
