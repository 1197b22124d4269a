"""Data sources and sinks: drop folders, Parquet tables and SQL databases."""
