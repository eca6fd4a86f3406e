"""Data sources and sinks: Parquet folders, JSON Lines files and databases."""
