"""Data sources and sinks: Parquet tables, CSV files and message topics."""
