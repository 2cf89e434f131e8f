"""Data I/O: explicit schemas, CSV and Parquet files, job outputs, stored tables and model weights."""
