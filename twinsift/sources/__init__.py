"""Declared schemas, Parquet table directories and the medallion catalog that jobs write to."""
