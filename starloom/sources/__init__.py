"""I/O for CSV files, published Parquet tables and shared scratch storage."""
