"""I/O for Parquet tables, the price store, scratch space and databases."""
