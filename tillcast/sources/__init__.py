"""Reading and writing: CSV folders, Parquet tables, watched folders and shared scratch space."""
