"""Reading and writing files: input tables, CSV exports, plain Parquet and shared scratch space."""
