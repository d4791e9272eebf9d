"""Versioned Parquet tables and the Spark jobs that modify them."""
