"""Sensor analytics for power plants on Spark: from raw files to tables, streaming metrics and status models."""

__version__ = "0.1.0"
