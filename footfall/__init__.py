"""Footfall: a warehouse for web events, built from PySpark jobs over Parquet tables."""

__version__ = "0.1.0"
