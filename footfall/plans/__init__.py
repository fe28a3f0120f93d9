"""Warehouse transformations, as functions from DataFrames to DataFrames."""
