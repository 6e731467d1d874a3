"""Reusable transformations for building reports. Each takes DataFrames and returns a DataFrame."""
