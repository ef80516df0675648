"""Transformations for the analysis pipeline. Each takes DataFrames and returns a DataFrame."""
