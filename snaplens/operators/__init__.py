"""Transformations from DataFrames and panels to DataFrames. None of them reads an input or writes an output."""
