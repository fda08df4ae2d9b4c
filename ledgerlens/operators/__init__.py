"""Reusable relational operators that take DataFrames and return a DataFrame."""
