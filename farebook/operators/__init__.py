"""Operators over DataFrames and stored tables, parameterised by keys and columns."""
