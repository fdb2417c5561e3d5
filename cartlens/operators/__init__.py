"""Relational operators of the basket analysis, DataFrame to DataFrame."""
