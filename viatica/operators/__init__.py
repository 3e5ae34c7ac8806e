"""Domain-agnostic DataFrame transformations, parameterized by column name.

All are designed for skewed data, where a single key may account for a third of the rows.
"""
