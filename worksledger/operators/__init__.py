"""Reusable DataFrame transformations, parameterized by keys and columns."""
