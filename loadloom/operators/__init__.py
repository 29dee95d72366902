"""Operators: DataFrame transformations that are independent of file I/O and storage layout."""
