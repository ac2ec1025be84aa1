"""Operators that turn a table of documents into training data for language models.

All operators follow the input contract defined in `corpus`. Nothing outside this package depends on it.
"""
