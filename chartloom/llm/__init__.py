"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage. ``jobs`` applies each operator to a directory
of tables; the operators themselves take and return DataFrames.
"""
