"""Operators that prepare large text collections for training language models.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to
the staged text tables. Nothing else in the library depends on this subpackage.
"""
