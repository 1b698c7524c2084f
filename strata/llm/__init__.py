"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
data folder.  Nothing outside this subpackage imports it.
"""
