"""Operators that turn raw documents and web pages into training data for language models.

Operators that add columns preserve all input rows, including duplicates, and overwrite existing columns with
the same name. Null text is treated as an empty string.
"""
