"""Operators that turn a text corpus into training data for language models.

Operators take DataFrames, read only their documented columns, and treat null text as empty.
`queries` runs each operator on a directory of Parquet tables.
"""
