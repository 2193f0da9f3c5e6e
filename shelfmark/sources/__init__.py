"""Readers that parse files, web pages and API responses into DataFrames."""
