"""Batch jobs, implemented as functions of DataFrames and a catalog."""
