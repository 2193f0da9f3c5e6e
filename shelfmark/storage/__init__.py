"""Output storage: the Parquet catalog, TSV exports and relational databases."""
