"""Lookups that resolve natural keys to catalog ids.

Tool and term names are matched in lowercase. Repository names also have non-breaking spaces
normalized, and accessions are matched exactly. Whitespace is never trimmed. A key that is
duplicated in the catalog resolves to its lowest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import normalize_name, strip_non_ascii
from shelfmark.operators.joins import lookup, min_id_per_key, anti_join
from shelfmark.storage.catalog import Catalog


def build_tool_lookup(tools_df: DataFrame) -> DataFrame:
    """Build a lookup from lowercase `tool_name` to `tool_fk`."""
    return min_id_per_key(tools_df, F.lower("tool_name").alias("tool_name"), "tool_fk")


def build_dataset_lookup(datasets_df: DataFrame) -> DataFrame:
    """Build a lookup from `dataset_accession` to `dataset_fk`."""
    return min_id_per_key(datasets_df, F.col("dataset_accession"), "dataset_fk")


def get_datasets_with_aliases(catalog: Catalog) -> DataFrame:
    """Return each dataset `id` with its own `dataset_accession` and any merged into it."""
    datasets_df = catalog.read("dataset").select("id", "dataset_accession")
    aliases_df = anti_join(
        catalog.read("dataset_alias"), datasets_df, "dataset_accession"
    )
    resolved_df = lookup(
        aliases_df, datasets_df.toDF("id", "merged_into"), "merged_into", "inner"
    )
    return datasets_df.union(resolved_df.select(datasets_df.columns))


def build_term_lookup(terms_df: DataFrame) -> DataFrame:
    """Build a lookup from lowercase `term_name` to `term_fk`."""
    return min_id_per_key(terms_df, F.lower("term_name").alias("term_name"), "term_fk")


def build_repository_lookup(repositories_df: DataFrame) -> DataFrame:
    """Build a lookup from normalized `repository_name` to `repository_fk`, skipping empty names."""
    join_key = normalize_name("repository_name").alias("repository_name")
    return min_id_per_key(
        repositories_df.where(F.col("repository_name") != ""), join_key, "repository_fk"
    )


def term_name(metadata_key: Column) -> Column:
    """Normalize a submitted metadata key to its term name."""
    return F.lower(strip_non_ascii(metadata_key))


def with_tool_keys(df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Lowercase `tool_name` and add `tool_fk`, which is null for an unknown tool."""
    return lookup(
        df.withColumn("tool_name", F.lower("tool_name")),
        build_tool_lookup(tools_df),
        "tool_name",
    )


def with_dataset_keys(df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Add `dataset_fk`, which is null for an unknown accession."""
    return lookup(df, build_dataset_lookup(datasets_df), "dataset_accession")


def with_term_names(metadata_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Add lowercase `term_name` to the metadata, dropping rows without a named term."""
    term_names_df = terms_df.select(
        F.col("id").alias("term_fk"), F.lower("term_name").alias("term_name")
    )
    return lookup(metadata_df, term_names_df.dropna(), "term_fk", "inner")
