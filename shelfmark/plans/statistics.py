"""Catalog statistics: exact usage counts and approximations based on fixed-size sketches."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.casts import finite_number, whole_number
from shelfmark.operators.joins import join_foreign_key
from shelfmark.operators.selection import quoted_col, filter_not_null, union_by_name
from shelfmark.plans.natural_keys import with_term_names
from shelfmark.schemas import CONTENT_TABLES
from shelfmark.storage.catalog import Catalog

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Pre-aggregate into this many groups so that no task has to merge one sketch per input partition.
_SKETCH_GROUPS = 256


def compute_column_counts(catalog: Catalog, tables: Collection[str]) -> DataFrame:
    """Return each column's `data_type`, table `row_count` and non-null count (`filled_rows`)."""

    def profile_table(table: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(quoted_col(field.name)).alias("filled_rows"),
            )
            for field in catalog.schema(table)
        ]
        return (
            catalog.read(table)
            .agg(F.array(column_stats).alias("all"))
            .select(F.inline("all"))
        )

    return union_by_name(map(profile_table, tables))


def compute_key_counts(catalog: Catalog, tables: Collection[str]) -> DataFrame:
    """Count `distinct_keys` per `id` and `*_fk` column, and `dangling_rows` per foreign key."""
    column_name = F.col("column_name")
    key_values = union_by_name(
        filter_not_null(
            catalog.read(table).select(quoted_col(name).cast("string").alias("key")),
            "key",
        )
        .withColumn("table_name", F.lit(table))
        .withColumn("column_name", F.lit(name))
        for table in tables
        for name in catalog.schema(table).names
        if name == "id" or name.endswith("_fk")
    )
    key_counts = (
        key_values.groupBy(key_values.columns)
        .count()
        .withColumn("id", whole_number(F.col("key")))
    )
    primary_keys = (
        key_counts.where(column_name == "id")
        .select("table_name", "id", F.lit(True))
        .distinct()
    )
    references = key_counts.withColumn(
        "parent", F.regexp_replace(column_name, "_fk$", "")
    )
    dangling_count = F.sum(
        F.when(F.col("exists").isNull(), F.col("count")).otherwise(0)
    )
    return (
        references.join(
            primary_keys.toDF("parent", "id", "exists"), ["parent", "id"], "left"
        )
        .groupBy("table_name", column_name)
        .agg(
            F.count("*").alias("distinct_keys"),
            F.when(column_name != "id", dangling_count).alias("dangling_rows"),
        )
    )


def build_inventory(
    catalog: Catalog, tables: Collection[str] = tuple(CONTENT_TABLES)
) -> DataFrame:
    """Join `compute_column_counts` and `compute_key_counts` into a report for verifying a build."""
    column_name = F.col("column_name")
    is_foreign_key = column_name.endswith("_fk")
    zero_fill_conditions = {
        "distinct_keys": is_foreign_key | (column_name == "id"),
        "dangling_rows": is_foreign_key,
    }
    return (
        compute_column_counts(catalog, tables)
        .drop("data_type")
        .join(
            compute_key_counts(catalog, tables), ["table_name", "column_name"], "left"
        )
        .withColumns(
            {
                name: F.coalesce(name, F.when(condition, 0))
                for name, condition in zero_fill_conditions.items()
            }
        )
    )


def compute_usage_stats(analyses: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count analyses and their datasets by repository and tool, with subtotals and grand total."""
    pair_counts = analyses.groupBy("dataset_fk", "tool_fk").count()
    with_repository = join_foreign_key(
        pair_counts,
        "dataset_fk",
        datasets,
        "repository_fk",
        F.col("id").alias("dataset"),
    )
    levels = F.lit(["repository_tool", "repository", "tool", "all"])
    return (
        with_repository.cube("repository_fk", "tool_fk")
        .agg(
            levels[F.grouping_id()].alias("level"),
            F.sum("count").alias("analyses"),
            F.count_distinct("dataset").alias("datasets"),
        )
        .select("level", "repository_fk", "tool_fk", "analyses", "datasets")
    )


def estimate_tool_coverage(
    analyses: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct datasets and result URLs per tool and across all tools."""
    return (
        filter_not_null(analyses, "tool_fk")
        .rollup("tool_fk")
        .agg(
            F.when(F.grouping("tool_fk") == 1, "all").otherwise("tool").alias("level"),
            F.count("*").alias("analyses"),
            F.approx_count_distinct("dataset_fk", relative_error).alias("datasets"),
            F.approx_count_distinct("canned_analysis_url", relative_error).alias(
                "urls"
            ),
        )
        .select("level", "tool_fk", "analyses", "datasets", "urls")
    )


def find_frequent_values(
    metadata: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the (term, value) pairs that account for at least `min_share` of the non-null values.

    Builds frequent-item sketches in a single pass, without shuffling the raw values. Counts are
    accurate to within half the `tolerance`, as a fraction of all values, so a pair below
    `min_share - tolerance` is never returned.
    """
    max_items_tracked = F.lit(int(8 / tolerance))
    top_k = F.lit(int(1 / (min_share - tolerance)) + 1)
    pair_key = F.concat_ws(":", "term_fk", "value")
    sketches = (
        filter_not_null(metadata, "term_fk", "value")
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", pair_key, max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows, rather than a row with no sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    key_parts = F.split("item", ":", 2)
    return (
        merged.select(F.inline(estimates), "total_rows")
        .where(F.col("count") >= (min_share - tolerance / 2) * F.col("total_rows"))
        .select(
            key_parts[0].cast("long").alias("term_fk"),
            key_parts[1].alias("value"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def compute_numeric_distribution(
    metadata: DataFrame, terms: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of each term's numeric values."""
    numeric_values = metadata.select(
        "term_fk", finite_number(F.col("value")).alias("number")
    ).dropna()
    quantiles = F.percentile_approx("number", list(QUANTILES.values()), accuracy)
    return (
        with_term_names(numeric_values, terms)
        .groupBy("term_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("number").alias("minimum"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("number").alias("maximum"),
        )
    )
