"""Gapless row numbers without a single-partition window."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup
from shelfmark.runtime import run_concurrently, materialize, materialize_and_measure

Materializer = Callable[[DataFrame], DataFrame]


def assign_sequential_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "id",
    start: int = 1,
    store: Materializer = materialize,
) -> DataFrame:
    """Number the rows `start`, `start + 1`, ... by `order_by`, which must be a total order.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of all
    preceding partitions. Only one count per partition is collected. `store` materializes the
    partitions because their boundaries are sampled; this also keeps ids stable on executor loss.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = store(df.orderBy(*order_by).withColumns(position_cols))
    row_id = F.col("_place") + _partition_offset(sorted_df) + start
    return sorted_df.withColumn(output_col, row_id).drop("_range", "_place")


def _partition_offset(sorted_df: DataFrame) -> Column:
    """Return the offset that turns `_place`, consecutive per partition, into a 0-based index."""
    if not sorted_df.inputFiles() and sorted_df.rdd.getNumPartitions() <= 1:
        return F.lit(0)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, min_position, row_count in partition_stats:
        offsets[partition_id] = rows_before - min_position
        rows_before += row_count
    return F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]


def row_number_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 0. Unlike a window, this spreads large groups across tasks."""
    numbered = assign_sequential_ids(df, [group_col, *order_by], output_col)
    group_offsets = materialize_and_measure(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    ).join_side
    renumbered = lookup(numbered, group_offsets, group_col).withColumn(
        output_col, F.col(output_col) - F.col("_first")
    )
    return renumbered.drop("_first")


def get_max_value(table: DataFrame, column: str = "id") -> int:
    """Return the maximum value of a column, or 0 if it has no non-null values."""
    return table.agg(F.max(column)).first()[0] or 0


def assign_next_ids(
    df: DataFrame,
    table: DataFrame,
    order_by: Sequence[Column | str],
    store: Materializer = materialize,
) -> DataFrame:
    """Assign sequential ids starting after the maximum `id` in `table`."""
    steps = [
        lambda: assign_sequential_ids(df, order_by, store=store),
        lambda: get_max_value(table),
    ]
    numbered, max_id = run_concurrently(df.sparkSession, steps)
    return numbered.withColumn("id", F.col("id") + max_id)
