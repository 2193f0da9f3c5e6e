"""Joins that resolve natural and foreign keys against a dimension table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.selection import filter_not_null

_BITMAP_WORDS = 2**19


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a dimension table. Null keys never match.

    Spark broadcasts a small dimension and otherwise splits the skewed partition across tasks. It
    skips this skew-join optimization when the join shares its partitioning with an aggregation on
    the same key, which is how most dimensions are built. A null-safe comparison partitions on
    expressions other than the bare key, so the optimization always remains available.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    right_df = filter_not_null(dimension, *keys).withColumnsRenamed(key_aliases)
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(right_df, condition, how).drop(*key_aliases.values())


def semi_join(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose join key exists in `dimension`."""
    return lookup(rows, dimension.select(on), on, "left_semi")


def approximate_semi_join(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `dimension`, plus false positives from hash collisions.

    `rows` is never shuffled: the dimension, regardless of its size, is broadcast as a bitmap with
    at most 4 MB of bits. The key must have the same type on both sides.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = dimension.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    condition = [word_index == F.col("_word"), bit_mask.bitwiseAND(F.col("_bits")) != 0]
    return rows.join(F.broadcast(bitmap), condition, "left_semi")


def anti_join(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is not in `dimension`, including rows with a null key."""
    return lookup(rows, dimension.select(on), on, "left_anti")


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the `key` column."""
    return filter_not_null(rows, key).select(key).distinct()


def missing_keys(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of `rows` that are missing from `dimension`."""
    return distinct_keys(rows, key).join(
        distinct_keys(dimension, key), key, "left_anti"
    )


def min_id_per_key(table: DataFrame, key: Column, name: str) -> DataFrame:
    """Return one row per natural key, with its minimum `id` in the column `name`.

    Joining to the result cannot fan out, even if `table` contains duplicate keys.
    """
    return table.groupBy(key).agg(F.min("id").alias(name))


def join_foreign_key(
    rows: DataFrame, key: str, table: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add `columns` by joining the foreign key to `table.id`. Unmatched rows get nulls."""
    return lookup(rows, table.select(F.col("id").alias(key), *columns), key)
