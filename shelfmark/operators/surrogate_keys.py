"""Bulk get-or-create of surrogate keys for natural keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import min_id_per_key
from shelfmark.operators.numbering import assign_sequential_ids, get_max_value
from shelfmark.runtime import run_concurrently, materialize_and_measure


class ResolvedKeys(NamedTuple):
    """`ids` holds all input rows with an `id` and a `created` flag; `created` holds only new rows.

    `ids` has a broadcast hint if it is small, which depends on the input size, not the table size.
    """

    ids: DataFrame
    created: DataFrame


def get_or_create_ids(
    df: DataFrame, key: str, table: DataFrame, table_key: Column
) -> ResolvedKeys:
    """Resolve each row of `df` to an id in `table`. `key` must be unique in `df`.

    Existing keys get the minimum id with a matching `table_key`. New keys get sequential ids after
    the table's maximum, in key order. The caller is responsible for writing the new rows.
    """
    existing_ids = min_id_per_key(table, table_key.alias(key), "id")
    joined, max_id = run_concurrently(
        df.sparkSession,
        [
            lambda: materialize_and_measure(df.join(existing_ids, key, "left")),
            lambda: get_max_value(table),
        ],
    )
    is_new = F.col("id").isNull()
    flagged = joined.rows.withColumn("created", is_new)
    new_rows = flagged.where(is_new)
    created = assign_sequential_ids(
        new_rows.coalesce(1) if joined.is_small else new_rows, [key], start=max_id + 1
    )
    ids = joined._replace(rows=flagged.where(~is_new).unionByName(created))
    return ResolvedKeys(ids.join_side, created.drop("created"))
