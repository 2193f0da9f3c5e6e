"""Catalog tables that support upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.operators.selection import keep_last, empty_dataframe, union_by_name
from shelfmark.schemas import LONG
from shelfmark.storage.catalog import Catalog, TableChange

UPSERTS_PER_COMPACTION = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append changed rows; reads keep the latest by `order_by`.

    Parquet cannot be updated in place, and rewriting a large table for every small change is too
    slow for streaming. Superseded rows are removed by periodic compaction instead.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    order_by: Sequence[str] = ("revision",)
    upserts_per_compaction: int = UPSERTS_PER_COMPACTION

    def history(self, catalog: Catalog) -> DataFrame:
        """Return all stored rows with their `revision`, including superseded rows."""
        if self.name in catalog.tables():
            return catalog.read(self.name)
        return empty_dataframe(catalog.spark, self._stored_schema())

    def current(self, history_df: DataFrame) -> DataFrame:
        """Return the latest row per key in `history_df`, which may be pre-filtered by key."""
        return keep_last(history_df, self.keys, self.order_by).drop("revision")

    def read(self, catalog: Catalog) -> DataFrame:
        """Return the latest row for each key."""
        return self.current(self.history(catalog))

    def upserting(self, catalog: Catalog, updates_df: DataFrame) -> TableChange:
        """Stage an upsert of `updates_df`, which must have at most one row per key."""
        catalog.create(self.name, self._stored_schema())
        versioned_df = updates_df.withColumn(
            "revision", F.lit(catalog.revision(self.name) + 1)
        )
        if len(catalog.folders(self.name)) < self.upserts_per_compaction:
            return catalog.appending(self.name, versioned_df)
        combined_df = union_by_name([self.history(catalog), versioned_df])
        return catalog.reloading(
            self.name, keep_last(combined_df, self.keys, self.order_by)
        )

    def _stored_schema(self) -> StructType:
        return StructType(self.schema.fields[:]).add("revision", LONG)
