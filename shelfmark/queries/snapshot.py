"""A point-in-time snapshot of the catalog and its pending inputs, stored as Parquet tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.plans.fetching import ArchiveReplayStub
from shelfmark.plans.ingest import get_ingested_analyses, with_added_metadata_count
from shelfmark.runtime import new_scratch_path, repartition_small_input
from shelfmark.schemas import CATALOG_TABLES, INPUT_TABLES
from shelfmark.sources.files import FileSet
from shelfmark.sources.tsv import parse_tsv_files
from shelfmark.sources.workbooks import parse_workbooks
from shelfmark.storage.catalog import Catalog

SNAPSHOT_TABLES = (
    "tool",
    "repository",
    "dataset",
    "term",
    "canned_analysis",
    "canned_analysis_metadata",
)


@dataclass(frozen=True)
class Snapshot:
    """Reader for the tables in `folder`. `tsv_file` and `workbook` hold one input file per row."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        schema = INPUT_TABLES.get(table) or CATALOG_TABLES[table]
        return self.spark.read.schema(schema).parquet(self._path(table))

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that validate the columns."""
        return self.spark.read.parquet(self._path(table))

    def tsv(self, file_set: FileSet) -> DataFrame:
        """Parse the TSV files that match `file_set` into sheets."""
        return parse_tsv_files(
            repartition_small_input(
                self["tsv_file"].where(file_set.contains(F.col("path")))
            )
        )

    def workbooks(self, file_set: FileSet) -> DataFrame:
        """Parse the workbooks that match `file_set` into sheets."""
        return parse_workbooks(
            repartition_small_input(
                self["workbook"].where(file_set.contains(F.col("path")))
            )
        )

    def catalog(self, root: str | None = None) -> Catalog:
        """Create a catalog seeded from the snapshot, sharing its files without modifying them."""
        catalog = Catalog(self.spark, root or self.output("catalog"))
        catalog.commit(
            *[catalog.adopting(name, self._path(name)) for name in SNAPSHOT_TABLES]
        )
        return catalog

    def archive(self) -> ArchiveReplayStub:
        """Return an archive stub that replays the snapshot's logged responses."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return ArchiveReplayStub(log=self["lookup_reply"], max_in_flight=parallelism)

    def ingested_since(self, catalog: Catalog) -> DataFrame:
        """Return the analyses added to `catalog` since the snapshot, with their `metadata_rows`."""
        table = "canned_analysis_metadata"
        return with_added_metadata_count(
            get_ingested_analyses(catalog), catalog.read(table), self[table]
        )

    def output(self, name: str) -> str:
        """Return a new scratch path ending in `name`, logging it so the output can be found."""
        path = f"{new_scratch_path(self.spark, 'output')}/{name}"
        logging.getLogger(__name__).info("Writing %s", path)
        return path

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
