"""Write-audit-publish: stage and audit a batch of rows before making it visible to readers."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.errors import CatalogError
from shelfmark.operators.selection import union_by_name
from shelfmark.runtime import run_concurrently
from shelfmark.schemas import CATALOG_TABLES
from shelfmark.storage.catalog import Catalog, TableChange, conform_to_schema
from shelfmark.storage.exports import read_export, write_tsv
from shelfmark.storage.folders import OwnedFolder

# Tables whose new rows are also exported as TSV for curator review.
AUDITED_TABLES = ("dataset", "term", "canned_analysis", "canned_analysis_metadata")

# A batch's keys and ids are valid only if these tables have not changed since it was planned.
_KEYED_TABLES = ("tool", "repository", "dataset", "term", "canned_analysis")
_IN_PROGRESS_MARKER = "publishing"


class Batch:
    """A named set of appends to a catalog. State is persisted, so any process can resume it."""

    def __init__(self, catalog: Catalog, batch_id: str) -> None:
        self.catalog = catalog
        self.batch_id = batch_id
        self._key = f"batch/{batch_id}"
        self._own_folder: OwnedFolder | None = None

    @property
    def state(self) -> str:
        """The batch state: `unknown`, `staged`, `publishing` or `published`."""
        record = self.catalog.mark(self._key)
        if record is None:
            return "unknown"
        if not record["pending"]:
            return "published"
        return (
            "publishing"
            if self.catalog.mark(_IN_PROGRESS_MARKER) == self.batch_id
            else "staged"
        )

    @property
    def audit_folder(self) -> str:
        """The folder containing one TSV export per audited table."""
        return f"{self._record()['folder']}/audit"

    def rows(self, table: str) -> DataFrame:
        """Read the rows that this batch appends to `table`."""
        reader = self.catalog.spark.read.schema(self.catalog.schema(table))
        return reader.parquet(f"{self._record()['folder']}/{table}")

    def stage(
        self, plan: Callable[[], Mapping[str, DataFrame]], audit: bool = True
    ) -> "Batch":
        """Stage the rows that `plan` returns per table, parent tables first.

        If `audit` is set, the audited tables are also exported as TSV. A batch that is already
        staged or published is not replanned, because the plan would give different results against
        a catalog that already contains part of the batch.
        """
        if self.state != "unknown":
            return self
        self._refuse_while_another_publishes()
        spark = self.catalog.spark
        revisions = {table: self.catalog.revision(table) for table in _KEYED_TABLES}
        rows_by_table = plan()
        folder = self._own_folder = OwnedFolder(
            spark, f"{self.catalog.root}/data", "batch"
        )

        def stage_table(table: str) -> None:
            schema = self.catalog.schema(table)
            path = f"{folder.path}/{table}"
            conform_to_schema(rows_by_table[table], schema).write.parquet(path)
            if audit and table in AUDITED_TABLES:
                write_tsv(
                    spark.read.schema(schema).parquet(path),
                    f"{folder.path}/audit/{table}",
                )

        run_concurrently(
            spark, [partial(stage_table, table) for table in rows_by_table]
        )
        record = {
            "folder": folder.path,
            "pending": list(rows_by_table),
            "revisions": revisions,
        }
        self.catalog.commit(marks={self._key: record})
        return self

    def publish(self, through: str | None = None) -> None:
        """Publish the staged tables one at a time, parents first, to keep referential integrity.

        Stops after the table named by `through`. Calling it again, from any process, publishes
        only the remaining tables. No data is copied.
        """
        record = self._record()
        pending = list(record["pending"])
        revisions = dict(record["revisions"])
        if not pending or (through is not None and through not in pending):
            return
        self._refuse_while_another_publishes()
        if changed_tables := [
            name for name in revisions if self.catalog.revision(name) != revisions[name]
        ]:
            raise CatalogError(
                f"{', '.join(changed_tables)} changed after batch {self.batch_id} was staged, so its keys "
                "no longer hold. Discard it and stage it again."
            )
        for table in record["pending"]:
            pending.remove(table)
            if table in revisions:
                revisions[table] += 1
            progress = {
                **record,
                "pending": pending,
                "revisions": revisions if pending else {},
            }
            self.catalog.commit(
                TableChange(
                    table, f"{record['folder']}/{table}", self.catalog.schema(table)
                ),
                marks={
                    self._key: progress,
                    _IN_PROGRESS_MARKER: self.batch_id if pending else None,
                },
            )
            if table == through:
                return

    def discard(self) -> str | None:
        """Discard the unpublished part of the batch and release its batch id.

        Staged files and exports are deleted only if this instance wrote them and none is in use.
        A path read from persisted state is never deleted: if another run wrote the files, their
        now unreferenced folder is returned instead.
        """
        state, record = self.state, self._record()
        if state == "published":
            raise CatalogError(
                f"Batch {self.batch_id} is published and cannot be discarded."
            )
        markers_to_clear = (
            [self._key, _IN_PROGRESS_MARKER] if state == "publishing" else [self._key]
        )
        self.catalog.commit(marks=dict.fromkeys(markers_to_clear))
        if state != "staged":
            return None
        if self._own_folder is None or self._own_folder.path != record["folder"]:
            return record["folder"]
        self._own_folder.remove()
        return None

    def _record(self) -> dict:
        record = self.catalog.mark(self._key)
        if record is None:
            raise CatalogError(f"No batch {self.batch_id} is staged.")
        return record

    def _refuse_while_another_publishes(self) -> None:
        active_batch_id = self.catalog.mark(_IN_PROGRESS_MARKER)
        if active_batch_id not in (None, self.batch_id):
            raise CatalogError(
                f"Batch {active_batch_id} is half published; finish it first."
            )


def resume_interrupted_publish(catalog: Catalog) -> None:
    """Finish publishing the partially published batch, if there is one."""
    if (batch_id := catalog.mark(_IN_PROGRESS_MARKER)) is not None:
        Batch(catalog, batch_id).publish()


def summarize_audit(spark: SparkSession, audit_folder: str) -> DataFrame:
    """Return the row count and id range of each table's audit export."""

    def summarize_table(table: str) -> DataFrame:
        export_df = read_export(spark, f"{audit_folder}/{table}", CATALOG_TABLES[table])
        id_col = F.col("id") if "id" in export_df.columns else F.lit(None).cast("long")
        return export_df.select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(id_col).alias("first_id"),
            F.max(id_col).alias("last_id"),
        )

    return union_by_name(map(summarize_table, AUDITED_TABLES))
