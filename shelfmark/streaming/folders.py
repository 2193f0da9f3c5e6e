"""A streaming source for folder listings, and exactly-once loading of new files."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.operators.joins import anti_join
from shelfmark.operators.waves import split_into_batches
from shelfmark.runtime import materialize
from shelfmark.sources.file_tasks import ENTRY_SCHEMA, to_arrow_batches, open_root, walk
from shelfmark.sources.files import (
    FileSet,
    Listing,
    resolve_root_uri,
    list_remaining_folders,
)
from shelfmark.storage.catalog import Catalog, TableChange
from shelfmark.streaming.runner import run_batches

FILES_PER_COMMIT = 100_000


class FolderListingSource(DataSource):
    """A streaming source that emits a snapshot of a folder's entries in each micro-batch."""

    def schema(self) -> StructType:
        return from_arrow_schema(ENTRY_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderStreamReader(self.options["root"], self.options["folder"])


@dataclass
class _FolderStreamReader(DataSourceStreamReader):
    root: str
    folder: str

    def initialOffset(self) -> dict:
        return {"looked_at": 0}

    def latestOffset(self) -> dict:
        return {"looked_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition({"path": self.folder})]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            walk(open_root(self.root), [partition.value]), ENTRY_SCHEMA
        )


def watch_folder(
    catalog: Catalog,
    root: str,
    files: FileSet,
    processed_table: str,
    load_files: Callable[[Listing], Sequence[TableChange]],
    every: str | None = None,
) -> None:
    """Load and commit every file whose `path` is not in `processed_table`, regardless of its age.

    The changes returned by `load_files` must add the paths to that table, so that data and
    progress are committed atomically and replays are idempotent. Modified files are not reloaded:
    write each file with an `.inprogress` suffix and then rename it, and submit corrections under
    a new name.
    """
    root_uri = resolve_root_uri(catalog.spark, root)

    def process_batch(entries_df: DataFrame, _: int) -> None:
        listing = list_remaining_folders(entries_df, root_uri, files)
        new_files_df = materialize(
            anti_join(listing.files, catalog.read(processed_table), "path")
        )
        for file_batch_df in split_into_batches(new_files_df, "path", FILES_PER_COMMIT):
            catalog.commit(*load_files(listing._replace(files=file_batch_df)))

    catalog.spark.dataSource.register(FolderListingSource)
    reader = catalog.spark.readStream.format(FolderListingSource.name())
    run_batches(
        catalog,
        processed_table,
        reader.load(root=root_uri, folder=files.folder),
        process_batch,
        every,
    )
