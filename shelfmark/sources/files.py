"""Distributed listing and reading of files into DataFrames.

Spark's file sources list a directory in a single process and skip empty files and names starting
with `_` or `.`. Loads must account for every file, so this module lists and reads on the executors.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.functions.paths import base_name
from shelfmark.operators.selection import union_by_name
from shelfmark.runtime import materialize_with_aggregates
from shelfmark.sources import file_tasks
from shelfmark.storage.folders import Folder

# Size limit for non-splittable formats: roughly the maximum size of a single Spark value.
MAX_VALUE_BYTES = 2_000_000_000

_TASK_BYTES = 64 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024


class FileSet(NamedTuple):
    """Files at any depth under `folder` whose base name matches `names`, with `*` as a wildcard."""

    folder: str
    names: str = "*"

    def fits_name(self, path: Column | str) -> Column:
        """Check whether the path's base name matches the `names` pattern."""
        name_pattern = ".*".join(map(re.escape, self.names.split("*")))
        return base_name(path).rlike(rf"(?s)^{name_pattern}\z")

    def contains(self, path: Column) -> Column:
        """Check whether a path, relative to the input root, belongs to this file set."""
        return path.startswith(f"{self.folder}/") & self.fits_name(path)


# Directory layout under the input root.
TOOL_WORKBOOKS = FileSet("tools")
REPOSITORY_WORKBOOKS = FileSet("repositories")
INDEX_PAGES = FileSet("pages")
SCRIPT_WORKBOOKS = FileSet("scripts")
ANALYSIS_FILES = FileSet("analyses")
SOURCE_DATASET_FILES = FileSet("datasets", "*-datasets.txt")
APPROVED_DATASET_FILES = FileSet("datasets", "datasets.txt")
PROCESSED_FILES = FileSet("processed")
CALENDAR_FILES = FileSet("featured")


class Listing(NamedTuple):
    """Files under the `root` URI, each with its relative `path`, `size` and `modified` time."""

    root: str
    files: DataFrame
    tasks: int

    def where(self, condition: Column) -> "Listing":
        """Return a listing of the files that satisfy `condition`."""
        return self._replace(files=self.files.where(condition))

    def contents(self, max_bytes: int = MAX_VALUE_BYTES) -> DataFrame:
        """Return each file's `path` and `content`, or an `error` if it exceeds `max_bytes`."""
        read_fn = partial(file_tasks.read_whole, max_bytes=max_bytes)
        partitioned_df = self.files.repartition(self.tasks, "path")
        return _run_on_executors(
            partitioned_df, self.root, read_fn, file_tasks.CHUNK_SCHEMA
        ).drop("piece")

    def line_pieces(self, piece_bytes: int) -> DataFrame:
        """Read files in line-aligned chunks: `path`, `piece` index, and `content` or `error`."""
        last_index = F.floor(F.col("size") / piece_bytes)
        chunk_indices = F.sequence(
            F.lit(0), F.when(is_compressed(), 0).otherwise(last_index)
        )
        chunks_df = self.files.select("path", F.explode(chunk_indices).alias("piece"))
        read_fn = partial(file_tasks.read_lines, piece_bytes=piece_bytes)
        partitioned_df = chunks_df.repartition(self.tasks, "path", "piece")
        return _run_on_executors(
            partitioned_df, self.root, read_fn, file_tasks.CHUNK_SCHEMA
        )

    def fingerprint(self) -> int:
        """Hash file metadata to detect added, removed or modified files without opening them."""
        return (
            self.files.agg(F.bit_xor(F.xxhash64("path", "size", "modified"))).first()[0]
            or 0
        )


def is_compressed() -> Column:
    """Check whether the `path` column has a gzip extension."""
    return F.col("path").endswith(file_tasks.COMPRESSED_SUFFIX)


def list_files(spark: SparkSession, root: str, file_set: FileSet) -> Listing:
    """List all files in the set, excluding Spark marker files and `.inprogress` files.

    The file set's directory may be missing. A missing root is more likely a typo, so it raises.
    """
    uri = resolve_root_uri(spark, root)
    top_dir_df = spark.range(1, numPartitions=1).select(
        F.lit(file_set.folder).alias("path")
    )
    return list_remaining_folders(
        _run_on_executors(top_dir_df, uri, file_tasks.walk, file_tasks.ENTRY_SCHEMA),
        uri,
        file_set,
    )


def list_remaining_folders(
    entries_df: DataFrame, root: str, file_set: FileSet
) -> Listing:
    """Complete a partial listing by walking its unlisted directories in parallel."""
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    is_folder = F.col("size").isNull()
    aggregates = F.count_if(is_folder), F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    file_dfs, total_cost_bytes = [], 0
    while True:
        filtered_df = entries_df.where(is_folder | file_set.fits_name("path"))
        materialized_df, (folder_count, cost_bytes) = materialize_with_aggregates(
            filtered_df, *aggregates
        )
        file_dfs.append(materialized_df.where(~is_folder))
        total_cost_bytes += cost_bytes or 0
        if not folder_count:
            return Listing(
                root,
                union_by_name(file_dfs),
                max(parallelism, total_cost_bytes // _TASK_BYTES),
            )
        pending_df = materialized_df.where(is_folder).repartition(
            min(parallelism, folder_count), "path"
        )
        entries_df = _run_on_executors(
            pending_df, root, file_tasks.walk, file_tasks.ENTRY_SCHEMA
        )


def resolve_root_uri(spark: SparkSession, root: str) -> str:
    """Return the fully qualified URI of `root`, raising `FileNotFoundError` if it is missing."""
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(folder.path)
    return folder.path


def _run_on_executors(
    df: DataFrame,
    root: str,
    task_fn: Callable[[fs.FileSystem, Iterable[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        return file_tasks.to_arrow_batches(
            task_fn(file_tasks.open_root(root), input_rows), schema
        )

    return df.mapInArrow(process_partition, from_arrow_schema(schema))
