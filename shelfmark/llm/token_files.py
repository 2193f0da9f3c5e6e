"""Write packed sequences as Parquet, or as NumPy matrices that a trainer can memory-map."""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfmark.sources.file_tasks import open_root
from shelfmark.storage.folders import Folder

_MATRIX_COLUMNS = ("input_ids", "position_ids", "cu_seqlens")
# Rows are unique and wide, so dictionary encoding does not help and large row groups waste memory.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 32 * 1024 * 1024,
}


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write `pack_documents` output to a new directory, one Parquet file per shard, and read it back."""
    sequences.write.options(**_PARQUET_OPTIONS).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def write_matrices(
    sequences: DataFrame, path: str, file_bytes: int = 1 << 27
) -> DataFrame:
    """Write `pack_documents` output as `.npy` files and return their manifest.

    Each `name` in the manifest refers to three matrices with `sequences` rows each:
    `<name>.input_ids.npy`, `<name>.position_ids.npy` and `<name>.cu_seqlens.npy`. Rows of the last
    are padded with their final value. The three files total about `file_bytes`. The manifest is
    written to the `manifest` subdirectory and committed by Spark. Each task attempt uses unique
    file names, so orphaned files from a lost executor never appear in the manifest. Empty input
    produces no `.npy` files.
    """
    spark = sequences.sparkSession
    folder = Folder(spark, path)
    root = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_root(root)
        attempt_id = uuid.uuid4().hex[:12]
        for file_index, table in enumerate(
            _group_batches_into_tables(batches, file_bytes)
        ):
            name = (
                f"{TaskContext.get().partitionId():06d}-{file_index:04d}-{attempt_id}"
            )
            for column in _MATRIX_COLUMNS:
                with filesystem.open_output_stream(f"{name}.{column}.npy") as stream:
                    np.save(stream, as_matrix(table, column))
            yield pa.record_batch({"name": [name], "sequences": [table.num_rows]})

    matrices = sequences.select("id_bytes", *_MATRIX_COLUMNS)
    manifest = matrices.mapInArrow(write_partition, "name string, sequences long")
    folder.make()
    manifest.write.parquet(f"{root}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{root}/manifest")


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Convert `input_ids`, `position_ids` or `cu_seqlens` of a table of packed rows to a matrix."""
    if not sequences.num_rows:
        return np.empty((0, 0), "<u2")
    rows = sequences[column].to_pylist()
    if column == "cu_seqlens":
        width = max(map(len, rows))
        return np.array([row + row[-1:] * (width - len(row)) for row in rows], "<i4")
    return np.frombuffer(b"".join(rows), f"<u{sequences['id_bytes'][0]}").reshape(
        len(rows), -1
    )


def _group_batches_into_tables(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
