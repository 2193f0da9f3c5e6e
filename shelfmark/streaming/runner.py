"""Run streaming queries that write to a catalog with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.storage.catalog import Catalog, TableChange

BatchHandler = Callable[[DataFrame, int], Sequence[TableChange]]

BYTES_PER_BATCH = 64 * 1024**3
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files under `folder`, including subfolders.

    A backlog is split into micro-batches on file boundaries, so rows that must be processed
    together should be written to the same file.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=bytes_per_batch,
    )
    return reader.parquet(folder)


def run_stream(
    catalog: Catalog,
    name: str,
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Commit the changes that `batch_handler` returns for each micro-batch.

    The batch ID is committed atomically with the changes, so a batch that Spark replays after a
    failure is not applied twice.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if catalog.mark(progress_key) == batch_id:
            # Force evaluation: a stateful query only saves its state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            catalog.commit(
                *batch_handler(batch_df, batch_id), marks={progress_key: batch_id}
            )

    run_batches(catalog, name, stream_df, commit_batch, every, output_mode)


def run_batches(
    catalog: Catalog,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch, checkpointing under `name` in the catalog root.

    By default, returns once all available data is processed. If `every` is a trigger interval such
    as `"5 minutes"`, runs until interrupted or stopped through `spark.streams`.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{catalog.root}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
