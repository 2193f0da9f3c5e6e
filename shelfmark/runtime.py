"""Spark session setup, shared scratch storage, and materialization and execution helpers."""

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.storage.folders import Folder, make_unique_path

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_BYTES = 32 * 1024 * 1024
_CELL_OVERHEAD_BYTES = 16
_SPLIT_BYTES = 128 * 1024 * 1024
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the tuned `SESSION_DEFAULTS`, applying `overrides` on top."""
    config = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            Folder(spark, configured_dir).path
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return make_unique_path(get_shared_folder(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, folder_per: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. Iterative self-joins square that estimate
    repeatedly, until computing it stalls the job. Parquet also enables column pruning, row group
    skipping and partition pruning on the optional `folder_per` partition column.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=folder_per)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_aggregates(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `rows` and compute the given numeric aggregates in the same pass."""
    observed_df = rows.observe("totals", *aggregates)
    materialized_df = materialize(observed_df)
    # Read the metrics directly: `Observation` waits for a listener event a busy cluster may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return materialized_df, [metrics.get(i) for i in range(len(aggregates))]


class MeasuredFrame(NamedTuple):
    """A materialized DataFrame with its exact row count and its size in bytes."""

    rows: DataFrame
    row_count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint only if it is within the broadcast threshold."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def materialize_and_measure(rows: DataFrame) -> MeasuredFrame:
    """Materialize `rows` and compute the row count and size in the same pass.

    Spark cannot estimate the size of a derived table, so it shuffles the other side of a join
    before discovering that it could have broadcast. Measuring up front avoids that shuffle.
    """
    materialized_df, (row_count, size_bytes) = materialize_with_aggregates(
        rows, F.count("*"), F.sum(_estimate_row_bytes(rows))
    )
    return MeasuredFrame(materialized_df, row_count, size_bytes or 0)


def materialize_and_measure_subset(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, MeasuredFrame]:
    """Materialize all `rows` and measure the subset matching `condition` in the same pass."""
    aggregates = F.count_if(condition), F.sum(
        F.when(condition, _estimate_row_bytes(rows))
    )
    materialized_df, (row_count, size_bytes) = materialize_with_aggregates(
        rows, *aggregates
    )
    return materialized_df, MeasuredFrame(
        materialized_df.where(condition), row_count, size_bytes or 0
    )


def materialize_and_measure_as_table(rows: DataFrame) -> MeasuredFrame:
    """Like `materialize_and_measure`, but for iterative jobs; see `materialize_as_table`."""
    materialized_df = materialize_as_table(rows)
    row_count, size_bytes = materialized_df.agg(
        F.count("*"), F.sum(_estimate_row_bytes(rows))
    ).first()
    return MeasuredFrame(materialized_df, row_count, size_bytes or 0)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    lengths = [F.octet_length(F.col(name).cast("string")) for name in rows.columns]
    return sum(
        F.coalesce(length, F.lit(0)) + _CELL_OVERHEAD_BYTES for length in lengths
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without a scan. Use it to plan, not to bound memory."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small file-based input by its first column so that parsing uses all cores.

    An input with enough files or bytes to occupy every core is returned unchanged, so large inputs
    are never shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(rows) > parallelism * _SPLIT_BYTES
        or not 0 < len(rows.inputFiles()) < parallelism
    ):
        return rows
    return rows.repartition(parallelism, rows[0])


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB for the rest of the session, unless a limit is already set.

    Large rows would fill Spark's much bigger default batches, and both the JVM and Python retain
    the memory allocated for their largest batch. A single row over the limit is still sent whole.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool so that small jobs don't leave the cluster idle."""
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        return [
            future.result() for future in [pool.submit(step) for step in thread_targets]
        ]
