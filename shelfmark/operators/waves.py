"""Processing a table in batches, each completed and persisted before the next starts."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.runtime import new_scratch_path
from shelfmark.storage.folders import Folder


def split_into_batches(
    df: DataFrame, key: str, rows_per_batch: int
) -> Iterator[DataFrame]:
    """Yield batches of about `rows_per_batch` rows, hash-partitioned by `key`.

    Empty input yields no batches. The input is counted and then written once, with one partition
    directory per batch, so the number of reads per row does not grow with the number of batches.
    """
    spark = df.sparkSession
    num_batches = math.ceil(df.count() / rows_per_batch)
    if num_batches <= 1:
        yield from [df] * num_batches
        return
    folder = Folder(spark, new_scratch_path(spark, "waves"))
    batched_df = df.withColumn("wave", F.pmod(F.xxhash64(key), F.lit(num_batches)))
    batched_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(folder.path)
    for partition_dir in filter(
        folder.exists, (f"wave={batch_id}" for batch_id in range(num_batches))
    ):
        yield spark.read.schema(df.schema).parquet(f"{folder.path}/{partition_dir}")
