"""Send analysis files to an upload service in batches."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup, semi_join, anti_join
from shelfmark.operators.numbering import row_number_per_group
from shelfmark.operators.selection import union_by_name
from shelfmark.operators.validation import require_columns
from shelfmark.plans.screening import SUBMISSION_COLUMNS
from shelfmark.runtime import materialize, materialize_and_measure
from shelfmark.schemas import ANALYSIS_COLUMNS
from shelfmark.sources.remote import Request, Service
from shelfmark.storage.catalog import Catalog

ROWS_PER_REQUEST = 100

# Files with more rows than this are numbered across multiple tasks, at the cost of a second shuffle.
_ROWS_PER_TASK = 20_000


def build_upload_requests(
    submissions: DataFrame, batch_rows: int = ROWS_PER_REQUEST
) -> DataFrame:
    """Build one request per file and batch, with a `payload` of the form `{column: {row: cell}}`.

    Rows are numbered from 0 within each file. The `request_key` depends only on the file, the
    batch and the payload, so it is stable across retries.
    """
    rows = require_columns(submissions, SUBMISSION_COLUMNS).select(*SUBMISSION_COLUMNS)
    large_files = materialize_and_measure(
        rows.groupBy("source_file").count().where(F.col("count") > _ROWS_PER_TASK)
    )
    row_index = (
        F.row_number().over(Window.partitionBy("source_file").orderBy("row_id")) - 1
    )
    numbered_dfs = [
        anti_join(rows, large_files.join_side, "source_file").withColumn(
            "number", row_index
        )
    ]
    if large_files.row_count:
        large_file_rows = semi_join(rows, large_files.join_side, "source_file")
        numbered_dfs.append(
            row_number_per_group(large_file_rows, "source_file", ["row_id"], "number")
        )
    return union_by_name(_batch_into_requests(df, batch_rows) for df in numbered_dfs)


def _batch_into_requests(numbered_rows: DataFrame, batch_rows: int) -> DataFrame:
    batch_index = F.floor(F.col("number") / batch_rows).cast("int").alias("batch")
    sorted_rows = F.sort_array(F.collect_list(F.struct("number", *ANALYSIS_COLUMNS)))
    batches = numbered_rows.groupBy("source_file", batch_index).agg(
        sorted_rows.alias("rows")
    )
    row_indices = F.col("rows.number").cast("array<string>")
    payload_columns = [
        F.map_from_arrays(row_indices, F.col("rows")[name]).alias(name)
        for name in ANALYSIS_COLUMNS
    ]
    return batches.select(
        "source_file",
        "batch",
        F.size("rows").alias("row_count"),
        F.to_json(F.struct(*payload_columns)).alias("payload"),
    ).withColumn(
        "request_key", F.sha2(F.concat_ws("\n", "source_file", "batch", "payload"), 256)
    )


def upload_analyses(
    catalog: Catalog,
    submissions: DataFrame,
    service: Service,
    batch_rows: int = ROWS_PER_REQUEST,
) -> DataFrame:
    """Send the batches that have no stored response, and return every batch with its `reply`.

    Failures are also recorded in `upload_reply`; failed batches are retried on the next run.
    """

    def read_stored_responses() -> DataFrame:
        responses = catalog.read("upload_reply")
        return responses.select("request_key", F.col("body").alias("reply")).dropna()

    requests = materialize(build_upload_requests(submissions, batch_rows))
    pending_requests = anti_join(requests, read_stored_responses(), "request_key")
    for responses in service.answer_in_waves(pending_requests, "request_key"):
        catalog.append("upload_reply", responses)
    return lookup(requests, read_stored_responses(), "request_key").drop("request_key")


def count_cells(request: Request) -> str:
    """Return the number of non-null cells in the payload. Used as a stub sender for dry runs."""
    columns = json.loads(request["payload"]).values()
    return str(sum(cell is not None for column in columns for cell in column.values()))
