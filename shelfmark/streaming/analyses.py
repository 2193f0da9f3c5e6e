"""Streaming ingestion of analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.selection import union_by_name
from shelfmark.operators.validation import has_null
from shelfmark.plans.fetching import ReplySource
from shelfmark.plans.ingest import plan_files, plan_ingest
from shelfmark.plans.natural_keys import (
    get_datasets_with_aliases,
    with_dataset_keys,
    with_tool_keys,
)
from shelfmark.plans.publishing import resume_interrupted_publish
from shelfmark.runtime import materialize
from shelfmark.schemas import (
    ANALYSIS_COLUMNS,
    ANALYSIS_FILE,
    DATE,
    INT,
    LONG,
    TEXT,
    schema_of,
    text_columns,
)
from shelfmark.sources.files import ANALYSIS_FILES, Listing
from shelfmark.sources.sheets import (
    has_headers,
    is_complete_row,
    get_typed_rows,
    find_invalid_files,
)
from shelfmark.sources.tsv import listed_tsv
from shelfmark.storage.catalog import Catalog, TableChange
from shelfmark.streaming.folders import watch_folder
from shelfmark.streaming.runner import run_stream

RECEIVED_TABLE = "received_analysis"
RECEIVED_FILES_TABLE = "received_analysis_file"
SKIPPED_FILES_TABLE = "skipped_analysis_file"
DAILY_COVERAGE_TABLE = "daily_coverage"

_COUNT_COLUMNS = ("submitted", "incomplete", "unknown_tool", "unseen_dataset")


def watch_into_catalog(
    catalog: Catalog, root: str, replies: ReplySource, every: str | None = None
) -> None:
    """Ingest each new analysis file under `root`, along with the datasets and terms it references.

    The outcome of every file, including empty and rejected files, is appended to `file_outcome`.
    """

    def load_files(listing: Listing) -> list[TableChange]:
        resume_interrupted_publish(catalog)
        return catalog.appending_all(
            plan_files(catalog, "watch", listed_tsv(listing), replies)
        )

    watch_folder(catalog, root, ANALYSIS_FILES, "file_outcome", load_files, every)


def receive_files(catalog: Catalog, root: str, every: str | None = None) -> None:
    """Append the complete rows of each new analysis file to `received_analysis`, unmodified.

    Files that are empty, unreadable or missing a column are recorded in `skipped_analysis_file`.
    """
    catalog.create(
        RECEIVED_TABLE,
        schema_of(path=TEXT, row_no=INT, **text_columns(*ANALYSIS_COLUMNS)),
    )
    catalog.create(RECEIVED_FILES_TABLE, schema_of(path=TEXT))
    catalog.create(SKIPPED_FILES_TABLE, schema_of(path=TEXT, problem=TEXT))

    def load_files(listing: Listing) -> list[TableChange]:
        sheets_df = materialize(listed_tsv(listing))
        valid_df = sheets_df.where(has_headers(ANALYSIS_COLUMNS) & is_complete_row())
        rows_by_table = {
            RECEIVED_TABLE: get_typed_rows(valid_df, ANALYSIS_FILE),
            RECEIVED_FILES_TABLE: listing.files.select("path"),
            SKIPPED_FILES_TABLE: find_invalid_files(sheets_df, ANALYSIS_COLUMNS),
        }
        return catalog.appending_all(rows_by_table)

    watch_folder(catalog, root, ANALYSIS_FILES, RECEIVED_FILES_TABLE, load_files, every)


def ingest_submissions(
    catalog: Catalog,
    submissions: DataFrame,
    replies: ReplySource,
    every: str | None = None,
) -> None:
    """Ingest a stream of submissions. All rows of a file must arrive in the same micro-batch.

    Each micro-batch is a single commit that sees all earlier commits, so each dataset and term is
    created only once. Rejected files are recorded in `rejected_file`.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> list[TableChange]:
        resume_interrupted_publish(catalog)
        return catalog.appending_all(plan_ingest(catalog, batch_df, replies))

    run_stream(catalog, "submissions", submissions, ingest_batch, every)


def compute_daily_counts(
    submissions: DataFrame, tools_df: DataFrame, datasets_df: DataFrame
) -> DataFrame:
    """Count submitted rows, incomplete rows and unknown tool or dataset references per day."""
    flagged_df = submissions.select(
        F.to_date("written_at").alias("day"),
        has_null(submissions).alias("has_null"),
        "tool_name",
        "dataset_accession",
    )
    is_complete = ~F.col("has_null")
    return (
        with_dataset_keys(with_tool_keys(flagged_df, tools_df), datasets_df)
        .groupBy("day")
        .agg(
            F.count("*").alias("submitted"),
            F.count_if(~is_complete).alias("incomplete"),
            F.count_if(is_complete & F.col("tool_fk").isNull()).alias("unknown_tool"),
            F.count_if(is_complete & F.col("dataset_fk").isNull()).alias(
                "unseen_dataset"
            ),
        )
    )


def count_daily_coverage(
    catalog: Catalog, submissions: DataFrame, every: str | None = None
) -> None:
    """Incrementally update `daily_coverage`. There is no watermark, so late rows always count.

    The stream's only state is the stored table, which has one row per day.
    """
    catalog.create(
        DAILY_COVERAGE_TABLE, schema_of(day=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG))
    )

    def update_totals(batch_df: DataFrame, _: int) -> list[TableChange]:
        batch_counts_df = compute_daily_counts(
            batch_df, catalog.read("tool"), get_datasets_with_aliases(catalog)
        )
        grouped_by_day = union_by_name(
            [batch_counts_df, catalog.read(DAILY_COVERAGE_TABLE)]
        ).groupBy("day")
        totals_df = grouped_by_day.agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        return [catalog.reloading(DAILY_COVERAGE_TABLE, totals_df)]

    run_stream(catalog, "coverage", submissions, update_totals, every)
