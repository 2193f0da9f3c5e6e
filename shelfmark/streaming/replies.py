"""Update dataset descriptions from service replies that may arrive out of order.

Neither stream has a watermark: a late reply is never dropped, and never overwrites a newer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import distinct_keys, lookup, semi_join
from shelfmark.operators.selection import union_by_name
from shelfmark.runtime import run_concurrently, materialize, materialize_and_measure
from shelfmark.schemas import (
    DATASET_TEXT_COLUMNS,
    DATE,
    LONG,
    TEXT,
    TIME,
    schema_of,
    text_columns,
)
from shelfmark.sources import archive
from shelfmark.sources.portal import RECORD_ORDER, get_records_with_accession
from shelfmark.storage.catalog import Catalog, TableChange
from shelfmark.storage.keyed import KeyedTable
from shelfmark.streaming.runner import run_stream

PORTAL_DATASETS = KeyedTable(
    "portal_dataset",
    schema_of(
        dataset_accession=TEXT,
        **text_columns(*DATASET_TEXT_COLUMNS),
        first_seen=DATE,
        last_seen=DATE,
        sightings=LONG,
    ),
    keys=["dataset_accession"],
)
ANNOTATIONS = KeyedTable(
    "annotation",
    schema_of(dataset_accession=TEXT, record_id=TEXT, title=TEXT, summary=TEXT),
    keys=["dataset_accession"],
)
_LATEST_SEARCHES = KeyedTable(
    "latest_search",
    schema_of(dataset_accession=TEXT, record_id=TEXT, fetched_at=TIME, reply_id=LONG),
    keys=["dataset_accession"],
    order_by=archive.REPLY_ORDER,
)
_LATEST_SUMMARIES = KeyedTable(
    "latest_summary",
    schema_of(record_id=TEXT, title=TEXT, summary=TEXT, fetched_at=TIME, reply_id=LONG),
    keys=["record_id"],
    order_by=archive.REPLY_ORDER,
)


def track_portal_datasets(
    catalog: Catalog, replies: DataFrame, every: str | None = None
) -> None:
    """Upsert each portal dataset's latest record and occurrence stats into `PORTAL_DATASETS`.

    The state holds one row per dataset, and each micro-batch writes only the datasets it updated.
    """
    fetch_date = F.to_date("fetched_at")
    latest_df = (
        get_records_with_accession(replies)
        .groupBy("dataset_accession")
        .agg(
            F.max_by(F.struct(*DATASET_TEXT_COLUMNS), F.struct(*RECORD_ORDER)).alias(
                "latest"
            ),
            F.min(fetch_date).alias("first_seen"),
            F.max(fetch_date).alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .select("dataset_accession", "latest.*", "first_seen", "last_seen", "sightings")
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> list[TableChange]:
        return [PORTAL_DATASETS.upserting(catalog, updates_df)]

    run_stream(catalog, "portal", latest_df, upsert_batch, every, output_mode="update")


def track_annotations(
    catalog: Catalog, replies: DataFrame, every: str | None = None
) -> None:
    """Upsert each searched accession's title and summary into `ANNOTATIONS`.

    Spark's stream-stream joins do not support inputs where newer rows supersede older ones.
    Instead, the latest replies from both endpoints are parsed and stored, and each micro-batch
    recomputes the accessions affected by either endpoint.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> list[TableChange]:
        searches_df, summaries_df = run_concurrently(
            catalog.spark,
            [lambda: _parse_searches(batch_df), lambda: _parse_summaries(batch_df)],
        )
        write_tasks = [
            lambda: _LATEST_SEARCHES.upserting(catalog, searches_df),
            lambda: _LATEST_SUMMARIES.upserting(catalog, summaries_df),
            lambda: ANNOTATIONS.upserting(
                catalog, _get_affected_annotations(catalog, searches_df, summaries_df)
            ),
        ]
        return run_concurrently(catalog.spark, write_tasks)

    run_stream(catalog, "annotations", replies, upsert_batch, every)


def _parse_searches(replies: DataFrame) -> DataFrame:
    return materialize(
        archive.get_latest_replies(replies, "search").select(
            F.col("request_key").alias("dataset_accession"),
            archive.record_id("body").alias("record_id"),
            *archive.REPLY_ORDER,
        )
    )


def _parse_summaries(replies: DataFrame) -> DataFrame:
    latest_df = archive.get_latest_replies(replies, "summary")
    return materialize(
        latest_df.withColumn("items", archive.named_items("body")).select(
            F.col("request_key").alias("record_id"),
            *[
                archive.get_item_value("items", name).alias(name)
                for name in ("title", "summary")
            ],
            *archive.REPLY_ORDER,
        )
    )


def _get_affected_annotations(
    catalog: Catalog, new_searches_df: DataFrame, new_summaries_df: DataFrame
) -> DataFrame:
    """Return the current annotation for each accession with a new search or summary reply."""
    stored_searches_df = _LATEST_SEARCHES.history(catalog)
    affected_df = union_by_name(
        [
            _filter_by_batch_keys(stored_searches_df, new_summaries_df, "record_id"),
            new_searches_df,
        ]
    )
    searches_df = _filter_by_batch_keys(
        union_by_name([stored_searches_df, new_searches_df]),
        affected_df,
        "dataset_accession",
    )
    record_ids_df = materialize(
        _LATEST_SEARCHES.current(searches_df).select("dataset_accession", "record_id")
    )
    summaries_df = union_by_name([_LATEST_SUMMARIES.history(catalog), new_summaries_df])
    latest_summaries_df = _LATEST_SUMMARIES.current(
        _filter_by_batch_keys(summaries_df, record_ids_df, "record_id")
    )
    return lookup(
        record_ids_df,
        latest_summaries_df.select("record_id", "title", "summary"),
        "record_id",
    )


def _filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Semi-join the stored rows to the batch's keys, avoiding a shuffle when the batch is small."""
    return semi_join(
        stored_df,
        materialize_and_measure(distinct_keys(batch_df, join_key)).join_side,
        join_key,
    )
