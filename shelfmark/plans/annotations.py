"""Enrichment of accessions with titles and summaries from the archive's response log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once
from shelfmark.functions.text import clean_text, format_url
from shelfmark.operators.joins import lookup, semi_join
from shelfmark.operators.validation import raise_if_any
from shelfmark.runtime import estimate_size_bytes, materialize, materialize_and_measure
from shelfmark.sources import archive

# Summary items to extract as annotations. Strict mode maps each item to its output column name.
ANNOTATION_ITEMS = ("title", "summary")
STRICT_ITEMS = {
    "title": "title",
    "summary": "summary",
    "taxon": "taxon",
    "gdsType": "gds_type",
}

LONG_LOG_BYTES = 64 * 1024 * 1024


def annotate(
    rows: DataFrame, replies: DataFrame, items: Sequence[str] = ANNOTATION_ITEMS
) -> DataFrame:
    """Add cleaned summary items, landing URL and repository name to rows with distinct accessions.

    A failed lookup never fails the job. If there is no match, or any requested item is empty, the
    items and landing URL are empty strings. Non-archive accessions also get an empty repository
    name.
    """
    accession = F.col("dataset_accession")
    in_archive = archive.is_archive_accession(accession)
    has_empty_item = F.exists(
        "items", lambda item: item["name"].isin(*items) & item["value"].isNull()
    )
    is_resolved = in_archive & ~has_empty_item
    annotation_cols = {
        name: clean_text(archive.get_item_value("items", name)) for name in items
    }
    annotation_cols["dataset_landing_url"] = format_url(archive.LANDING_URL, accession)
    is_search = F.col("endpoint") == "search"
    relevant_replies = replies.where(
        ~is_search | archive.is_archive_accession(F.col("request_key"))
    )
    return _lookup_summaries(rows, relevant_replies).select(
        *rows.columns,
        *[
            F.when(is_resolved, column).otherwise("").alias(name)
            for name, column in annotation_cols.items()
        ],
        F.when(in_archive, archive.ARCHIVE_NAME).otherwise("").alias("repository_name"),
    )


def annotate_with_dataset_columns(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Run `annotate` and rename its output columns to match the dataset table."""
    column_mapping = {"title": "dataset_title", "summary": "dataset_description"}
    return annotate(rows, replies).withColumnsRenamed(column_mapping)


def annotate_strict(
    rows: DataFrame,
    replies: DataFrame,
    items: Mapping[str, str] = STRICT_ITEMS,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Add raw summary items to distinct accessions of any format.

    The `failure` column identifies the request that failed, if any.
    """
    is_resolved = F.col("items").isNotNull()
    failure = F.when(F.col("record_id").isNull(), "search").when(
        ~is_resolved, "summary"
    )
    landing_url = format_url(archive.LANDING_URL, "dataset_accession")
    annotations = _lookup_summaries(rows, replies).select(
        *rows.columns,
        *[
            archive.get_item_value("items", item).alias(name)
            for item, name in items.items()
        ],
        F.when(is_resolved, landing_url).alias("dataset_landing_url"),
        F.when(is_resolved, archive.ARCHIVE_NAME).alias("repository_name"),
        failure.alias("failure"),
    )
    if raise_on_failure:
        annotations = materialize(annotations)
        raise_if_any(
            annotations.dropna(subset="failure"), "dataset_accession", "Lookups failed"
        )
    return annotations


def _lookup_summaries(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Add `record_id` and summary `items`, each of which is null if its lookup fails."""
    with_search = _join_latest_body(rows, "dataset_accession", replies, "search")
    with_record_id = with_search.withColumn(
        "record_id", archive.record_id("body")
    ).drop("body")
    with_summary = _join_latest_body(with_record_id, "record_id", replies, "summary")
    return with_summary.withColumn("items", evaluate_once(archive.named_items("body")))


def _join_latest_body(
    rows: DataFrame, key: str, replies: DataFrame, endpoint: str
) -> DataFrame:
    """Add the latest response `body` for each key.

    If the log is large and `rows` is small, a broadcast semi join filters it before the shuffle.
    """
    if estimate_size_bytes(replies) > LONG_LOG_BYTES:
        materialized = materialize_and_measure(rows)
        rows = materialized.rows
        if materialized.is_small:
            request_keys = materialized.join_side.select(
                F.col(key).alias("request_key")
            )
            replies = semi_join(replies, request_keys, "request_key")
    return lookup(rows, archive.get_latest_bodies(replies, endpoint, key), key)
