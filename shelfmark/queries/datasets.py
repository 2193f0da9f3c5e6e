"""Queries for annotating datasets and keeping the dataset table up to date."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.joins import distinct_keys
from shelfmark.plans import (
    annotations,
    dataset_updates,
    datasets,
    fetching,
    input_quality,
)
from shelfmark.queries.snapshot import Snapshot
from shelfmark.runtime import run_concurrently, repartition_small_input
from shelfmark.sources import archive, portal
from shelfmark.sources.files import APPROVED_DATASET_FILES, SOURCE_DATASET_FILES
from shelfmark.storage.exports import export, write_tsv


def summary_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per named item in the archive's summary responses."""
    return archive.explode_summary_items(
        repartition_small_input(Snapshot(spark, folder)["lookup_reply"])
    )


def archive_lookup_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing or invalid archive responses by day and endpoint."""
    return input_quality.summarize_archive_health(
        repartition_small_input(Snapshot(spark, folder)["lookup_reply"])
    )


def annotate_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each submitted accession's title, summary, URL and repository; blank on failure."""
    snapshot = Snapshot(spark, folder)
    accessions = distinct_keys(snapshot["submission"], "dataset_accession")
    return annotations.annotate(accessions, snapshot["lookup_reply"])


def annotate_accessions_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw annotations with taxon, study type and the request that failed, if any."""
    snapshot = Snapshot(spark, folder)
    accessions = distinct_keys(snapshot["submission"], "dataset_accession")
    return annotations.annotate_strict(accessions, snapshot["lookup_reply"])


def fetch_missing_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch submitted accessions that are missing from the catalog by replaying the archive log."""
    snapshot = Snapshot(spark, folder)
    return fetching.fetch_missing_accessions(
        snapshot.catalog(), snapshot["submission"], snapshot.archive()
    )


def resync_archive_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Refetch all archive accessions by replaying the log, and report what changed for each."""
    snapshot = Snapshot(spark, folder)
    return dataset_updates.resync_archive_datasets(
        snapshot.catalog(),
        "replay",
        snapshot["submission"],
        snapshot.archive(),
        snapshot.output("resynced"),
    )


def datasets_from_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Export each submitted file's distinct accessions as annotated datasets."""
    snapshot = Snapshot(spark, folder)
    submitted_datasets = datasets.datasets_from_analyses(
        snapshot["submission"], snapshot["lookup_reply"]
    )
    return export(submitted_datasets, snapshot.output("submitted-datasets"))


def datasets_from_portal(spark: SparkSession, folder: str) -> DataFrame:
    """Export the portal's records as datasets, and write a report of unparseable responses."""
    snapshot = Snapshot(spark, folder)
    responses = repartition_small_input(snapshot["portal_reply"])
    unparseable_responses = portal.find_unreadable_replies(responses).drop("body")
    write_jobs = [
        lambda: export(
            datasets.datasets_from_portal(responses), snapshot.output("portal-datasets")
        ),
        lambda: write_tsv(unparseable_responses, snapshot.output("unreadable-replies")),
    ]
    return run_concurrently(spark, write_jobs)[0]


PORTAL_DATASETS_SQL = """
WITH lists AS (
    SELECT reply_id,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.results.documents[*]') END AS docs
    FROM portal_reply
), records AS (
    SELECT reply_id, generate_subscripts(docs, 1)::INT AS position, unnest(docs) AS doc FROM lists
)
SELECT reply_id, position,
       if(json_exists(doc, 'datasetid'), doc ->> 'datasetid', '-') AS dataset_accession,
       if(json_exists(doc, 'datasetname'), doc ->> 'datasetname', '-') AS dataset_title,
       if(json_exists(doc, 'description'), doc ->> 'description', '-') AS dataset_description,
       if(json_exists(doc, 'ldplink'), doc ->> 'ldplink', '-') AS dataset_landing_url,
       27::BIGINT AS repository_fk
FROM records
"""


def build_dataset_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the dataset table from submitted accessions and portal records."""
    snapshot = Snapshot(spark, folder)
    catalog = snapshot.catalog()
    inputs = (
        snapshot["submission"],
        snapshot["lookup_reply"],
        repartition_small_input(snapshot["portal_reply"]),
    )
    datasets.build_dataset_table(catalog, *inputs, snapshot.output("merged"))
    return catalog.read("dataset")


def dataset_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report conflicts between source dataset files and what keep-first deduplication discards."""
    return datasets.find_source_conflicts(
        Snapshot(spark, folder).tsv(SOURCE_DATASET_FILES)
    )


def upsert_portal_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest portal records into the dataset table and return the table."""
    snapshot = Snapshot(spark, folder)
    return dataset_updates.upsert_portal_datasets(
        snapshot.catalog(), repartition_small_input(snapshot["portal_reply"])
    )


def backfill_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill annotations for archive datasets that have no title, and return the updated rows."""
    snapshot = Snapshot(spark, folder)
    return dataset_updates.backfill_annotations(
        snapshot.catalog(), snapshot["lookup_reply"]
    )


def rekey_after_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the approved dataset lists and remap each analysis to its dataset's new id."""
    snapshot = Snapshot(spark, folder)
    return dataset_updates.reload_and_rekey_datasets(
        snapshot.catalog(), snapshot.tsv(APPROVED_DATASET_FILES)
    )
