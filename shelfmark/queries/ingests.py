"""Queries that run the analysis ingest, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.numbering import get_max_value
from shelfmark.operators.selection import union_by_name
from shelfmark.plans import ingest
from shelfmark.plans.publishing import (
    AUDITED_TABLES,
    Batch,
    summarize_audit,
    resume_interrupted_publish,
)
from shelfmark.plans.screening import screen_submissions
from shelfmark.queries.snapshot import Snapshot
from shelfmark.queries.submissions import COMPLETE_ROWS_SQL
from shelfmark.runtime import materialize, repartition_small_input
from shelfmark.schemas import ANALYSIS, DATASET_FILE
from shelfmark.sources.archive import is_archive_accession
from shelfmark.storage.catalog import Catalog

BATCH_ID = "submissions"

# CTEs shared by the queries below: accepted rows, their new keys and the rows added per table.
ACCEPTED_ROWS_SQL = f"""
WITH complete AS ({COMPLETE_ROWS_SQL}),
with_tool AS (
    SELECT *, (SELECT min(id) FROM tool t WHERE lower(t.tool_name) = lower(c.tool_name)) AS tool_fk
    FROM complete c
), accepted AS (
    FROM with_tool
    QUALIFY bool_and(tool_fk IS NOT NULL AND term_names IS NOT NULL)
        OVER (PARTITION BY source_file)
), new_dataset AS (
    SELECT row_number() OVER (ORDER BY dataset_accession)
               + (SELECT coalesce(max(id), 0) FROM dataset) AS id,
           dataset_accession
    FROM (SELECT dataset_accession FROM accepted EXCEPT SELECT dataset_accession FROM dataset)
), new_term AS (
    SELECT row_number() OVER (ORDER BY term_name) + (SELECT coalesce(max(id), 0) FROM term) AS id,
           term_name
    FROM (SELECT unnest(term_names) AS term_name FROM accepted
          EXCEPT SELECT lower(term_name) FROM term)
), new_analysis AS (
    SELECT *, row_number() OVER (ORDER BY row_id)
                  + (SELECT coalesce(max(id), 0) FROM canned_analysis) AS id
    FROM accepted
    JOIN (SELECT dataset_accession, min(id) AS dataset_fk
          FROM (FROM dataset UNION ALL BY NAME FROM new_dataset) GROUP BY ALL)
        USING (dataset_accession)
), growth (table_name, added, stored, highest_id) AS (
    SELECT 'dataset', (SELECT count(*) FROM new_dataset), count(*), coalesce(max(id), 0)
    FROM dataset
    UNION ALL SELECT 'term', (SELECT count(*) FROM new_term), count(*), coalesce(max(id), 0)
    FROM term
    UNION ALL SELECT 'canned_analysis', (SELECT count(*) FROM accepted), count(*),
                     coalesce(max(id), 0)
    FROM canned_analysis
    UNION ALL SELECT 'canned_analysis_metadata',
                     (SELECT coalesce(sum(len(term_names)), 0)::BIGINT FROM accepted),
                     count(*), NULL
    FROM canned_analysis_metadata
)
"""


def _load_inputs(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return snapshot.as_stored("submission"), snapshot["lookup_reply"]


def ingest_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full ingest and return the inserted analyses with their submission `row_id`."""
    snapshot = Snapshot(spark, folder)
    catalog = snapshot.catalog()
    ingest.ingest(catalog, BATCH_ID, *_load_inputs(snapshot))
    return ingest.get_ingested_analyses(catalog).select("row_id", *ANALYSIS.names)


ADDED_ANALYSES_SQL = rf"""{ACCEPTED_ROWS_SQL}
SELECT row_id, id, dataset_fk, tool_fk,
       regexp_replace(COLUMNS('^canned_analysis_.*'), '[^\x00-\x7F]', '', 'g')
FROM new_analysis
"""


def ingest_with_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with archive lookups and return each analysis with its dataset and lookup status."""
    snapshot = Snapshot(spark, folder)
    catalog = snapshot.catalog()
    ingest.ingest(
        catalog,
        BATCH_ID,
        snapshot.as_stored("submission"),
        snapshot.archive(),
        audit=False,
    )
    lookup_status = (
        F.when(F.col("dataset_fk") <= get_max_value(snapshot["dataset"]), "known")
        .when(~is_archive_accession(F.col("dataset_accession")), "not_archive")
        .when(F.col("dataset_landing_url") == "", "failed")
        .otherwise("annotated")
    )
    return snapshot.ingested_since(catalog).select(
        "row_id",
        "id",
        "dataset_fk",
        *DATASET_FILE.names,
        lookup_status.alias("lookup"),
        "metadata_rows",
    )


def ensure_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return missing datasets, and write each accepted row's dataset key to Parquet."""
    snapshot = Snapshot(spark, folder)
    submissions_df, replies_df = _load_inputs(snapshot)
    accepted_df = screen_submissions(submissions_df, snapshot["tool"]).accepted
    accessions_df = materialize(accepted_df.select("row_id", "dataset_accession"))
    result = ingest.ensure_datasets(snapshot.catalog(), accessions_df, replies_df)
    result.keyed_rows.select("row_id", "dataset_fk").write.parquet(
        snapshot.output("dataset-keys")
    )
    return result.created


def ensure_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing terms for the accepted rows and return each metadata key with its term."""
    snapshot = Snapshot(spark, folder)
    accepted_df = screen_submissions(
        repartition_small_input(snapshot.as_stored("submission")), snapshot["tool"]
    ).accepted
    return ingest.ensure_terms(snapshot.catalog(), accepted_df)


USED_TERMS_SQL = f"""{ACCEPTED_ROWS_SQL}
SELECT term_name,
       coalesce(new_term.id, (SELECT min(id) FROM term t WHERE lower(t.term_name) = used.term_name))
           AS term_fk,
       new_term.id IS NOT NULL AS created, analyses
FROM (SELECT term_name, count(*) AS analyses
      FROM (SELECT unnest(term_names) AS term_name FROM accepted) GROUP BY ALL) used
LEFT JOIN new_term USING (term_name)
"""


def normalize_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full ingest and return the inserted (analysis, term, value) metadata rows."""
    snapshot = Snapshot(spark, folder)
    batch = ingest.ingest(
        snapshot.catalog(), BATCH_ID, *_load_inputs(snapshot), audit=False
    )
    return batch.rows("canned_analysis_metadata")


def export_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Export an ingest's rows as a dry run and return each export's row count and id range."""
    snapshot = Snapshot(spark, folder)
    audit_path = snapshot.output("audit")
    ingest.export_audit(snapshot.catalog(), *_load_inputs(snapshot), audit_path)
    return summarize_audit(spark, audit_path)


AUDIT_SUMMARY_SQL = f"""{ACCEPTED_ROWS_SQL}
SELECT table_name, added AS row_count,
       if(added > 0, highest_id + 1, NULL) AS first_id,
       if(added > 0, highest_id + added, NULL) AS last_id
FROM growth
"""


def publish_or_discard(spark: SparkSession, folder: str) -> DataFrame:
    """Run a batch through its lifecycle and count the rows visible to readers after each phase."""
    snapshot = Snapshot(spark, folder)
    catalog = snapshot.catalog()
    # Discarding leaves the catalog unchanged, so the same plan can be staged twice.
    additions = ingest.plan_ingest(catalog, *_load_inputs(snapshot))
    batch = Batch(catalog, BATCH_ID)
    phases = {
        "staged": lambda: batch.stage(lambda: additions),
        "discarded": batch.discard,
        "published": lambda: batch.stage(lambda: additions).publish(),
        "republished": lambda: ingest.ingest(
            catalog, BATCH_ID, *_load_inputs(snapshot)
        ),
    }
    count_dfs = []
    for phase, run_phase in phases.items():
        run_phase()
        count_dfs += [
            catalog.read(table).select(F.lit(phase), F.lit(table), F.count("*"))
            for table in AUDITED_TABLES
        ]
    return union_by_name(
        df.toDF("phase", "table_name", "row_count") for df in count_dfs
    )


PHASE_COUNTS_SQL = f"""{ACCEPTED_ROWS_SQL}
SELECT unnest(['staged', 'discarded', 'published', 'republished']) AS phase, table_name,
       stored + unnest([0, 0, added, added]) AS row_count
FROM growth
"""


def resume_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a publish interrupted after the parent tables, then resume it from storage."""
    snapshot = Snapshot(spark, folder)
    interrupted_catalog = snapshot.catalog()
    ingest.stage(
        interrupted_catalog, BATCH_ID, *_load_inputs(snapshot), audit=False
    ).publish(through="term")

    reopened_catalog = Catalog(spark, interrupted_catalog.root)
    resume_interrupted_publish(reopened_catalog)
    ingested_df = snapshot.ingested_since(reopened_catalog)
    return ingested_df.select("id", "dataset_fk", "dataset_accession", "metadata_rows")


PUBLISHED_ANALYSES_SQL = f"""{ACCEPTED_ROWS_SQL}
SELECT id, dataset_fk, dataset_accession, len(term_names) AS metadata_rows FROM new_analysis
"""
