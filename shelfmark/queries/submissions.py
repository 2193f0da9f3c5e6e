"""Validation checks and reports for submitted analyses that are pending ingestion."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import screening, submissions, upload
from shelfmark.queries.snapshot import Snapshot
from shelfmark.runtime import repartition_small_input
from shelfmark.sources.files import ANALYSIS_FILES
from shelfmark.sources.remote import Service
from shelfmark.storage.exports import write_tsv

# Submitted rows with no null columns, plus `term_names` (null if metadata is not a JSON object).
COMPLETE_ROWS_SQL = r"""
SELECT *,
       CASE WHEN json_valid(metadata) AND regexp_matches(metadata, '^\s*\{') THEN list_distinct(
           [lower(regexp_replace(k, '[^\x00-\x7F]', '', 'g')) FOR k IN json_keys(metadata)]
       ) END AS term_names
FROM submission
WHERE COLUMNS(*) IS NOT NULL
"""

KEY_USES_SQL = f"""
WITH complete AS ({COMPLETE_ROWS_SQL}),
uses AS (
    SELECT source_file, 'tool' AS kind, lower(tool_name) AS key FROM complete
    UNION ALL SELECT source_file, 'dataset', dataset_accession FROM complete
    UNION ALL SELECT source_file, 'term', unnest(term_names) FROM complete
), known AS (
    SELECT 'tool' AS kind, lower(tool_name) AS key FROM tool
    UNION SELECT 'dataset', dataset_accession FROM dataset
    UNION SELECT 'term', lower(term_name) FROM term
)
SELECT uses.*, known.key IS NULL AS missing
FROM uses LEFT JOIN known ON known.kind = uses.kind AND known.key = uses.key
"""


def validate_analysis_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each analysis file's missing columns and the rows that an ingest would drop."""
    return screening.validate_files(Snapshot(spark, folder).tsv(ANALYSIS_FILES))


def check_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each submitted file references only tools that exist in the catalog."""
    snapshot = Snapshot(spark, folder)
    return screening.check_tools(snapshot["submission"], snapshot["tool"])


TOOL_CHECK_SQL = """
WITH names AS (
    SELECT source_file, lower(tool_name) AS name, count(*) AS n, min(row_id) AS first_row_id
    FROM submission WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), checked AS (
    SELECT *, NOT EXISTS (FROM tool WHERE lower(tool_name) = name) AS is_unknown FROM names
)
SELECT source_file, sum(n)::BIGINT AS analyses, count(*) AS tools,
       count(*) FILTER (is_unknown) AS unknown_tools,
       coalesce(string_agg(name, ', ' ORDER BY first_row_id) FILTER (is_unknown), '')
           AS unknown_names,
       NOT bool_or(is_unknown) AS passed
FROM checked GROUP BY source_file
"""


def rejected_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that an ingest would reject, with the reason and first invalid row."""
    snapshot = Snapshot(spark, folder)
    return screening.screen_submissions(
        snapshot.as_stored("submission"), snapshot["tool"]
    ).rejected_files


REJECTED_FILES_SQL = f"""
SELECT source_file, if(bool_or(no_tool), 'unknown_tool', 'bad_metadata') AS reason,
       min(row_id) AS first_row_id, count(*) AS bad_rows
FROM (SELECT *, NOT EXISTS (FROM tool t WHERE lower(t.tool_name) = lower(c.tool_name)) AS no_tool
      FROM ({COMPLETE_ROWS_SQL}) c)
WHERE no_tool OR term_names IS NULL
GROUP BY source_file
"""


def explode_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Explode submitted metadata into raw entries and write unparseable rows to a report."""
    snapshot = Snapshot(spark, folder)
    submissions_df = repartition_small_input(snapshot["submission"])
    write_tsv(
        submissions.find_invalid_metadata(submissions_df),
        snapshot.output("unreadable-metadata"),
    )
    return submissions.explode_metadata_entries(submissions_df)


def ascii_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the submitted metadata values that would lose non-ASCII characters on ingest."""
    return submissions.find_lossy_ascii_conversions(
        repartition_small_input(Snapshot(spark, folder)["submission"])
    )


def lookup_all_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Join each submitted row to all matching tools and datasets, flagging ambiguous matches."""
    snapshot = Snapshot(spark, folder)
    return submissions.find_all_matches(
        snapshot["submission"], snapshot["tool"], snapshot["dataset"]
    )


ALL_MATCHES_SQL = """
SELECT row_id, t.id AS tool_fk, d.id AS dataset_fk,
       count(*) OVER (PARTITION BY row_id) > 1 AS ambiguous
FROM submission s
LEFT JOIN tool t ON lower(t.tool_name) = lower(s.tool_name)
LEFT JOIN dataset d ON d.dataset_accession = s.dataset_accession
"""


def first_seen_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct submitted accessions, numbered in order of first appearance."""
    return submissions.get_first_seen_accessions(Snapshot(spark, folder)["submission"])


FIRST_SEEN_SQL = """
SELECT dataset_accession, row_number() OVER (ORDER BY min(row_id)) AS position,
       min(row_id) AS first_row_id, arg_min(source_file, row_id) AS first_file, count(*) AS uses
FROM submission WHERE dataset_accession IS NOT NULL GROUP BY dataset_accession
"""


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the submitted tools, datasets and terms, and how many are missing from the catalog."""
    snapshot = Snapshot(spark, folder)
    submissions_df = repartition_small_input(snapshot["submission"])
    return submissions.compute_coverage_counts(
        submissions_df, snapshot["tool"], snapshot["dataset"], snapshot["term"]
    )


COVERAGE_SQL = f"""
SELECT kind, count(key) AS uses, count(DISTINCT key) AS distinct_keys,
       count(key) FILTER (missing) AS unresolved_uses,
       count(DISTINCT key) FILTER (missing) AS unresolved_keys
FROM (VALUES ('tool'), ('dataset'), ('term')) kinds (kind)
LEFT JOIN ({KEY_USES_SQL}) USING (kind)
GROUP BY kind
"""


def missing_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the datasets and terms missing from the catalog for each submitted file."""
    snapshot = Snapshot(spark, folder)
    return submissions.build_missing_key_report(
        repartition_small_input(snapshot["submission"]),
        snapshot["dataset"],
        snapshot["term"],
    )


MISSING_KEYS_SQL = f"""
SELECT source_file, kind, count(*) AS distinct_keys, count(*) FILTER (missing) AS missing_keys,
       array_to_string((list(key ORDER BY key) FILTER (missing))[:20], ', ') AS names
FROM (SELECT DISTINCT * FROM ({KEY_USES_SQL}) WHERE kind <> 'tool')
GROUP BY source_file, kind HAVING bool_or(missing)
"""


def find_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each submitted analysis as new, a duplicate submission or already in the catalog."""
    snapshot = Snapshot(spark, folder)
    catalog_dfs = snapshot["canned_analysis"], snapshot["tool"], snapshot["dataset"]
    return submissions.classify_resubmissions(snapshot["submission"], *catalog_dfs)


RESUBMISSIONS_SQL = """
WITH submitted AS (
    SELECT row_id, dataset_accession, lower(tool_name) AS name, canned_analysis_url,
           min(row_id) OVER (PARTITION BY dataset_accession, lower(tool_name), canned_analysis_url)
               AS first_row_id
    FROM submission WHERE COLUMNS(*) IS NOT NULL
), stored AS (
    SELECT dataset_accession, lower(tool_name) AS name, canned_analysis_url,
           min(a.id) AS existing_id
    FROM canned_analysis a JOIN tool t ON t.id = tool_fk JOIN dataset d ON d.id = dataset_fk
    GROUP BY ALL
)
SELECT row_id,
       CASE WHEN existing_id IS NOT NULL THEN 'in_catalog'
            WHEN row_id = first_row_id THEN 'new' ELSE 'repeat' END AS status,
       existing_id, first_row_id
FROM submitted LEFT JOIN stored USING (dataset_accession, name, canned_analysis_url)
"""


def upload_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the upload and return each batch's payload with the stub service's cell count."""
    snapshot = Snapshot(spark, folder)
    stub_service = Service(upload.count_cells, spark.sparkContext.defaultParallelism)
    return upload.upload_analyses(
        snapshot.catalog(), snapshot.as_stored("submission"), stub_service
    )
