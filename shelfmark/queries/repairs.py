"""Queries that detect and repair data integrity problems in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import repairs
from shelfmark.queries.snapshot import Snapshot


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign key values that have no matching parent row."""
    return repairs.find_orphan_keys(Snapshot(spark, folder).catalog())


ORPHAN_KEYS_SQL = """
SELECT reference, missing_id, count(*) AS row_count
FROM (
    SELECT 'dataset.repository_fk', repository_fk FROM dataset
    WHERE repository_fk NOT IN (SELECT id FROM repository)
    UNION ALL SELECT 'canned_analysis.dataset_fk', dataset_fk FROM canned_analysis
    WHERE dataset_fk NOT IN (SELECT id FROM dataset)
    UNION ALL SELECT 'canned_analysis.tool_fk', tool_fk FROM canned_analysis
    WHERE tool_fk NOT IN (SELECT id FROM tool)
    UNION ALL SELECT 'canned_analysis_metadata.canned_analysis_fk', canned_analysis_fk
    FROM canned_analysis_metadata WHERE canned_analysis_fk NOT IN (SELECT id FROM canned_analysis)
    UNION ALL SELECT 'canned_analysis_metadata.term_fk', term_fk
    FROM canned_analysis_metadata WHERE term_fk NOT IN (SELECT id FROM term)
) orphans (reference, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""


def quarantine_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Repair broken foreign keys and return each updated or quarantined row with the reason."""
    return repairs.quarantine_orphans(Snapshot(spark, folder).catalog())


QUARANTINED_ROWS_SQL = """
WITH analyses AS (
    SELECT *, CASE WHEN dataset_fk NOT IN (SELECT id FROM dataset) THEN 'dataset'
                   WHEN tool_fk NOT IN (SELECT id FROM tool) THEN 'tool' END AS reason
    FROM canned_analysis
), metadata AS (
    SELECT m.*, CASE WHEN a.id IS NULL THEN 'analysis'
                     WHEN a.reason IS NOT NULL THEN 'cascade'
                     WHEN term_fk NOT IN (SELECT id FROM term) THEN 'term' END AS reason
    FROM canned_analysis_metadata m LEFT JOIN analyses a ON a.id = canned_analysis_fk
)
SELECT 'dataset' AS table_name, id, 'repository' AS reason, repository_fk AS broken_key,
       NULL::BIGINT AS term_fk, NULL::VARCHAR AS value
FROM dataset WHERE repository_fk NOT IN (SELECT id FROM repository)
UNION ALL
SELECT 'canned_analysis', id, reason, if(reason = 'dataset', dataset_fk, tool_fk), NULL, NULL
FROM analyses WHERE reason IS NOT NULL
UNION ALL
SELECT 'canned_analysis_metadata', canned_analysis_fk, reason,
       if(reason = 'term', term_fk, canned_analysis_fk), term_fk, value
FROM metadata WHERE reason IS NOT NULL
"""


def unused_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repositories, datasets, tools and terms that no foreign key references."""
    return repairs.find_unreferenced_rows(Snapshot(spark, folder).catalog())


UNUSED_ROWS_SQL = """
SELECT 'repository' AS table_name, r.id FROM repository r ANTI JOIN dataset ON repository_fk = r.id
UNION ALL SELECT 'dataset', d.id FROM dataset d ANTI JOIN canned_analysis ON dataset_fk = d.id
UNION ALL SELECT 'tool', t.id FROM tool t ANTI JOIN canned_analysis ON tool_fk = t.id
UNION ALL SELECT 'term', id FROM term ANTI JOIN canned_analysis_metadata ON term_fk = id
"""


def merge_duplicate_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate terms by case-insensitive name and return the rewritten metadata."""
    return repairs.merge_duplicate_terms(Snapshot(spark, folder).catalog())


MERGED_METADATA_SQL = """
SELECT canned_analysis_fk, coalesce(survivor, m.term_fk) AS term_fk, value, count(*) AS merged_rows
FROM canned_analysis_metadata m
LEFT JOIN (
    SELECT id, min(id) OVER (PARTITION BY lower(term_name)) AS survivor
    FROM term WHERE term_name IS NOT NULL
) t ON t.id = m.term_fk
GROUP BY 1, 2, 3
"""


def remove_reloaded_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Delete analyses duplicated by a repeated load and return each with the retained id."""
    return repairs.remove_reloaded_analyses(Snapshot(spark, folder).catalog())


RELOADED_ANALYSES_SQL = """
SELECT id,
       min(id) OVER (
           PARTITION BY dataset_fk, tool_fk, canned_analysis_url, canned_analysis_title,
                        canned_analysis_description, canned_analysis_preview_url, pairs
       ) AS kept_id,
       coalesce(n, 0) AS metadata_rows
FROM canned_analysis
LEFT JOIN (
    SELECT canned_analysis_fk AS id, count(*) AS n,
           list_sort(list(DISTINCT {'term': term_fk, 'value': value})) AS pairs
    FROM canned_analysis_metadata GROUP BY 1
) USING (id)
QUALIFY id <> kept_id
"""


def resolve_duplicate_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Group the catalog entries that refer to the same dataset under a canonical id."""
    snapshot = Snapshot(spark, folder)
    return repairs.find_duplicate_datasets(
        snapshot["dataset"], snapshot["canned_analysis"]
    )


DATASET_GROUPS_SQL = """
WITH RECURSIVE keys AS (
    FROM (SELECT id, 'accession' AS kind, lower(dataset_accession) AS key FROM dataset
          UNION ALL SELECT id, 'url', dataset_landing_url FROM dataset)
    WHERE key NOT IN ('', '-')
), links AS (
    SELECT a.id, b.id AS other FROM keys a JOIN keys b USING (kind, key)
), reach (id, other) AS (
    SELECT id, id FROM dataset
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
), entries AS (
    SELECT id, min(other) AS canonical_id,
           (SELECT count(*) FROM canned_analysis WHERE dataset_fk = reach.id) AS analyses
    FROM reach GROUP BY id
)
SELECT id, canonical_id, count(*) OVER same AS group_size,
       (sum(analyses) OVER same)::BIGINT AS group_analyses
FROM entries WINDOW same AS (PARTITION BY canonical_id)
"""


def merge_duplicate_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each group of duplicate datasets into its lowest id and return the updated table."""
    catalog = Snapshot(spark, folder).catalog()
    repairs.merge_duplicate_datasets(catalog)
    return catalog.read("dataset")


MERGED_DATASETS_SQL = f"""
SELECT canonical_id AS id,
       first(dataset_accession ORDER BY coalesce(dataset_accession, '') IN ('', '-'), d.id)
           AS dataset_accession,
       first(dataset_title ORDER BY coalesce(dataset_title, '') IN ('', '-'), d.id)
           AS dataset_title,
       first(dataset_description ORDER BY coalesce(dataset_description, '') IN ('', '-'), d.id)
           AS dataset_description,
       first(dataset_landing_url ORDER BY coalesce(dataset_landing_url, '') IN ('', '-'), d.id)
           AS dataset_landing_url,
       first(repository_fk ORDER BY d.id) AS repository_fk, first(date ORDER BY d.id) AS date
FROM dataset d JOIN ({DATASET_GROUPS_SQL}) USING (id)
GROUP BY canonical_id
"""
