"""Queries for searching and browsing the catalog. The default search terms are examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import browsing
from shelfmark.queries.snapshot import Snapshot

COMMON_TERMS = ("organism", "tissue", "disease", "drug", "gene", "direction")

NAMED_METADATA_SQL = """
SELECT canned_analysis_fk AS id, lower(term_name) AS term_name, value,
       lower(trim(value, ' ')) AS loose_value
FROM canned_analysis_metadata JOIN term ON term.id = term_fk
WHERE term_name IS NOT NULL
"""

FEATURABLE_DATASETS_SQL = """
SELECT id AS dataset_fk
FROM dataset
WHERE dataset_title IS NOT NULL
  AND id IN (SELECT dataset_fk FROM canned_analysis GROUP BY dataset_fk)
"""


def query_catalog(
    spark: SparkSession, folder: str, query: str = FEATURABLE_DATASETS_SQL
) -> DataFrame:
    """Run a SQL query on the catalog; the default selects analysed datasets that have a title."""
    return Snapshot(spark, folder).catalog().sql(query)


def pivot_metadata(
    spark: SparkSession, folder: str, terms: Sequence[str] = COMMON_TERMS
) -> DataFrame:
    """Pivot metadata to one row per analysis, with a column for each of `terms`."""
    return browsing.pivot_metadata(Snapshot(spark, folder).catalog(), terms)


PIVOTED_METADATA_SQL = f"""
SELECT id, {", ".join(f"max(value) FILTER (term_name = '{t}') AS {t}" for t in COMMON_TERMS)}
FROM canned_analysis LEFT JOIN ({NAMED_METADATA_SQL}) USING (id)
GROUP BY id
"""


def search_by_metadata(
    spark: SparkSession,
    folder: str,
    required: Sequence[browsing.TermValuePair] = (
        ("organism", "mouse"),
        ("direction", "up"),
    ),
    excluded: Sequence[browsing.TermValuePair] = (("normalized", "false"),),
) -> DataFrame:
    """Return the analyses whose metadata has all `required` pairs and no `excluded` pairs."""
    return browsing.search_by_metadata(
        Snapshot(spark, folder).catalog(), required, excluded
    )


METADATA_MATCHES_SQL = f"""
WITH facts AS ({NAMED_METADATA_SQL})
SELECT a.id, canned_analysis_url, dataset_accession, tool_name
FROM canned_analysis a
LEFT JOIN dataset d ON d.id = dataset_fk
LEFT JOIN tool t ON t.id = tool_fk
WHERE a.id IN (
    SELECT id FROM facts WHERE term_name = 'organism' AND loose_value = 'mouse'
    INTERSECT SELECT id FROM facts WHERE term_name = 'direction' AND loose_value = 'up'
    EXCEPT SELECT id FROM facts WHERE term_name = 'normalized' AND loose_value = 'false'
)
"""


def search_by_keywords(
    spark: SparkSession, folder: str, keywords: Sequence[str] = ("liver", "expression")
) -> DataFrame:
    """Return the analyses matching all keywords across their text, dataset text and metadata."""
    return browsing.search_by_keywords(Snapshot(spark, folder).catalog(), keywords)


KEYWORD_MATCHES_SQL = """
WITH texts (id, place, text) AS (
    SELECT id, 'analysis', unnest([canned_analysis_title, canned_analysis_description])
    FROM canned_analysis
    UNION ALL SELECT a.id, 'dataset', unnest([dataset_title, dataset_description])
    FROM canned_analysis a JOIN dataset d ON d.id = dataset_fk
    UNION ALL SELECT canned_analysis_fk, 'metadata', value FROM canned_analysis_metadata
), words AS (
    SELECT id, place, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS word FROM texts
)
SELECT id, canned_analysis_title,
       count(DISTINCT word) FILTER (place = 'analysis')::INT AS in_analysis,
       count(DISTINCT word) FILTER (place = 'dataset')::INT AS in_dataset,
       count(DISTINCT word) FILTER (place = 'metadata')::INT AS in_metadata
FROM canned_analysis JOIN words USING (id)
WHERE word IN ('liver', 'expression')
GROUP BY ALL HAVING count(DISTINCT word) = 2
"""


def metadata_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common values for each term."""
    return browsing.compute_metadata_facets(Snapshot(spark, folder).catalog())


FACETS_SQL = f"""
WITH facts AS (
    FROM ({NAMED_METADATA_SQL}) SEMI JOIN canned_analysis USING (id) WHERE loose_value <> ''
)
SELECT term_name,
       (row_number() OVER (PARTITION BY term_name ORDER BY analyses DESC, value))::INT AS rank,
       value, analyses, term_analyses
FROM (SELECT term_name, loose_value AS value, count(DISTINCT id) AS analyses
      FROM facts GROUP BY 1, 2)
JOIN (SELECT term_name, count(DISTINCT id) AS term_analyses FROM facts GROUP BY 1) USING (term_name)
QUALIFY rank <= 10
"""


def analysis_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write one denormalized row per analysis with its tool, dataset, repository and metadata."""
    snapshot = Snapshot(spark, folder)
    documents = browsing.build_analysis_documents(snapshot.catalog())
    path = snapshot.output("documents")
    documents.write.parquet(path)
    return spark.read.schema(documents.schema).parquet(path)


DOCUMENTS_SQL = f"""
SELECT a.id, canned_analysis_url, canned_analysis_title, tool_name, dataset_accession,
       dataset_title, repository_name, coalesce(entries, []) AS metadata
FROM canned_analysis a
LEFT JOIN tool t ON t.id = tool_fk
LEFT JOIN dataset d ON d.id = dataset_fk
LEFT JOIN repository r ON r.id = repository_fk
LEFT JOIN (
    SELECT id, list_sort(list(DISTINCT term_name || '=' || value)) AS entries
    FROM ({NAMED_METADATA_SQL}) WHERE value IS NOT NULL GROUP BY id
) m ON m.id = a.id
"""
