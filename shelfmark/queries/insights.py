"""Catalog-wide statistics, rankings and models."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import network, organisms, recommendations, statistics, topics
from shelfmark.queries.snapshot import Snapshot
from shelfmark.runtime import repartition_small_input
from shelfmark.storage.exports import write_tsv


def usage_by_repository_and_tool(spark: SparkSession, folder: str) -> DataFrame:
    """Count analyses and distinct analysed datasets by repository and tool, with subtotals."""
    snapshot = Snapshot(spark, folder)
    return statistics.compute_usage_stats(
        snapshot["canned_analysis"], snapshot["dataset"]
    )


USAGE_SQL = """
SELECT CASE grouping(repository_fk, tool_fk)
           WHEN 0 THEN 'repository_tool' WHEN 1 THEN 'repository' WHEN 2 THEN 'tool' ELSE 'all'
       END AS level,
       repository_fk, tool_fk, count(*) AS analyses, count(DISTINCT d.id) AS datasets
FROM canned_analysis LEFT JOIN dataset d ON d.id = dataset_fk
GROUP BY CUBE (repository_fk, tool_fk)
"""


def approx_tool_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct datasets and result URLs per tool."""
    return statistics.estimate_tool_coverage(Snapshot(spark, folder)["canned_analysis"])


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent (term, value) metadata pairs with approximate counts."""
    return statistics.find_frequent_values(
        Snapshot(spark, folder)["canned_analysis_metadata"]
    )


def approx_metadata_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each term's numeric values, for use in range filters."""
    snapshot = Snapshot(spark, folder)
    return statistics.compute_numeric_distribution(
        snapshot["canned_analysis_metadata"], snapshot["term"]
    )


def related_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tool's top five related tools, ranked by Jaccard similarity of their datasets."""
    return network.find_related_tools(Snapshot(spark, folder)["canned_analysis"])


RELATED_TOOLS_SQL = """
WITH used AS (
    SELECT tool_fk, dataset_fk, count(*) OVER (PARTITION BY tool_fk) AS size
    FROM canned_analysis WHERE tool_fk IS NOT NULL AND dataset_fk IS NOT NULL
    GROUP BY tool_fk, dataset_fk
), pairs AS (
    SELECT a.tool_fk, b.tool_fk AS related_tool_fk, count(*) AS shared_datasets,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM used a JOIN used b ON a.dataset_fk = b.dataset_fk AND a.tool_fk <> b.tool_fk
    GROUP BY a.tool_fk, b.tool_fk, a.size, b.size
)
SELECT tool_fk,
       (row_number() OVER (PARTITION BY tool_fk ORDER BY similarity DESC, related_tool_fk))::INT
           AS rank,
       related_tool_fk, shared_datasets, similarity
FROM pairs QUALIFY rank <= 5
"""


def related_dataset_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return datasets reachable from the most analysed one via shared analyses, with hop counts."""
    return network.find_related_datasets(Snapshot(spark, folder)["canned_analysis"])


def rank_datasets_and_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centrality of each dataset and tool in the analysis graph."""
    return network.compute_centrality(Snapshot(spark, folder)["canned_analysis"])


def recommend_tools(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five tools per dataset and write the evaluation metrics to a report."""
    snapshot = Snapshot(spark, folder)
    recommendations_df, metrics_df = recommendations.recommend_tools(
        snapshot["canned_analysis"]
    )
    write_tsv(metrics_df, snapshot.output("recommendation-quality"))
    return recommendations_df


def predict_organism(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each dataset's organism and write the held-out accuracy to a report."""
    snapshot = Snapshot(spark, folder)
    predictions_df, metrics_df = organisms.predict_organism(snapshot.catalog())
    write_tsv(metrics_df, snapshot.output("prediction-quality"))
    return predictions_df


def group_datasets_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each dataset a topic and return it with the topic's keywords."""
    return topics.group_by_topic(
        repartition_small_input(Snapshot(spark, folder)["dataset"])
    )
