"""Graph analytics on the datasets and tools linked by analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.graphs import bfs_distances
from shelfmark.operators.page_rank import page_rank
from shelfmark.operators.selection import filter_not_null
from shelfmark.operators.similarity import top_k_similar


def find_related_tools(analyses_df: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the `top_k` most similar tools for each tool, based on shared datasets."""
    memberships_df = _get_dataset_tool_pairs(analyses_df).toDF("group", "item")
    related_df = top_k_similar(memberships_df, top_k)
    return related_df.toDF(
        "tool_fk", "rank", "related_tool_fk", "shared_datasets", "similarity"
    )


def find_related_datasets(
    analyses_df: DataFrame, start_id: int | None = None
) -> DataFrame:
    """Return the datasets reachable from `start_id` via shared analysis URLs, with hop counts.

    If `start_id` is None, the search starts from the dataset with the most analyses.
    """
    memberships_df = filter_not_null(analyses_df, "dataset_fk").select(
        F.col("dataset_fk").alias("node"), F.col("canned_analysis_url").alias("group")
    )
    candidates_df = (
        memberships_df
        if start_id is None
        else memberships_df.where(F.col("node") == start_id)
    )
    start_node_df = (
        candidates_df.groupBy("node").count().orderBy(F.desc("count"), "node").limit(1)
    )
    distances_df = bfs_distances(
        start_node_df, memberships_df.where(F.col("group") != "")
    )
    return distances_df.toDF("dataset_fk", "hops", "via_dataset_fk")


def compute_centrality(
    analyses_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the bipartite graph of datasets and tools linked by analyses."""
    edges_df = _get_dataset_tool_pairs(analyses_df).distinct().toDF("left", "right")
    node_type = F.when(F.col("is_right"), "tool").otherwise("dataset").alias("kind")
    return page_rank(edges_df, iterations, damping).select(
        node_type, "id", "degree", "score"
    )


def _get_dataset_tool_pairs(analyses_df: DataFrame) -> DataFrame:
    return filter_not_null(analyses_df, "dataset_fk", "tool_fk").select(
        "dataset_fk", "tool_fk"
    )
