"""PageRank on an undirected bipartite graph."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup
from shelfmark.operators.numbering import assign_sequential_ids
from shelfmark.runtime import materialize, materialize_and_measure

BROADCAST_NODE_THRESHOLD = 20_000


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    broadcast_threshold: int = BROADCAST_NODE_THRESHOLD,
) -> DataFrame:
    """Return `is_right`, `id`, `degree` and `score` per node after a fixed number of iterations.

    Takes distinct pairs of `left` and `right` ids. Initial scores are uniform and sum to 1. If the
    right side has at most `broadcast_threshold` nodes, no iteration shuffles the edges; otherwise
    every iteration does.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one step.")
    edges = materialize(edges)
    right_nodes = materialize_and_measure(
        edges.groupBy("right").agg(F.count("*").alias("degree"))
    )
    if 0 < right_nodes.row_count <= broadcast_threshold:
        return _page_rank_with_broadcast(edges, right_nodes.rows, iterations, damping)
    return _page_rank_with_joins(edges, iterations, damping)


def _page_rank_with_joins(
    edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    both_directions = F.stack(
        F.lit(2), F.lit(False), "left", "right", F.lit(True), "right", "left"
    )
    directed_edges = edges.select(both_directions.alias("is_right", "id", "neighbour"))
    node_keys = ["is_right", "id"]
    nodes = materialize_and_measure(
        directed_edges.groupBy(*node_keys).agg(F.count("*").alias("degree"))
    )
    initial_score = 1 / max(nodes.row_count, 1)
    nodes = nodes._replace(rows=nodes.rows.withColumn("score", F.lit(initial_score)))
    score = (1 - damping) * initial_score + damping * F.sum(
        F.col("score") / F.col("degree")
    )
    for _ in range(iterations):
        nodes = materialize_and_measure(
            lookup(directed_edges, nodes.join_side, node_keys, "inner")
            .groupBy(
                (~F.col("is_right")).alias("is_right"), F.col("neighbour").alias("id")
            )
            .agg(F.count("*").alias("degree"), score.alias("score"))
        )
    return nodes.rows


def _page_rank_with_broadcast(
    edges: DataFrame, right_nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank by broadcasting the right-side scores as a small vector.

    Each left node is one row with an adjacency list of vector indexes. One pass over these rows
    propagates scores from right to left and back, covering two iterations. Two consecutive vectors
    are tracked because the final left scores depend on the second-to-last right scores.
    """
    indexed = assign_sequential_ids(right_nodes, ["right"], "index", start=0)
    degrees = np.array(
        [row.degree for row in sorted(indexed.select("index", "degree").collect())]
    )
    left_nodes = materialize(
        edges.join(F.broadcast(indexed), "right")
        .groupBy("left")
        .agg(F.collect_list("index").alias("indexes"), F.count("*").alias("degree"))
    )
    initial_score = 1 / (left_nodes.count() + len(degrees))
    teleport_score = (1 - damping) * initial_score

    def compute_left_score(right_scores: np.ndarray | None) -> Column:
        if right_scores is None:
            return F.lit(initial_score)
        contributions = _vector_literal(right_scores / degrees)
        return teleport_score + damping * F.aggregate(
            "indexes", F.lit(0.0), lambda acc, i: acc + contributions[i]
        )

    def run_two_iterations(vectors: list[np.ndarray | None]) -> list[np.ndarray]:
        contributions = {
            f"share{n}": compute_left_score(v) / F.col("degree")
            for n, v in enumerate(vectors)
        }
        messages = left_nodes.withColumns(contributions).select(
            F.explode("indexes").alias("index"), *contributions
        )
        totals = np.array(
            sorted(messages.groupBy("index").sum(*contributions).collect())
        )
        return list(teleport_score + damping * totals.T[1:])

    # None represents the vector before initialization and yields the uniform initial left scores.
    initial_vector = np.full(len(degrees), initial_score)
    vectors = (
        [initial_vector, *run_two_iterations([None])]
        if iterations % 2
        else [None, initial_vector]
    )
    for _ in range(iterations // 2):
        vectors = run_two_iterations(vectors)
    left = left_nodes.select(
        F.lit(False), "left", "degree", compute_left_score(vectors[0])
    )
    right = indexed.select(
        F.lit(True), "right", "degree", _vector_literal(vectors[1])[F.col("index")]
    )
    return left.union(right).toDF("is_right", "id", "degree", "score")


def _vector_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")
