"""Graph algorithms implemented with joins and aggregations.

No step collects a node's neighbours into one row or joins them pairwise, so the cost of a hub is
linear in its degree. Loops materialize their state to keep query plans short and to tolerate
executor loss.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup, semi_join, anti_join
from shelfmark.operators.selection import union_by_name
from shelfmark.runtime import (
    materialize,
    materialize_as_table,
    materialize_and_measure,
    get_shared_folder,
)
from shelfmark.storage.folders import OwnedFolder

_LINKS_PER_MERGE = 2_000_000
_LEVELS_PER_UNION = 32
# Maximum number of keys to collect to the driver for predicate pushdown.
_FEW_KEYS = 1_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find connected components, treating nodes that share a group as connected.

    Takes `node` and `group`. Returns `node` and `component`, the minimum node id in its component.
    The minimum node of each component is omitted from the result.
    """
    group_minimums = memberships.groupBy("group").agg(F.min("node").alias("low"))
    return connected_components_from_edges(
        lookup(memberships, group_minimums, "group").select("node", "low")
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, but for a two-column edge list of (higher id, lower id).

    Each task contracts a bounded subset of the edges. These passes alternate with the large-star
    and small-star steps of Kiveris et al. (SoCC 2014), so a path needs about log(length) passes.
    """
    spark = edges.sparkSession
    is_descending = F.col("high") > F.col("low")
    current_edges = materialize_and_measure(
        edges.toDF("high", "low").where(is_descending).distinct()
    )
    while True:
        num_tasks = current_edges.row_count // _LINKS_PER_MERGE + 1
        contracted = current_edges.rows.coalesce(num_tasks).mapInArrow(
            _contract_partition, "high long, low long"
        )
        folder = OwnedFolder(spark, get_shared_folder(spark), "links")
        contracted.write.parquet(f"{folder.path}/stars")
        stars = spark.read.schema(contracted.schema).parquet(f"{folder.path}/stars")
        if num_tasks == 1 or _is_star_forest(stars):
            return stars.toDF("node", "component")
        current_edges = materialize_and_measure(
            _small_star(_large_star(stars)).where(is_descending).distinct()
        )
        folder.remove()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup(edges, min_neighbours, "high").select(
        source.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("points"), F.count("*").alias("links")
    )
    return nodes.where(F.col("points") & (F.col("links") > 1)).isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into stars locally to reduce the number of passes."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= _LINKS_PER_MERGE:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})


def bfs_distances(start: DataFrame, memberships: DataFrame) -> DataFrame:
    """Run a breadth-first search, treating nodes that share a group as neighbours.

    `start` holds the source nodes in `node`, and `memberships` holds `node` and `group`. Returns
    each reachable `node` with its shortest distance in `hops` and its predecessor in `via`, which
    is its lowest neighbour in the previous level.

    Memberships are stored twice, sorted by node and by group, so a small frontier reads only the
    relevant row groups. Larger frontiers need a full scan, so visited nodes are pruned whenever
    they make up more than half of the stored nodes.
    """
    groups = memberships.groupBy("group").agg(
        (F.min("node") < F.max("node")).alias("ties")
    )
    by_node, by_group = _materialize_sorted_copies(
        semi_join(memberships, groups.where("ties"), "group").distinct()
    )
    frontier = previous = _materialize_or_inline(
        start.select("node", F.lit(None).cast("long").alias("via"))
    )
    levels = []
    hops = 0
    num_visited = 0
    num_stored = by_node.select("node").distinct().count()
    while True:
        if frontier.keys is None and 2 * num_visited > num_stored:
            by_node, by_group = _materialize_sorted_copies(
                anti_join(by_node, union_by_name(levels), "node")
            )
            num_visited, num_stored = 0, num_stored - num_visited
        levels.append(frontier.rows.select("node", F.lit(hops).alias("hops"), "via"))
        if frontier.size == 0:
            return union_by_name(levels)
        if len(levels) == _LEVELS_PER_UNION:
            levels = [materialize(union_by_name(levels).hint("rebalance"))]
        frontier_groups = _materialize_or_inline(
            frontier.ties_in(by_node).groupBy("group").agg(F.min("node").alias("via"))
        )
        neighbours = lookup(
            frontier_groups.near(by_group), frontier_groups.rows, "group", "inner"
        )
        # A neighbour of the frontier is unvisited unless it is in one of the last two levels.
        recent_nodes = union_by_name([frontier.rows, previous.rows]).select("node")
        candidates = union_by_name(
            [neighbours.select("node", "via"), recent_nodes]
        ).groupBy("node")
        predecessor = F.when(F.every(F.col("via").isNotNull()), F.min("via"))
        previous = frontier
        frontier = _materialize_or_inline(
            candidates.agg(predecessor.alias("via")).dropna()
        )
        hops = hops + 1
        num_visited = num_visited + previous.size


class _MaterializedRows(NamedTuple):
    """A materialized DataFrame and its row count. If it is small, `keys` holds its first column."""

    rows: DataFrame
    size: int
    keys: list | None

    def near(self, memberships: DataFrame) -> DataFrame:
        """Filter `memberships` by key if the keys were collected; otherwise return it unchanged."""
        return (
            memberships
            if self.keys is None
            else memberships.where(memberships[self.rows.columns[0]].isin(self.keys))
        )

    def ties_in(self, memberships: DataFrame) -> DataFrame:
        """Filter `memberships` by key, using a semi join if the keys were not collected."""
        key = self.rows.columns[0]
        return (
            semi_join(memberships, self.rows, key)
            if self.keys is None
            else self.near(memberships)
        )


def _materialize_or_inline(rows: DataFrame) -> _MaterializedRows:
    """Inline a small result into the query plan to avoid a checkpoint; materialize a larger one."""
    head = rows.limit(_FEW_KEYS + 1).toArrow()
    if len(head) > _FEW_KEYS:
        materialized_df = materialize_as_table(rows)
        return _MaterializedRows(materialized_df, materialized_df.count(), None)
    local_df = rows.sparkSession.createDataFrame(head, rows.schema)
    return _MaterializedRows(local_df, len(head), head.column(0).to_pylist())


def _materialize_sorted_copies(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    by_node = materialize_as_table(memberships.orderBy("node", "group"))
    return by_node, materialize_as_table(by_node.orderBy("group", "node"))
