"""Top-k item similarity search using the Jaccard similarity of group memberships."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.digests import row_digest, set_digest
from shelfmark.operators.joins import lookup, semi_join, anti_join
from shelfmark.operators.selection import union_by_name, top_n_per_group
from shelfmark.runtime import materialize, materialize_and_measure

MAX_SMALL_GROUP_SIZE = 256

_MATRIX_CELLS = 2**20


def top_k_similar(
    memberships: DataFrame, limit: int, max_small_group_size: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return the exact `limit` most similar items per item, given a numeric `item` and a `group`.

    Returns `item`, `rank`, `partner`, `shared` and `similarity`; ties go to the lower partner id.
    Overlaps are counted directly only in groups of up to `max_small_group_size` items, which bounds
    the work per row. Larger groups use equivalence classes; see `_add_large_group_overlaps`.
    """
    deduplicated = materialize(memberships.distinct())
    sizes = deduplicated.groupBy("item").agg(F.count("*").alias("size"))
    large_groups = materialize_and_measure(
        deduplicated.groupBy("group")
        .count()
        .where(F.col("count") > max_small_group_size)
    )
    overlaps = _small_group_overlaps(
        anti_join(deduplicated, large_groups.join_side, "group")
    )
    if large_groups.row_count:
        large_memberships = semi_join(deduplicated, large_groups.join_side, "group")
        overlaps = _add_large_group_overlaps(
            overlaps, large_memberships, sizes, limit, max_small_group_size
        )
    with_sizes = lookup(
        lookup(overlaps, sizes, "item"), sizes.toDF("partner", "other_size"), "partner"
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    scored = with_sizes.withColumn("similarity", F.col("shared") / union_size)
    top_k = top_n_per_group(scored, ["item"], [F.desc("similarity"), "partner"], limit)
    return top_k.select("item", "rank", "partner", "shared", "similarity")


def count_overlaps(
    memberships: DataFrame, max_small_group_size: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Count the groups `shared` by each `item` and other `partner`. Input rows must be distinct.

    Tasks multiply blocks of the group-by-item matrix to avoid emitting a row per group and pair.
    """
    large_groups = materialize_and_measure(
        memberships.groupBy("group")
        .count()
        .where(F.col("count") > max_small_group_size)
    )
    partial_counts = [
        _small_group_overlaps(anti_join(memberships, large_groups.join_side, "group"))
    ]
    if large_groups.row_count:
        partial_counts.append(
            _tiled_overlaps(
                semi_join(memberships, large_groups.join_side, "group"),
                max_small_group_size,
            )
        )
    return (
        union_by_name(partial_counts)
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )


def _small_group_overlaps(memberships: DataFrame) -> DataFrame:
    baskets = memberships.groupBy("group").agg(F.collect_list("item").alias("items"))
    return _sum_block_products(
        baskets.where(F.size("items") > 1).withColumn("partners", F.col("items"))
    )


def _tiled_overlaps(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Count overlaps by hashing items into tiles. Sorting co-locates groups with the same tile pair."""
    num_tiles = memberships.select("item").distinct().count() // tile_size + 1
    tile = F.pmod(F.xxhash64("item"), F.lit(num_tiles)).alias("tile")
    baskets = materialize(
        memberships.groupBy("group", tile).agg(F.collect_list("item").alias("items"))
    )
    tile_pairs = lookup(
        baskets, baskets.toDF("group", "other_tile", "partners"), "group", "inner"
    )
    return _sum_block_products(tile_pairs.orderBy("tile", "other_tile", "group"))


def _sum_block_products(baskets: DataFrame) -> DataFrame:
    blocks = baskets.select("items", "partners")
    products = blocks.mapInArrow(
        _compute_block_products, "item long, partner long, shared long"
    )
    return products.groupBy("item", "partner").agg(F.sum("shared").alias("shared"))


def _compute_block_products(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield overlap counts per block, recursively halving blocks whose matrices would be too large."""
    for block in blocks:
        items, partners = (
            np.unique(column.flatten().to_numpy()) for column in block.columns
        )
        max_width = max(len(items), len(partners))
        if len(block) > 1 and max_width * max(max_width, len(block)) > _MATRIX_CELLS:
            yield from _compute_block_products(
                [block[: len(block) // 2], block[len(block) // 2 :]]
            )
            continue
        product = _build_incidence_matrix(
            block["items"], items
        ).T @ _build_incidence_matrix(block["partners"], partners)
        overlaps = product.astype(np.int64) * (items[:, None] != partners)
        item_idx, partner_idx = overlaps.nonzero()
        yield pa.record_batch(
            {
                "item": items[item_idx],
                "partner": partners[partner_idx],
                "shared": overlaps[item_idx, partner_idx],
            }
        )


def _build_incidence_matrix(baskets: pa.ListArray, items: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(baskets), len(items)), np.float32)
    row_idx = np.repeat(np.arange(len(baskets)), baskets.value_lengths())
    matrix[row_idx, np.searchsorted(items, baskets.flatten().to_numpy())] = 1
    return matrix


def _add_large_group_overlaps(
    small_overlaps: DataFrame,
    memberships: DataFrame,
    sizes: DataFrame,
    limit: int,
    max_small_group_size: int,
) -> DataFrame:
    """Add the overlap counts from large groups without enumerating their item pairs.

    Items in exactly the same large groups form an equivalence class and have the same large-group
    overlap with any other item. Unless a pair also shares a small group, only the items with the
    fewest groups in a class can reach the top k, since they outrank the rest of the class. Only
    those items are therefore used as candidates.
    """
    signatures = memberships.groupBy("item").agg(
        set_digest(row_digest("group")).alias("signature")
    )
    class_ids = signatures.groupBy("signature").agg(F.min("item").alias("class"))
    classes = materialize(lookup(signatures, class_ids, "signature").drop("signature"))
    class_memberships = materialize(
        semi_join(memberships, classes.select("class").distinct().toDF("item"), "item")
    )
    self_overlaps = class_memberships.groupBy(
        "item", F.col("item").alias("partner")
    ).count()
    class_overlaps = materialize(
        count_overlaps(class_memberships, max_small_group_size).union(self_overlaps)
    ).toDF("class", "other_class", "wide_shared")
    smallest_items = top_n_per_group(
        classes.join(sizes, "item"), ["class"], ["size", "item"], limit + 1
    )
    representatives = smallest_items.select("class", "item").toDF(
        "other_class", "partner"
    )
    class_candidates = lookup(class_overlaps, representatives, "other_class", "inner")
    candidates = lookup(classes, class_candidates, "class", "inner").select(
        "item", "partner"
    )
    pairs = (
        union_by_name(
            [small_overlaps, candidates.where(F.col("item") != F.col("partner"))]
        )
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )
    partner_classes = classes.toDF("partner", "other_class")
    pairs_with_classes = lookup(
        lookup(pairs, classes, "item"), partner_classes, "partner"
    )
    return (
        lookup(pairs_with_classes, class_overlaps, ["class", "other_class"])
        .fillna(0, subset=["shared", "wide_shared"])
        .select(
            "item", "partner", (F.col("shared") + F.col("wide_shared")).alias("shared")
        )
    )
