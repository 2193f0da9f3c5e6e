"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper-level bitmaps would be
all ones. The corpus is therefore first split into candidate buckets (the `hood` column), such that
any two similar documents share a bucket:

1. Deduplicate: documents with identical shingle sets form one equivalence class.
2. Prune: a set can have only a limited number of shingles that a similar set lacks. A set with
   more unique shingles than that has no match, which eliminates most of a corpus.
3. Prefix filter: similar sets share one of their rarest shingles (Chaudhuri et al., ICDE 2006).
   Sets with such a shingle in common go to the same bucket.

Buckets are split into tiles of bounded size, and one signature tree per tile finds the similar
pairs. No step introduces false negatives; shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfmark.llm.documents import document_key, select_texts_for_udf
from shelfmark.llm.signature_tree import cluster_similar_sets, find_similar_pairs
from shelfmark.llm.word_arrays import (
    lengths_to_offsets,
    hash_strings,
    hash_windows,
    chunk_batches,
    split_words,
)
from shelfmark.operators.graphs import connected_components_from_edges
from shelfmark.operators.joins import lookup, semi_join, anti_join
from shelfmark.runtime import materialize, materialize_and_measure

_TILE_KEYS = ["hood", "row", "column"]
_BLOCK_SHINGLES = 1 << 19
# Each set counts as at least this many shingles in a block, which bounds the sets per tile.
_MIN_WEIGHT = 8192
# Extra share of the hash range that step 2 probes beyond the allowed mismatch. Only affects speed.
_PROBE_MARGIN_PERCENT = 12


class SimilarityJoin(NamedTuple):
    """Similar pairs of equivalence classes (identical shingle sets), and each class's members."""

    pairs: DataFrame
    members: DataFrame


class _PreparedCorpus(NamedTuple):
    """Each row's `set_id`, each class's representative `key`, and the candidate `sets`."""

    rows: DataFrame
    classes: DataFrame
    sets: DataFrame


def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    A text's shingle set holds its distinct `width`-word sequences, with A-Z lowercased; a shorter
    text is a single shingle. Two sets are similar if their intersection is at least `percent` of
    their union. Returns each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its
    group. A tile holds about twice `block_shingles` shingles, which doesn't affect the result.

    Null texts and texts without words never match. Similarity depends only on the text, so a row
    with a null or duplicate id is grouped by its own text. Other columns are ignored, and empty
    input returns no rows.
    """
    return _assign_groups(docs, width, percent, block_shingles).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = _BLOCK_SHINGLES,
) -> SimilarityJoin:
    """Return all similar pairs, with the same criteria and edge cases as `similarity_groups`.

    `members` has each row's `doc_id` and its `class_id`, the lowest id with the same shingle set.
    `pairs` has one row per pair of similar classes: `class_id`, the higher `other_id` and their
    `similarity`. The pair count is quadratic in the number of near-duplicates, so prefer
    `similarity_groups` when groups are sufficient.
    """
    corpus = _prepare_corpus(docs, width, percent)
    blocked = materialize(
        _with_blocks(
            _build_candidate_buckets(corpus.sets, percent),
            block_shingles,
            "own",
            "blocks",
        )
    )
    block_pairs = blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiles = block_pairs.withColumns(
        {"row": F.least("own", "other"), "column": F.greatest("own", "other")}
    )

    def find_tile_pairs(nodes: list[int], sets: list[np.ndarray]) -> list[tuple]:
        pairs = find_similar_pairs(sets, percent)
        return [
            (*sorted([nodes[a], nodes[b]]), similarity) for a, b, similarity in pairs
        ]

    edges = _apply_per_tile(
        tiles, corpus.sets, find_tile_pairs, "low long, high long, similarity double"
    )
    doc_pairs = edges.distinct()
    for side in ("low", "high"):
        doc_pairs = lookup(
            doc_pairs,
            corpus.sets.select("node", "key.doc_id").toDF(side, f"{side}_id"),
            side,
        )
    ids = F.sort_array(F.array("low_id", "high_id"))
    members = _with_representative(corpus.rows, corpus.classes)
    return SimilarityJoin(
        doc_pairs.select(
            ids[0].alias("class_id"), ids[1].alias("other_id"), "similarity"
        ),
        members.select("key.doc_id", F.col("first.doc_id").alias("class_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep exactly one row with the lowest id per similarity group, preserving all columns.

    Texts without words belong to no group and are always kept.
    """
    rows = _assign_groups(docs, width, percent, _BLOCK_SHINGLES).where(
        F.col("size") > 0
    )
    key_counts = rows.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize_and_measure(
        key_counts.where(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    deduplicated = anti_join(keyed_docs, duplicate_keys.join_side, "key").select("row")
    if not duplicate_keys.rows.where("stays").isEmpty():
        tied_rows = semi_join(
            keyed_docs, duplicate_keys.join_side.where("stays"), "key"
        ).groupBy("key")
        deduplicated = deduplicated.union(
            tied_rows.agg(F.min_by("row", F.to_json("row"))).drop("key")
        )
    return deduplicated.select("row.*")


def _assign_groups(
    docs: DataFrame, width: int, percent: int, block_shingles: int
) -> DataFrame:
    """Return each row's `key`, shingle set `size` and group representative key (`first`)."""
    rows, classes, sets = _prepare_corpus(docs, width, percent)
    components = _find_components(
        _build_candidate_buckets(sets, percent), sets, percent, block_shingles
    )
    labelled = _with_components(sets.select("node", "set_id", "key"), components)
    representatives = labelled.groupBy("component").agg(
        _representative_key().alias("first")
    )
    group_keys = lookup(labelled, representatives, "component").select(
        "set_id", F.col("first").alias("key")
    )
    keys_by_set = classes.select("set_id", "key").union(group_keys).groupBy("set_id")
    return _with_representative(
        rows, keys_by_set.agg(_representative_key().alias("key"))
    )


def _prepare_corpus(docs: DataFrame, width: int, percent: int) -> _PreparedCorpus:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the percentage from 1 to 100."
        )
    texts = select_texts_for_udf(docs, document_key().alias("key"))
    rows = materialize(_compute_shingles(texts, width, 0).drop("shingles"))
    classes = materialize(
        rows.where(F.col("size") > 0)
        .groupBy("set_id", "size")
        .agg(_representative_key().alias("key"), F.count("*").alias("copies"))
    )
    probes = _compute_shingles(texts, width, 100 - percent + _PROBE_MARGIN_PERCENT)
    candidate_keys = materialize_and_measure(
        _find_candidate_classes(classes, probes, percent)
    )
    sets = _compute_shingles(
        semi_join(texts, candidate_keys.join_side, "key"), width, 100
    )
    indexed_sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))
    return _PreparedCorpus(rows, classes, indexed_sets)


def _with_representative(rows: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = lookup(
        rows, representatives.select("set_id", F.col("key").alias("first")), "set_id"
    )
    return joined.select("key", "size", F.coalesce("first", "key").alias("first"))


def _representative_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _compute_shingles(texts: DataFrame, width: int, range_percent: int) -> DataFrame:
    """Return `key`, `set_id`, `size` and the `shingles` in the lowest `range_percent` of hash space."""
    max_hash = min(2**64 * range_percent // 100, 2**64 - 1) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split_words(pc.ascii_lower(chunk["text"]))
            windows = hash_windows(
                hash_strings(words.vocabulary)[words.codes], words.bounds, width
            )
            sets = [
                _deduplicate_sorted(hashes)
                for hashes in np.split(windows.hashes, windows.bounds[1:-1])
            ]
            samples = [
                full_set[: full_set.searchsorted(max_hash, "right")]
                for full_set in sets
            ]
            offsets = lengths_to_offsets(np.fromiter(map(len, samples), np.int64))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "set_id": list(map(xxhash.xxh3_128_digest, sets)),
                    "size": list(map(len, sets)),
                    "shingles": pa.ListArray.from_arrays(
                        offsets, np.concatenate(samples)
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        shingle_batches,
        f"key {key_type}, set_id binary, size long, shingles array<long>",
    )


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _min_overlap(percent: int) -> Column:
    return F.expr(f"(size * {percent} + 99) div 100")


def _find_candidate_classes(
    classes: DataFrame, probes: DataFrame, percent: int
) -> DataFrame:
    """Return the `key` of each class with few enough unique shingles to match another class.

    All documents probe the same part of the hash range, so counts within it are exact. A shingle is
    unique to a class if its document frequency equals the size of the class of its lowest-id
    document. Classes that share their lowest id cannot be told apart, so they remain candidates.
    """
    docs_by_shingle = probes.select(
        "key.doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = docs_by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    classes_with_id = classes.withColumn("doc_id", F.col("key.doc_id"))
    class_sizes = classes_with_id.groupBy("doc_id").agg(
        F.when(F.count("*") == 1, F.min("copies")).alias("copies")
    )
    counts = shingle_stats.groupBy("doc_id", "copies").agg(
        F.count("*").alias("private")
    )
    class_stats = lookup(
        classes_with_id,
        counts.join(class_sizes, ["doc_id", "copies"]).drop("copies"),
        "doc_id",
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    return class_stats.where(max_overlap >= _min_overlap(percent)).select("key")


def _build_candidate_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Return `hood` (bucket id), `node` and `weight` rows such that similar sets share a bucket.

    A set's prefix holds its rarest shared shingles. Each prefix shingle maps to the bucket of the
    set with the highest `typicality` among those with it in their prefix. This maps the many
    shingles common to near-duplicates to the same bucket, so each set is replicated to few buckets.

    If a shingle is the rarest that two sets share, any further overlap must come after it. This
    bounds the size of a matching set, so a set skips shingles with no set of a compatible size.
    """
    size, n_shared = F.col("size"), F.col("n_shared")
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().where(F.col("count") > 1)
    ranked = (
        lookup(postings, shared_shingles, "shingle", "inner")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "rarest"
            ),
            F.count("*").alias("n_shared"),
            (F.sum("count") / size).alias("typicality"),
        )
    )
    prefix_length = F.greatest(n_shared - _min_overlap(percent) + 1, F.lit(0)).cast(
        "int"
    )
    prefixes = materialize(
        ranked.withColumn("rarest", F.slice("rarest", 1, prefix_length))
    )
    prefix_postings = prefixes.select(
        "*", F.posexplode("rarest").alias("place", "shingle")
    ).withColumn(
        "reach", F.floor((n_shared - F.col("place")) * (100 + percent) / percent) - size
    )
    shingle_stats = prefix_postings.groupBy("shingle").agg(
        F.max(F.struct("typicality", "node"))["node"].alias("hood"),
        F.min(size).alias("smallest"),
        F.max("reach").alias("widest_reach"),
        F.count("*").alias("holders"),
    )
    members = lookup(
        prefix_postings, shingle_stats.where(F.col("holders") > 1), "shingle", "inner"
    ).where((F.col("smallest") <= F.col("reach")) & (size <= F.col("widest_reach")))
    weight = F.greatest(size, F.lit(_MIN_WEIGHT)).alias("weight")
    return materialize(members.select("hood", "node", weight).distinct())


def _find_components(
    members: DataFrame, sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return the `component` of every `node` except the lowest node of each component.

    A tile is a pair of blocks from one bucket. The first pass compares each block with the next one
    and with the bucket's most typical set, which covers all pairs for up to three blocks. In larger
    buckets it connects, in linear time, duplicates that are similar to each other or to their
    original. Connected sets need no further comparison, so the second pass only compares sets
    outside the largest component with every block.
    """

    def find_tile_edges(nodes: list[int], sets: list[np.ndarray]) -> list[tuple]:
        assignments = enumerate(cluster_similar_sets(sets, percent))
        return [
            (nodes[member], nodes[root])
            for member, root in assignments
            if member != root
        ]

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _apply_per_tile(tiles, sets, find_tile_edges, "high long, low long")

    blocked = materialize(_with_blocks(members, block_shingles, "column", "columns"))
    column = F.col("column")
    n_columns = F.col("columns")
    all_columns = F.sequence(F.lit(0), n_columns - 1)
    adjacent_columns = F.array_distinct(F.array(column, (column + 1) % n_columns))
    tile_column = F.explode(
        F.when(F.col("node") == F.col("hood"), all_columns).otherwise(adjacent_columns)
    )
    tiles = blocked.select(
        "hood", "node", F.lit(0).alias("row"), tile_column.alias("column")
    )
    components = connected_components_from_edges(find_edges(tiles))

    large_buckets = blocked.where(n_columns > 3)
    if (
        large_buckets.isEmpty()
        or (remaining := _outside_main_component(large_buckets, components)).isEmpty()
    ):
        return components
    row_blocks = materialize(_with_blocks(remaining, block_shingles, "row", "rows"))
    row_tiles = row_blocks.withColumn("column", F.explode(all_columns))
    column_blocks = lookup(
        large_buckets, row_blocks.select("hood", "rows").distinct(), "hood", "inner"
    )
    column_tiles = column_blocks.withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    tiles = (
        row_tiles.select(*_TILE_KEYS, "node")
        .union(column_tiles.select(*_TILE_KEYS, "node"))
        .distinct()
    )
    return connected_components_from_edges(find_edges(tiles).union(components))


def _with_blocks(
    members: DataFrame, block_shingles: int, block_col: str, count_col: str
) -> DataFrame:
    n_blocks = F.least(F.ceil(F.sum("weight") / block_shingles), F.count("*")).cast(
        "int"
    )
    with_counts = lookup(
        members, members.groupBy("hood").agg(n_blocks.alias(count_col)), "hood"
    )
    return with_counts.withColumn(block_col, F.pmod(F.hash("node"), F.col(count_col)))


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(nodes, components, "node")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _outside_main_component(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = _with_components(members, components)
    component_sizes = labelled.groupBy("hood", "component").count()
    largest = component_sizes.groupBy("hood").agg(
        F.max(F.struct("count", "component")).alias("main")
    )
    remaining = lookup(labelled, largest, "hood").where(
        F.col("component") != F.col("main.component")
    )
    return materialize(remaining.select(members.columns))


def _apply_per_tile(
    tiles: DataFrame,
    sets: DataFrame,
    search_fn: Callable[[list[int], list[np.ndarray]], list[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `search_fn` to each tile's nodes (in ascending order) and their shingle sets."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        shingles = tile["shingles"].combine_chunks()
        shingle_sets = np.split(
            shingles.values.to_numpy(), shingles.offsets.to_numpy()[1:-1]
        )
        results = pa.array(search_fn(tile["node"].to_pylist(), shingle_sets), row_type)
        return pa.Table.from_struct_array(results)

    tile_nodes = materialize_and_measure(tiles.select(*_TILE_KEYS, "node")).join_side
    tile_sets = lookup(tile_nodes, sets.select("node", "shingles"), "node", "inner")
    return tile_sets.groupBy(_TILE_KEYS).applyInArrow(process_tile, schema)
