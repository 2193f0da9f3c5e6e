"""Tests for the generic operators on small and skewed inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmark import runtime
from shelfmark.errors import RejectedInput
from shelfmark.operators import (
    draws,
    graphs,
    joins,
    numbering,
    selection,
    similarity,
    validation,
)
from shelfmark.operators.fuzzy import edit_distance_join
from shelfmark.operators.page_rank import page_rank
from shelfmark.operators.surrogate_keys import get_or_create_ids
from shelfmark.operators.waves import split_into_batches
from tests import brute_force
from tests.helpers import assert_same_rows, get_executed_plan, make_df

NO_COALESCE_CONF = {"adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 90,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    return spark.range(90_000).withColumn("key", key.cast("string"))


def get_max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_sequential_ids_follow_sort_order_regardless_of_partitioning(
    spark, configure, partitions
):
    configure({**NO_COALESCE_CONF, "shuffle.partitions": str(partitions)})
    names = ["Z", "a", "é", "\N{REPLACEMENT CHARACTER}", "🧬", *map(str, range(40))]
    df = make_df(spark, "name string", [(name,) for name in names]).repartition(
        partitions
    )
    numbered_df = numbering.assign_sequential_ids(df, ["name"], start=2**40)
    assert_same_rows(numbered_df.select("id", "name"), enumerate(sorted(names), 2**40))
    assert numbering.assign_sequential_ids(df.where("name = ''"), ["name"]).count() == 0


def test_row_numbering_spreads_skewed_key_across_partitions(skewed, configure):
    configure({**NO_COALESCE_CONF, "shuffle.partitions": "16"})
    numbered_df = numbering.row_number_per_group(skewed, "key", ["id"], "number").where(
        "key = '0'"
    )
    ids = [row.id for row in numbered_df.orderBy("number").collect()]
    assert ids == sorted(ids)
    assert numbered_df.agg(F.min("number"), F.max("number")).first() == (
        0,
        len(ids) - 1,
    )
    assert (
        get_max_partition_fraction(
            numbering.assign_sequential_ids(skewed, ["key", "id"], "number")
        )
        < 0.15
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_uses_skew_join_when_broadcast_is_disabled(
    spark, skewed, configure, how
):
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "shuffle.partitions": "32",
            "adaptive.forceOptimizeSkewedJoin": "false",
            "adaptive.advisoryPartitionSizeInBytes": "8k",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    dimension_df = spark.range(2_000).withColumn(
        "key", (F.col("id") % 900).cast("string")
    )
    joined_df = joins.lookup(
        skewed, joins.min_id_per_key(dimension_df, F.col("key"), "fk"), "key", how
    )
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").sum())


def test_null_join_keys_never_match(spark):
    df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    dimension_df = make_df(spark, "key string, fk int", [(None, 1), ("a", 2), ("a", 3)])
    expected = [(None, None), ("", None), ("a", 2), ("a", 3)]
    assert_same_rows(joins.lookup(df, dimension_df, "key"), expected)
    assert_same_rows(joins.anti_join(df, dimension_df, "key"), [(None,), ("",)])
    assert_same_rows(joins.missing_keys(df, dimension_df, "key"), [("",)])


def test_groups_are_partially_aggregated_before_shuffle(skewed):
    top_n_df = selection.top_n_per_group(skewed, ["key"], ["id"], 3)
    assert "Partial" in get_executed_plan(top_n_df).split("Exchange")[1]
    first_df = selection.keep_first(skewed, ["key"], ["id"])
    assert "partial_min_by" in get_executed_plan(first_df).split("Exchange")[1]


def test_keep_first_and_keep_last_return_entire_rows(spark):
    df = make_df(
        spark, "key string, place int, text string", [(None, 1), (None, 2, "late")]
    )
    assert_same_rows(selection.keep_first(df, ["key"], ["place"]), [(None, 1, None)])
    assert_same_rows(selection.keep_last(df, ["key"], ["place"]), [(None, 2, "late")])


def test_get_or_create_ids_reuses_min_id_and_assigns_new_ids(spark):
    dimension_df = make_df(
        spark, "id long, name string", [(9, "A"), (4, "a"), (12, None)]
    )
    keys_df = make_df(spark, "name string", [("c",), ("a",), ("",)])
    ids_df, created_df = get_or_create_ids(
        keys_df, "name", dimension_df, F.lower("name")
    )
    assert_same_rows(ids_df, [("a", 4, False), ("", 13, True), ("c", 14, True)])
    assert_same_rows(created_df, [("", 13), ("c", 14)])


def test_broadcasts_only_when_measured_size_is_within_threshold(
    skewed, configure, monkeypatch
):
    configure({"autoBroadcastJoinThreshold": "-1"})
    measured_keys = runtime.materialize_and_measure(joins.distinct_keys(skewed, "key"))
    assert measured_keys.row_count == 1_000
    assert "Broadcast" in get_executed_plan(
        joins.anti_join(skewed, measured_keys.join_side, "key")
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", measured_keys.size - 1)
    assert "Broadcast" not in get_executed_plan(
        joins.anti_join(skewed, measured_keys.join_side, "key")
    )


@pytest.mark.parametrize(("rows", "waves"), [(0, 0), (50, 1), (400, 8)])
def test_split_into_batches_reads_each_row_twice_regardless_of_batch_count(
    spark, rows, waves
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    keys_df = spark.range(rows).mapInArrow(count_reads, "id long")
    batches = [batch_df.collect() for batch_df in split_into_batches(keys_df, "id", 50)]
    assert sorted(row.id for batch in batches for row in batch) == list(range(rows))
    assert (len(batches), rows_read.value) == (waves, 2 * rows)


def test_validation_errors_have_concise_messages(spark):
    df = spark.range(1_000)
    with pytest.raises(RejectedInput, match=r"^Bad: 0, 1, .*, 19 and more$"):
        validation.raise_if_any(df, "id", "Bad")
    with pytest.raises(
        RejectedInput, match="Missing columns: a. Required: a, id. Found: id."
    ):
        validation.require_columns(df, ["a", "id"])
    with pytest.raises(RejectedInput, match="more than 999 ids"):
        validation.collect_at_most(df, 999, "ids")


def test_small_and_large_samples_match_permutation_prefix(spark, monkeypatch):
    keys_df = spark.range(500)
    expected = draws.shuffle(keys_df, "id").where("position <= 20").collect()
    assert_same_rows(draws.draw(keys_df.repartition(7), "id", 20), expected)
    monkeypatch.setattr(draws, "SMALL_DRAW", 10)
    assert_same_rows(draws.draw(keys_df, "id", 20), expected)


def test_permutations_are_uniformly_distributed(spark):
    rows = (
        draws.shuffle_per_round(spark.range(3), "id", 6_000)
        .orderBy("position")
        .collect()
    )
    permutation_counts = Counter(
        tuple(row.id for row in rows[n : n + 3]) for n in range(0, len(rows), 3)
    )
    assert len(permutation_counts) == 6
    assert all(880 < count < 1_120 for count in permutation_counts.values())


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("aé🧬", k=rng.randint(0, 8))) for _ in range(300)}
    )
    queries_df = make_df(spark, "query string", [(word,) for word in words])
    distances = [(a, b, brute_force.edit_distance(a, b)) for a in words for b in words]
    matches_df = edit_distance_join(
        queries_df, "query", queries_df.toDF("name"), "name", 2
    )
    assert_same_rows(matches_df, [pair for pair in distances if pair[2] <= 2])


@pytest.mark.parametrize("narrow_group", [1, 6, 100])
def test_top_k_similar_is_exact_for_any_group_size_threshold(
    spark, monkeypatch, narrow_group
):
    monkeypatch.setattr(similarity, "_MATRIX_CELLS", 1_000)
    rng = random.Random(3)
    group_sizes = [60, 35, 20, *[rng.randint(1, 5) for _ in range(40)]]
    memberships = [
        (i, g)
        for g, size in enumerate(group_sizes)
        for i in rng.sample(range(70), size)
    ]
    item_groups = {
        i: {g for item, g in memberships if item == i} for i, _ in memberships
    }
    expected = []
    for item, groups in item_groups.items():
        neighbors = sorted(
            (
                -len(groups & other_groups) / len(groups | other_groups),
                other_item,
                len(groups & other_groups),
            )
            for other_item, other_groups in item_groups.items()
            if other_item != item and groups & other_groups
        )
        expected += [
            (item, rank, p[1], p[2], -p[0]) for rank, p in enumerate(neighbors[:3], 1)
        ]
    memberships_df = make_df(spark, "item long, group long", memberships * 2)
    assert_same_rows(
        similarity.top_k_similar(memberships_df, 3, narrow_group), expected
    )
    overlaps = [
        (a, b, len(item_groups[a] & item_groups[b]))
        for a in item_groups
        for b in item_groups
        if a != b
    ]
    overlaps_df = similarity.count_overlaps(memberships_df.distinct(), narrow_group)
    assert_same_rows(overlaps_df, [pair for pair in overlaps if pair[2]])


@pytest.mark.parametrize("links_per_merge", [10_000, 800])
def test_connected_components_handles_long_chains_and_hubs(
    spark, configure, monkeypatch, links_per_merge
):
    configure(NO_COALESCE_CONF)
    monkeypatch.setattr(graphs, "_LINKS_PER_MERGE", links_per_merge)
    nodes = random.Random(4).sample(range(-1_000, 2_000), 3_000)
    chain_nodes = nodes[:1_500]
    hub_nodes = nodes[1_500:2_900]
    isolated_nodes = nodes[2_900:]
    memberships = [
        (node, f"link {n + offset}")
        for n, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    memberships += [(node, "hub") for node in hub_nodes] + [
        (node, str(node)) for node in isolated_nodes
    ]
    components_df = graphs.connected_components(
        make_df(spark, "node long, group string", memberships)
    )
    expected = [
        (node, min(component))
        for component in (chain_nodes, hub_nodes)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(components_df, expected)
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**6
    )


@pytest.mark.parametrize("few_keys", [1_000, 10])
def test_bfs_distances_match_brute_force(spark, monkeypatch, few_keys):
    monkeypatch.setattr(graphs, "_FEW_KEYS", few_keys)
    monkeypatch.setattr(graphs, "_LEVELS_PER_UNION", 3)
    rng = random.Random(5)
    memberships = [(rng.randrange(150), rng.randrange(120)) for _ in range(330)]
    start_df = make_df(spark, "node long", [memberships[0][:1]])
    distances_df = graphs.bfs_distances(
        start_df, make_df(spark, "node long, group long", memberships)
    )
    assert_same_rows(
        distances_df, brute_force.breadth_first_search(memberships[0][0], memberships)
    )


@pytest.mark.parametrize(("few", "steps"), [(100, 1), (100, 4), (100, 5), (2, 4)])
def test_both_page_rank_strategies_match_brute_force(spark, few, steps):
    rng = random.Random(6)
    edges = {(rng.randrange(40), rng.randrange(9)) for _ in range(90)}
    ranked_rows = page_rank(
        make_df(spark, "left long, right long", edges), steps, 0.85, few
    ).collect()
    expected = brute_force.page_rank([((False, a), (True, b)) for a, b in edges], steps)
    assert {row[:3]: row.score for row in ranked_rows} == pytest.approx(
        expected, rel=1e-12, abs=0
    )


@pytest.mark.parametrize(("words", "most_keys"), [(joins._BITMAP_WORDS, 105), (4, 500)])
def test_approximate_semi_join_keeps_all_rows_per_key_with_no_false_negatives(
    spark, skewed, monkeypatch, words, most_keys
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    keys_df = spark.range(100).select(F.col("id").cast("string").alias("key"))
    counts_by_key = dict(
        joins.approximate_semi_join(skewed, keys_df, "key")
        .groupBy("key")
        .count()
        .collect()
    )
    assert (
        counts_by_key.items() <= dict(skewed.groupBy("key").count().collect()).items()
    )
    assert (
        counts_by_key.keys() >= set(map(str, range(100)))
        and len(counts_by_key) <= most_keys
    )
    assert joins.approximate_semi_join(skewed, keys_df.limit(0), "key").isEmpty()
