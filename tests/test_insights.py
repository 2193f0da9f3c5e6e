"""Tests that check approximate statistics against exact results and models against holdout data."""

import bisect
import math
import random
import re
from collections import Counter

import pytest

from shelfmark.errors import RejectedInput
from shelfmark.plans import browsing, organisms, recommendations, statistics, topics
from shelfmark.queries import insights
from shelfmark.queries.snapshot import Snapshot
from shelfmark.schemas import DATASET, METADATA
from tests.brute_force import SnapshotTables, group_by
from tests.helpers import assert_same_rows, make_df


def test_approx_tool_coverage_is_within_tolerance(spark, folder, tables):
    rows = [row for row in tables["canned_analysis"] if row["tool_fk"] is not None]
    groups = {
        **group_by(rows, lambda row: ("tool", row["tool_fk"])),
        ("all", None): rows,
    }
    estimates = {
        row[:2]: row for row in insights.approx_tool_coverage(spark, folder).collect()
    }
    assert {key: row.analyses for key, row in estimates.items()} == {
        key: len(group) for key, group in groups.items()
    }
    count_pairs = [
        (estimates[key][estimate_col], len({row[source_col] for row in group} - {None}))
        for key, group in groups.items()
        for estimate_col, source_col in (
            ("datasets", "dataset_fk"),
            ("urls", "canned_analysis_url"),
        )
    ]
    assert all(
        abs(approx - exact) <= max(3, 0.15 * exact) for approx, exact in count_pairs
    )
    within_tolerance = [
        abs(approx - exact) <= max(2, 0.05 * exact) for approx, exact in count_pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(count_pairs)


def assert_frequent_values(result_df, pairs):
    counts = Counter(pair for pair in pairs if pair[1] is not None)
    total, rows = counts.total(), result_df.collect()
    assert {row[:2] for row in rows} >= {
        pair for pair, n in counts.items() if n >= 0.005 * total
    }
    for row in rows:
        assert row.total_rows == total and counts[row[:2]] >= 0.004 * total
        assert abs(row.estimated_rows - counts[row[:2]]) <= 0.001 * total


def test_finds_all_frequent_values(spark, folder, tables):
    pairs = [
        (row["term_fk"], row["value"]) for row in tables["canned_analysis_metadata"]
    ]
    assert_frequent_values(insights.approx_frequent_values(spark, folder), pairs)


def test_finds_frequent_values_when_sketches_overflow(spark):
    pairs = [(1, "a:b")] * 1_000 + [(-2, "")] * 1_500 + [(3, "just too rare")] * 799
    pairs += [(4, str(n)) for n in range(200_000 - len(pairs))]
    metadata_df = make_df(spark, "term_fk long, value string", pairs)
    assert_frequent_values(
        statistics.find_frequent_values(metadata_df.repartition(3)), pairs
    )
    assert (
        statistics.find_frequent_values(metadata_df.where("term_fk = 0")).count() == 0
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder, tables):
    term_names = {
        t["id"]: t["term_name"].lower()
        for t in tables["term"]
        if t["term_name"] is not None
    }
    numeric_values = [
        (term_names[row["term_fk"]], float(row["value"]))
        for row in tables["canned_analysis_metadata"]
        if row["term_fk"] in term_names
        and re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", row["value"] or "")
    ]
    by_term = group_by(
        (pair for pair in numeric_values if math.isfinite(pair[1])),
        lambda pair: pair[0],
    )
    rows = insights.approx_metadata_quantiles(spark, folder).collect()
    assert sorted(row.term_name for row in rows) == sorted(by_term)
    for row in rows:
        values = sorted(value for _, value in by_term[row.term_name])
        assert (row.value_count, row.minimum, row.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in statistics.QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 1 + 0.01 * len(values)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def split_holdout_pairs(tables):
    """Return the training tools for each dataset and the held-out (dataset, tool) pairs."""
    pairs = dict.fromkeys(
        (row["dataset_fk"], row["tool_fk"]) for row in tables["canned_analysis"]
    )
    by_dataset = group_by(
        (pair for pair in pairs if None not in pair), lambda pair: pair[0]
    )
    holdout = {group[-1] for group in by_dataset.values() if len(group) >= 3}
    return {
        key: {p[1] for p in set(group) - holdout} for key, group in by_dataset.items()
    }, holdout


def test_recommends_top_unused_tools_for_every_dataset(spark, folder, tables):
    train_tools, _ = split_holdout_pairs(tables)
    all_tools = set().union(*train_tools.values())
    by_dataset = group_by(
        sorted(insights.recommend_tools(spark, folder).collect()), lambda row: row[0]
    )
    for dataset_id, used_tools in train_tools.items():
        rows = by_dataset[dataset_id]
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5][
            : len(all_tools - used_tools)
        ]
        assert len({row.tool_fk for row in rows} & (all_tools - used_tools)) == len(
            rows
        )
        assert rows == sorted(rows, key=lambda row: -row.score)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_folder):
    train_tools, holdout = split_holdout_pairs(SnapshotTables(large_folder))
    usage_counts = Counter(tool for tools in train_tools.values() for tool in tools)
    popular_tools = sorted(usage_counts, key=lambda tool: (-usage_counts[tool], tool))
    baseline_hits = sum(
        tool in [t for t in popular_tools if t not in train_tools[d]][:5]
        for d, tool in holdout
    )
    analyses_df = Snapshot(spark, large_folder)["canned_analysis"]
    ranked_df, evaluation_df = recommendations.recommend_tools(analyses_df)
    hits = len(holdout & {(row.dataset_fk, row.tool_fk) for row in ranked_df.collect()})
    assert hits > 1.5 * baseline_hits
    num_pairs = len(holdout)
    assert tuple(evaluation_df.first()) == pytest.approx(
        (num_pairs, hits / num_pairs, baseline_hits / num_pairs)
    )


def test_label_is_most_frequent_organism_in_metadata(spark, folder, tables):
    organism_term_ids = {
        row["id"]
        for row in tables["term"]
        if (row["term_name"] or "").lower() == "organism"
    }
    dataset_by_analysis = {
        row["id"]: row["dataset_fk"] for row in tables["canned_analysis"]
    }
    organism_rows = [
        row
        for row in tables["canned_analysis_metadata"]
        if row["term_fk"] in organism_term_ids
    ]
    by_dataset = group_by(
        organism_rows, lambda row: dataset_by_analysis.get(row["canned_analysis_fk"])
    )
    expected = []
    for dataset in tables["dataset"]:
        if {dataset["dataset_title"], dataset["dataset_description"]} - {None, "", "-"}:
            values = [row["value"] or "" for row in by_dataset[dataset["id"]]]
            label_counts = Counter(value.strip(" ").lower() for value in values)
            label = max(
                sorted(label_counts.keys() - {""}), key=label_counts.get, default=None
            )
            expected.append((dataset["id"], label))
    rows = insights.predict_organism(spark, folder).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    train_labels = {row.label for row in rows if row.label and not row.held_out}
    assert all(
        row.predicted in train_labels and 0 <= row.confidence <= 1 for row in rows
    )
    assert all(row.label for row in rows if row.held_out)


def test_predictions_beat_majority_class_baseline_on_holdout(spark, large_folder):
    predictions_df, evaluation_df = organisms.predict_organism(
        Snapshot(spark, large_folder).catalog()
    )
    labelled_rows = predictions_df.dropna(subset="label").collect()
    is_correct = [row.label == row.predicted for row in labelled_rows if row.held_out]
    metrics = evaluation_df.first()
    assert 0.17 < len(is_correct) / len(labelled_rows) < 0.23
    assert metrics.accuracy == pytest.approx(sum(is_correct) / len(is_correct))
    assert metrics.accuracy > metrics.baseline_accuracy + 0.3


def test_holdout_labels_do_not_leak_into_training(catalog):
    predictions_df, _ = organisms.predict_organism(catalog, held_out_share=1)
    assert_same_rows(
        predictions_df.select("predicted", "confidence").distinct(), [(None, None)]
    )


def generate_synthetic_subjects(sizes):
    """Return each dataset's subject and synthetic rows whose titles mix subject and common words."""
    rng = random.Random(9)

    def make_title(subject):
        subject_words = [
            f"s{subject}w{n}" for n in rng.sample(range(12 + sizes[subject] // 30), 6)
        ]
        return " ".join(["the", "data", *subject_words, f"noise{rng.randrange(60)}"])

    subjects = [subject for subject, size in enumerate(sizes) for _ in range(size)]
    return subjects, [
        (n, None, make_title(subject)) for n, subject in enumerate(subjects)
    ]


@pytest.mark.parametrize("sizes", [[200] * 3, [700, *[100] * 5], [50] * 80])
def test_topics_recover_synthetic_subjects_and_keywords(spark, sizes):
    subjects, rows = generate_synthetic_subjects(sizes)
    datasets_df = make_df(spark, DATASET, [*rows, (-1, None, "-")])
    blank_row, *topic_rows = sorted(topics.group_by_topic(datasets_df).collect())
    assert blank_row == (-1, None, 1, None)
    groups = sorted({(subjects[row.id], *row[1:]) for row in topic_rows})
    assert [size for _, _, size, _ in groups] == sizes
    assert sorted(topic for _, topic, _, _ in groups) == list(range(1, len(sizes) + 1))
    assert all(words.count(f"s{subject}w") == 6 for subject, _, _, words in groups)


def test_rare_words_in_large_vocabulary_assign_topics_regardless_of_partitioning(
    spark, configure
):
    _, rows = generate_synthetic_subjects([40] * 3)
    shared_descriptions = [
        " ".join(f"r{n // 4}x{k}" for k in range(1_100)) for n in range(120)
    ]
    rows = [
        (n, None, f"{title} only{n}", shared_descriptions[n]) for n, _, title in rows
    ]
    rows += [(1_000 + n, None, f"only{n}") for n in range(120)]
    results = []
    for num_partitions in (2, 7):
        configure({"shuffle.partitions": str(num_partitions)})
        datasets_df = make_df(spark, DATASET, rows).repartition(num_partitions)
        results.append(
            {row.id: row for row in topics.group_by_topic(datasets_df).collect()}
        )
    assert results[0] == results[1]
    assert all(
        results[0][1_000 + n].topic == results[0][n].topic > 0 for n in range(120)
    )


def test_every_dataset_has_one_topic_row(spark, folder, tables):
    rows = insights.group_datasets_by_topic(spark, folder).collect()
    assert sorted(row.id for row in rows) == sorted(tables.values("dataset", "id"))
    assert {row.topic: row.topic_size for row in rows} == Counter(
        row.topic for row in rows
    )


def test_searches_support_custom_filters_and_keywords(catalog):
    non_mouse_df = browsing.search_by_metadata(catalog, [], [("ORGANISM", " Mouse")])
    assert non_mouse_df.count() == catalog.read("canned_analysis").count() - 4
    assert [
        row.id for row in browsing.search_by_keywords(catalog, ["Rat", "rat"]).collect()
    ] == [5]
    keywords = [f"word{n}" for n in range(70)]
    metadata_df = make_df(catalog.spark, METADATA, [(7, 1, " ".join(keywords))])
    catalog.append("canned_analysis_metadata", metadata_df)
    assert_same_rows(
        browsing.search_by_keywords(catalog, keywords), [(7, "deliver", 0, 0, 70)]
    )
    with pytest.raises(RejectedInput):
        browsing.search_by_keywords(catalog, ["two words"])
