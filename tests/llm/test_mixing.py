"""Test Poisson resampling against the reference distribution and the target source weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import queries
from shelfmark.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    with_conflicting_columns,
)

WEIGHTS = {"web": 1, "books": 2, None: 1}


@pytest.fixture(scope="module")
def uneven(spark):
    sources = (
        ["web"] * 8_000 + ["books"] * 1_000 + [None] * 2_000 + ["unwanted"] * 1_000
    )
    return make_documents_df(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )


def reference_quantile(uniform, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_quantiles_match_poisson_distribution(spark):
    uniforms = [1e-9, 0.01, 0.3, 0.5, 0.77, 0.999, 1 - 1e-9]
    cases = [
        (u, mean) for u in uniforms for mean in (0.0, 1e-6, 0.4, 1.0, 7.5, 2_000.0)
    ]
    cases_df = make_df(spark, "uniform double, mean double", cases)
    quantiles_df = cases_df.withColumn(
        "count", poisson_quantile(F.col("uniform"), F.col("mean"))
    )
    assert_same_rows(
        quantiles_df, [(*case, reference_quantile(*case)) for case in cases]
    )


def test_computes_sampling_rates_from_weights_or_temperature(uneven):
    rates_df = compute_sampling_rates(uneven, WEIGHTS, epochs=2).select(
        "source", "share", "rate"
    )
    expected = [
        ("web", 0.25, 0.75),
        ("books", 0.5, 12),
        (None, 0.25, 3),
        ("unwanted", 0, 0),
    ]
    assert_same_rows(rates_df, expected)
    proportional_rates = [
        row.rate for row in compute_sampling_rates(uneven, temperature=1).collect()
    ]
    assert proportional_rates == pytest.approx([1] * 4)
    with pytest.raises(ValueError):
        compute_sampling_rates(uneven, {"web": -1})


def test_mix_matches_target_weights_overall_and_in_slices(uneven):
    rows = mix_sources(uneven, compute_sampling_rates(uneven, WEIGHTS)).collect()
    for subset, tolerance in [
        (rows, 0.015),
        (rows[:1_500], 0.04),
        (rows[-1_500:], 0.04),
    ]:
        shares = {
            name: n / len(subset)
            for name, n in Counter(row.source for row in subset).items()
        }
        assert shares == pytest.approx(
            {name: n / 4 for name, n in WEIGHTS.items()}, abs=tolerance
        )
    counts = Counter(row.doc_id for row in rows if row.source == "books")
    assert sum((n - 6) ** 2 for n in counts.values()) / 1_000 == pytest.approx(
        6, rel=0.15
    )
    copies = {(row.doc_id, row.copy) for row in rows if row.source == "books"}
    assert copies == {
        (doc_id, copy) for doc_id, n in counts.items() for copy in range(n)
    }


def test_mix_depends_on_seed_but_not_partitioning(uneven):
    rates_df = compute_sampling_rates(uneven)
    baseline_rows = mix_sources(uneven, rates_df).collect()
    assert mix_sources(uneven.repartition(5), rates_df).collect() == baseline_rows
    assert mix_sources(uneven, rates_df, seed=1).take(20) != baseline_rows[:20]


def test_replicates_edge_case_rows_with_all_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rates_df = make_df(
        spark, "source string, rate double", [(s, 15.0) for s in (None, "", "s", "t")]
    )
    mixed_df = mix_sources(docs_df, rates_df)
    assert mixed_df.columns == docs_df.columns
    generated_columns = ["copy", "shuffle_key"]
    assert set(mixed_df.drop(*generated_columns).collect()) == set(
        docs_df.drop(*generated_columns).collect()
    )
    for no_text_df in (docs_df.limit(0), docs_df.where("doc_id < 3 AND doc_id > 0")):
        assert mix_sources(no_text_df, compute_sampling_rates(no_text_df)).isEmpty()


def test_preserves_row_values_and_approximate_count_on_sample_data(spark):
    input_rows = {tuple(row.values()) for row in read_test_rows("documents")}
    mixed_rows = queries.source_mix(spark, get_test_data_dir()).collect()
    assert {row[:-2] for row in mixed_rows} <= input_rows
    assert len(mixed_rows) == pytest.approx(len(input_rows), rel=0.15)
