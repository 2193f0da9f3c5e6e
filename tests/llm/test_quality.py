"""Tests for the quality rules against SQL and pure-Python reference implementations."""

import random
from collections import Counter

from pyspark.sql import functions as F

from shelfmark.llm import queries
from shelfmark.llm.quality import SYMBOL_PATTERN, QualityThresholds, apply_quality_rules
from tests.helpers import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_test_data_dir,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_word_count = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def test_counts_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "a\n",
        "b\t",
        "\r\n",
        "#🧬 ",
        "a b c d e f g ",
        "\xa0",
        "<|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)
    ]
    rows = list(enumerate(random_texts)) + EDGE_CASE_ROWS + [(8, "again " * 30_000)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = apply_quality_rules(docs_df)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text, *_ in rows]
    assert_same_rows(result_df.select(*COUNT_COLUMNS, "base_failed"), expected)
    assert result_df.where("kept AND base_failed").isEmpty() and not uses_python_udf(
        result_df
    )
    assert get_executed_plan(result_df.where("kept")).count(SYMBOL_PATTERN) == 1
    assert apply_quality_rules(docs_df.limit(0)).isEmpty()


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    notice = generate_text("notice", 70)
    footers = ["Since 2016, Acme", "SINCE 2017 ACME!", " since 1 acme", "Since 5 Acme"]
    rows = [
        (n, f"{generate_text(n)}\n---\n\n{footer}", None, "big")
        for n, footer in enumerate(footers)
    ]
    rows += [
        (10 + n, f"{notice}\n{generate_text(n, 20 + 5 * n)}", None, None)
        for n in range(4)
    ]
    rows += [
        (20 + n, f"{generate_text(20)}\n{footers[0]}", None, "copies") for n in range(9)
    ]
    expected = [(n, True, 1, 3, f"{generate_text(n)}\n---\n") for n in range(4)]
    expected += [
        (10 + n, n >= 2, 1, 70, generate_text(n, 20 + 5 * n)) for n in range(4)
    ]
    expected += [(doc_id, True, 0, 0, text) for doc_id, text, *_ in rows[8:]]
    result_columns = [
        "doc_id",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "clean_text",
    ]
    assert_same_rows(
        apply_quality_rules(make_documents_df(spark, rows)).select(result_columns),
        expected,
    )


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    line_frequencies = {"few": 3, "some": 6, "many": 9}
    rows = [
        (
            None,
            "\n".join(
                [
                    generate_text(n),
                    *(line for line in line_frequencies if n < line_frequencies[line]),
                ]
            ),
            None,
            url,
        )
        for url, doc_count in [("http://a.example/1", 10), ("http://b.example/2", 400)]
        for n in range(doc_count)
    ]
    thresholds = QualityThresholds(line_share=0.1, rare_line=3, common_line=8)
    host = F.parse_url("source", F.lit("HOST"))
    result_df = apply_quality_rules(make_documents_df(spark, rows), host, thresholds)
    remaining_lines = Counter(
        line for row in result_df.collect() for line in row.clean_text.split("\n")[1:]
    )
    assert remaining_lines == {"few": 6, "some": 6}


def test_counts_match_sql_on_sample_documents(spark):
    result_df = queries.quality_verdicts(spark, get_test_data_dir())
    counts_df = result_df.select(*COUNT_COLUMNS, "base_failed")
    assert_matches_sql(counts_df, get_test_data_dir(), queries.TEXT_STATISTICS_SQL)
    assert (
        result_df.where("kept").count()
        > 0.97 * result_df.where("NOT base_failed").count()
    )
