"""Test rank-order language profiles against a pure-Python reference and on held-out documents."""

import re
import zlib
from collections import Counter

import pytest

from shelfmark.llm import queries
from shelfmark.llm.language import (
    predict_language,
    filter_identified_language,
    train_profiles,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = [
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    ]
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_languages(docs_df, profiles, **options):
    return docs_df.select(
        "doc_id", predict_language(profiles, **options).alias("guess")
    ).collect()


def test_distances_match_reference_implementation(spark):
    train_texts = {
        language: [generate_text(n, 40, language) for n in range(5)]
        for language in SYLLABLES
    }
    train_rows = [
        (None, text, language)
        for language, texts in train_texts.items()
        for text in texts
    ]
    reference_profiles = {
        language: reference_profile(texts, 90)
        for language, texts in train_texts.items()
    }
    test_texts = [
        generate_text(n, n, language).title() + "!"
        for n in (1, 30)
        for language in SYLLABLES
    ]
    test_texts.append(f"{generate_text(1, 9, 'aa')}, 42 {generate_text(1, 7, 'bb')}")

    def find_nearest_language(text):
        doc_profile = reference_profile([text], 50)
        distance, language = min(
            (
                sum(
                    abs(profile.index(g) - rank) if g in profile else 90
                    for rank, g in enumerate(doc_profile)
                ),
                name,
            )
            for name, profile in reference_profiles.items()
        )
        return language, pytest.approx(1 - distance / (90 * len(doc_profile)))

    profiles = train_profiles(
        make_documents_df(spark, train_rows).repartition(3), size=90
    )
    predictions = predict_languages(
        make_documents_df(spark, test_texts), profiles, document_size=50
    )
    assert [tuple(row.guess) for row in predictions] == list(
        map(find_nearest_language, test_texts)
    )


def test_edge_case_rows_get_trained_language_or_undetermined(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    predictions = predict_languages(docs_df, train_profiles(docs_df))
    assert {row.doc_id for row in predictions if row.guess == ("und", 0)} == {
        1,
        2,
        3,
        7,
    }
    assert {row.guess.lang for row in predictions} == {"und", "aa", "bb"}
    assert all(0 <= row.guess.score <= 1 for row in predictions)
    empty_profiles = train_profiles(docs_df.limit(0))
    assert {row.guess for row in predict_languages(docs_df, empty_profiles)} == {
        ("und", 0)
    }
    assert (
        filter_identified_language(docs_df, empty_profiles).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_breaks_distance_ties_by_language_name(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1), "later"), (2, generate_text(1), "earlier")]
    )
    assert {
        row.guess.lang for row in predict_languages(docs_df, train_profiles(docs_df))
    } == {"earlier"}


def test_rejects_only_texts_matching_no_trained_language(spark):
    train_rows = [
        (None, generate_text(n, 99, language), language)
        for n in range(9)
        for language in ("aa", "bb")
    ]
    docs_df = make_documents_df(
        spark,
        [
            generate_text(50, 3),
            generate_text(51, 500, "bb"),
            generate_text(52, 50, "cc"),
            "404",
            None,
        ],
    )
    filtered_df = filter_identified_language(
        docs_df, train_profiles(make_documents_df(spark, train_rows))
    )
    assert_same_rows(filtered_df, docs_df.where("doc_id < 2"))


def test_rejects_unseen_language_with_same_alphabet(spark):
    docs_df = spark.read.parquet(f"{get_test_data_dir()}/documents.parquet")
    train_df = docs_df.where("lang != 'es'")
    unseen_df = docs_df.where("lang = 'es'")
    profiles = train_profiles(train_df)
    assert (
        filter_identified_language(unseen_df, profiles).count()
        < 0.05 * unseen_df.count()
    )
    assert not train_df.where("length(text) < 30").isEmpty()
    assert filter_identified_language(train_df, profiles).count() == train_df.count()


def test_identifies_held_out_documents_in_sample_data(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_test_rows("documents")}
    rows = queries.predicted_languages(spark, get_test_data_dir()).collect()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, doc_id in held_out_ids) for doc_id in labels],
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "secret" if zlib.crc32(str(n).encode()) % 5 == 0 else "aa" for n in range(40)
    ]
    docs_df = make_documents_df(
        spark, [(n, generate_text(n), label) for n, label in enumerate(labels)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert "secret" in labels and {row.lang_pred for row in predictions} == {"aa"}
