"""Tests for weakly supervised PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.pii import detect_pii, train_span_classifier
from shelfmark.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    posterior,
    sigmoid,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[d] if i % 2 else d for i, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 16 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(extract_digits(s)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_labelled_sentences(seed):
    """Return (sentence, PII or None) pairs. No single labeling function gets them all right."""
    rng = random.Random(seed)

    def generate_number(template):
        return re.sub("9", lambda _: str(rng.randint(2, 5)), template)

    full_name = (
        f"{rng.choice(['Maria', 'John', 'Priya'])} {generate_text(seed, 1).title()}"
    )
    place_name = generate_text(seed + 1, 2).title()
    street_name = generate_text(seed + 2, 2).title()
    phone = generate_number("(999) 999-9999")
    ssn = generate_number("999-99-9999")
    address = f"{generate_number('99')} {street_name} Street"
    obfuscated_email = f"{generate_text(seed, 1)} [at] mail [dot] org"
    return [
        (f"please call {phone} today", phone),
        (f"her ssn is {ssn}", ssn),
        (f"dear {full_name}, thank you", full_name),
        (f"he lives at {address} now", address),
        (f"write to {obfuscated_email} soon", obfuscated_email),
        (f"order number {generate_number('99999-999-999')} has shipped", None),
        (f"serial {generate_number('9999 999999 9999')}0 is stamped on it", None),
        (f"we drove through {place_name} at night", None),
        (f"see part 000-{generate_number('99-9999')} below", None),
    ]


def test_em_recovers_labeling_function_accuracies_without_labels():
    rng = np.random.default_rng(1)
    true_accuracies = np.array([0.95, 0.6, 0.62, 0.85])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = true_labels * np.where(rng.random((20_000, 4)) < true_accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_accuracies(patterns, counts, np.full(4, 0.7))
    assert estimated == pytest.approx(true_accuracies, abs=0.02)
    weighted_vote_accuracy = np.mean(
        (posterior(votes, estimated) > 0.5) == (true_labels[:, 0] > 0)
    )
    assert (
        weighted_vote_accuracy
        > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.04
    )


def test_classifier_reproduces_soft_labels():
    features = np.repeat([[0, 2], [0, 3], [1, 2], [1, 3]], 200, axis=0)
    targets = sigmoid(np.array([1.5, -1.0, 0.5, -0.5])[features].sum(axis=1))
    weights = fit_logistic(features, targets, np.full(4, 0.01))
    assert sigmoid(weights[features].sum(axis=1)) == pytest.approx(targets, abs=0.01)


def test_redacts_held_out_sentences_accurately(spark):
    train_texts = [
        text
        for seed in range(0, 300, 3)
        for text, _ in generate_labelled_sentences(seed)
    ]
    held_out = [
        pair
        for seed in range(1_000, 1_150, 3)
        for pair in generate_labelled_sentences(seed)
    ]
    classifier = train_span_classifier(
        make_documents_df(spark, train_texts), max_examples=200
    )
    result_df = detect_pii(
        make_documents_df(spark, [text for text, _ in held_out]), classifier
    )
    expected = [
        text.replace(span, "█" * len(span)) if span else text for text, span in held_out
    ]
    assert (
        np.mean([row.redacted == expected[row.doc_id] for row in result_df.collect()])
        > 0.97
    )


def test_rule_based_spans_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(8)
    fragments = [
        "a",
        "@",
        ".",
        "b.org",
        "_",
        "+1",
        " ",
        "-",
        "(",
        "25",
        "256.",
        "1.2",
        "🧬",
        "\n",
    ]
    fragments += ["4111 1111-1111 1111", "41111111", "٣"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 50))) for _ in range(1_500)
    ]
    rows = list(enumerate(random_texts)) + [
        row for row in EDGE_CASE_ROWS if row[0] != 6
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_rows = detect_pii(docs_df, train_span_classifier(docs_df)).collect()
    rule_based_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in result_rows
    ]
    assert_same_rows(
        rule_based_spans, [(row[0], reference_spans(row[1])) for row in rows]
    )
    assert {
        kind for text in random_texts for kind, _, _ in reference_spans(text)
    } == set(REFERENCE_RULES)


def test_handles_long_repetitive_text_and_empty_input(spark):
    fragments = ["z", "1", "1 ", "a@", "+1", "Aa"]
    docs_df = make_documents_df(
        spark, [fragment * 100_000 + " @ at]" for fragment in fragments]
    )
    classifier = train_span_classifier(docs_df.limit(0))
    assert detect_pii(docs_df, classifier).where("size(spans) > 0").isEmpty()
    assert detect_pii(docs_df.limit(0), classifier).isEmpty()


def test_spans_match_reference_on_sample_documents(spark):
    def build_expected_row(row):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result_df = queries.personal_data_spans(spark, get_test_data_dir())
    assert_same_rows(
        result_df.drop("spans"), map(build_expected_row, read_test_rows("documents"))
    )
