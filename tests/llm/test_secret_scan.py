"""Tests for the indexed secret scan against reference regexes. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
)
from shelfmark.llm.trigram_index import MATCH_ALL, build_index, trigram_query
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    uses_python_udf,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def mask_secrets(text):
    masked_indices = {
        i for _, start, end in reference_spans(text) for i in range(start, end)
    }
    return "".join("█" if i in masked_indices else char for i, char in enumerate(text))


def matches_query(query, text):
    term_matches = [
        t in text.lower() if isinstance(t, str) else matches_query(t, text)
        for t in query.terms
    ]
    return all(term_matches) if query.needs == "all" else any(term_matches)


REGEX_ATOMS = st.sampled_from(
    ["a", "b", "abc", "Bca", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?!ab)"]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "({})+{}", "(?:{}){{2}}{}", "(?i:{}){}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(
    REGEX_PATTERNS,
    st.lists(st.sampled_from(["a", "b", "c", "abc", "Bca", "ABC", " "]), max_size=8),
)
def test_trigram_query_has_no_false_negatives(pattern, fragments):
    text = "".join(fragments)
    assert matches_query(trigram_query(pattern), text) or not re.search(pattern, text)


def test_trigram_query_excludes_texts_missing_required_trigrams():
    query = trigram_query(r"gh[po]_\w+")
    assert [matches_query(query, text) for text in ("GHP_", "gho_", "ghp ho_")] == [
        True,
        True,
        False,
    ]
    unindexed_kinds = [
        rule.kind for rule in DEFAULT_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed_kinds == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|d", "(abc)*", r"\p{Lu}abc", "[a&&[^b]]bcd", "é€ü"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_spans_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(4)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "apikey",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7Q7Q7",
    ]
    fragments += ["🧬é", "\n", "0123456789abcdef", "to\N{KELVIN SIGN}en", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)
    ]
    rows = [
        (n % 300 or None, text) for n, text in enumerate(random_texts)
    ] + EDGE_CASE_ROWS
    rows.append((9, "é token=12345678 " * 5_000))
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = find_secrets(docs_df, BASE_RULES)
    assert_same_rows(
        result_df,
        [(row[0], reference_spans(row[1]), mask_secrets(row[1] or "")) for row in rows],
    )
    assert {
        kind for text in random_texts for kind, _, _ in reference_spans(text)
    } == set(REFERENCE_RULES)
    assert not uses_python_udf(result_df) and not uses_python_udf(build_index(docs_df))
    assert find_secrets(docs_df.limit(0), BASE_RULES).isEmpty()


def test_detects_and_redacts_service_credentials(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 16,
        "google": "AIza" + "X" * 35,
        "jwt": ".".join(["eyJ" + "X" * 8] * 3),
        "bearer": "Bearer " + "X" * 24,
        "url_password": "://ann:made-up@",
    }
    result_df = find_secrets(
        make_documents_df(spark, [f"🧬 {secret} end" for secret in secrets.values()])
    )
    expected = [
        (n, [(kind, 2, 2 + len(secret))], f"🧬 {'█' * len(secret)} end")
        for n, (kind, secret) in enumerate(secrets.items())
    ]
    assert_same_rows(result_df, expected)


def test_indexed_rules_scan_only_candidates_from_stored_index(spark, tmp_path):
    docs_df = make_documents_df(spark, ["pin 1234", "pin 5678"])
    build_index(docs_df.where("doc_id = 0")).write.parquet(str(tmp_path / "index"))
    rules = [SecretRule("pin", "pin [0-9]+"), SecretRule("number", "[0-9]+")]
    result_df = find_secrets(
        docs_df, rules, spark.read.parquet(str(tmp_path / "index"))
    )
    assert dict(result_df.select("doc_id", "spans.kind").collect()) == {
        0: ["pin", "number"],
        1: ["number"],
    }


def test_spans_match_reference_on_sample_documents(spark):
    def build_expected_row(row):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = map(build_expected_row, read_test_rows("documents"))
    assert_same_rows(queries.secret_spans(spark, get_test_data_dir()), expected)
