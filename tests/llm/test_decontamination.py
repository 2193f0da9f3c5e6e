"""Tests for detecting verbatim and reparameterised benchmark items in synthetic documents."""

import pyarrow as pa
import pytest

from shelfmark import runtime
from shelfmark.llm import queries
from shelfmark.llm.decontamination import drop_contaminated, flag_contamination
from shelfmark.llm.question_templates import NAME, NUMBER, UNIT, WORD, tokenize
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} to the old mill and {} walks {} to the same mill. "
    "How much farther does {} have to walk than {} before they meet there?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "3 miles", "Bob", "5 miles", "Bob", "Ann"
)
BENCHMARK_PASSAGE = generate_text("passage", 40)


def embed_in_text(seed, text):
    return f"{generate_text(seed)} {text}\n{generate_text(-seed)}"


def test_tokenizes_numbers_names_and_units_as_typed_slots():
    tokens = tokenize(pa.array(["The shop pays Émile $1,200.50 for twelve kg."]))
    assert list(tokens.types) == [
        WORD,
        WORD,
        WORD,
        NAME,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
    ]


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, -1])
def test_flags_embedded_items_but_not_near_misses(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    words = BENCHMARK_PASSAGE.split()
    cases = [
        (BENCHMARK_QUESTION, [1], "verbatim"),
        (BENCHMARK_QUESTION.upper().replace(" ", "!! "), [1], "verbatim"),
        (
            QUESTION_TEMPLATE.format("Omar", "12 km", "Li", "12 km", "Li", "Omar"),
            [1],
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format("Bob", "two m", "Ann", "7.5 m", "Ann", "Bob"),
            [1],
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format("Omar", "1 km", "Li", "2 km", "Eve", "Omar"),
            [],
            None,
        ),
        (QUESTION_TEMPLATE.format("Li", "1 km", "Li", "2 km", "Li", "Li"), [], None),
        (f"{BENCHMARK_PASSAGE} {BENCHMARK_QUESTION}", [1, 2], "verbatim"),
        (" ".join(words[10:23]), [2], "verbatim"),
        (" ".join(words[10:22]), [], None),
        (" ".join([*words[:8], "inserted", *words[8:16]]), [2], "verbatim"),
        (" ".join(map(str, range(100, 120))), [], None),
        ("", [], None),
    ]
    docs_df = make_documents_df(
        spark, [embed_in_text(n + 1, text) for n, (text, _, _) in enumerate(cases)]
    )
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, BENCHMARK_QUESTION),
            (2, BENCHMARK_PASSAGE),
            (3, " ".join(map(str, range(20)))),
        ],
    )
    flagged_df = flag_contamination(docs_df, benchmark_df).drop("matched_tokens")
    assert_same_rows(
        flagged_df,
        [
            (n, bool(ids), ids, match_type)
            for n, (_, ids, match_type) in enumerate(cases)
        ],
    )


def test_flags_number_heavy_and_short_items_inside_documents(spark):
    shopping_template = "{} buys {} at ${} and {} buys {} at ${}. What does {} pay?"
    mean_template = "Find the mean of {}, {}, {}, {}, {}, {}, {}, {}, {}, {}, {}, {}."
    weight_template = "{} has {} kg, {} has {} kg, {} has {} kg. Who carries most?"
    items = [
        shopping_template.format("Ann", "3 kg", 2, "Bob", "5 kg", 4, "Ann"),
        mean_template.format(*range(12)),
        weight_template.format("Ann", 1, "Bob", 2, "Eve", 3),
        "What is 12 times 7?",
        "Ann sings",
    ]
    cases = [
        (
            shopping_template.format("Omar", "7 lb", 9, "Li", "2 lb", 6, "Omar"),
            [0],
            "reparameterised",
        ),
        (shopping_template.format("Omar", "7 lb", 9, "Li", "2 lb", 6, "Eve"), [], None),
        (mean_template.format(*range(50, 62)), [1], "reparameterised"),
        ("Find the mean of 7, 8, 9.", [], None),
        (" ".join(map(str, range(50, 90))), [], None),
        (weight_template.format("Li", 9, "Omar", 8, "Ann", 7), [2], "reparameterised"),
        (items[3], [3], "verbatim"),
        ("What is 3 times 4?", [3], "reparameterised"),
        ("What is 12 times", [], None),
        (items[4], [4], "verbatim"),
        ("Omar sings", [], None),
    ]
    docs_df = make_documents_df(
        spark, [embed_in_text(n + 1, text) for n, (text, _, _) in enumerate(cases)]
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    flagged_df = flag_contamination(docs_df, benchmark_df).drop("matched_tokens")
    assert_same_rows(
        flagged_df,
        [
            (n, bool(ids), ids, match_type)
            for n, (_, ids, match_type) in enumerate(cases)
        ],
    )


def test_flags_rows_by_text_despite_null_or_duplicate_ids(spark):
    contaminated_rows = [
        (4, embed_in_text(9, BENCHMARK_PASSAGE)),
        (None, BENCHMARK_PASSAGE),
        (None, BENCHMARK_PASSAGE),
        (8, "Too short?"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    items = [
        (None, BENCHMARK_PASSAGE),
        (None, BENCHMARK_PASSAGE),
        (1, None),
        (2, ""),
        (3, "too short"),
    ]
    benchmark_df = with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, items))
    expected_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), expected_df)
    flagged_df = flag_contamination(docs_df, benchmark_df).where("contaminated")
    assert_same_rows(
        flagged_df.select("doc_id", "item_ids"), [(4, []), *[(None, [])] * 2, (8, [3])]
    )


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [BENCHMARK_PASSAGE])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_PASSAGE)])
    assert_same_rows(
        flag_contamination(docs_df, benchmark_df.limit(0)), [(0, False, [], 0, None)]
    )
    assert flag_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_matches_substring_search_on_sample_data(spark):
    def normalize(text):
        return "".join(filter(str.isalnum, text.casefold()))

    items = {
        row["item_id"]: normalize(row["text"]) for row in read_test_rows("benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_test_rows("documents")
    }
    expected = [
        (doc_id, sorted(i for i in items if items[i] in text))
        for doc_id, text in texts.items()
    ]
    flagged_df = queries.benchmark_contamination(spark, get_test_data_dir())
    assert any(item_ids for _, item_ids in expected)
    assert_same_rows(flagged_df.select("doc_id", "item_ids"), expected)
