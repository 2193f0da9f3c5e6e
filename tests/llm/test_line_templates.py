"""Test recurring template line removal on synthetic text and against a pure-Python reference."""

import random
import re
from collections import Counter

import pytest

from shelfmark import runtime
from shelfmark.llm import queries
from shelfmark.llm.line_templates import (
    DEFAULT_TREE_CONFIG,
    TemplateTreeConfig,
    drop_recurring_lines,
)
from tests.brute_force import group_by
from tests.helpers import assert_same_rows, to_local_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)


def split_into_chunks(items, num_chunks):
    bounds = [len(items) * n // num_chunks for n in range(num_chunks + 1)]
    return tuple(tuple(items[bounds[n] : bounds[n + 1]]) for n in range(num_chunks))


def parse_line_variants(line, config):
    """Return (fields, is_short_or_numeric, needs_label) for each variant of the line.

    A variant with `needs_label` set counts only if its leading tokens are a known label.
    """
    tokens = tuple(split_words(line))
    masked = tuple("<*>" if re.search("[0-9]", token) else token for token in tokens)
    if 2 * sum(a != b for a, b in zip(tokens, masked, strict=True)) <= len(tokens):
        return [(masked, len(tokens) <= config.min_fixed, False)]
    return [(tokens, False, False)] + [(masked, True, True)] * (tokens[0] == masked[0])


def find_labels(texts, config):
    prefix_counts, label_counts = Counter(), Counter()
    for text in set(texts):
        variants = [
            v
            for line in text.split("\n")
            if split_words(line)
            for v in parse_line_variants(line, config)
        ]
        prefix_counts.update(
            {fields[: config.leading_tokens] for fields, _, _ in variants}
        )
        label_counts.update(
            {
                fields[: config.leading_tokens]
                for fields, is_short_or_numeric, _ in variants
                if is_short_or_numeric
            }
        )
    return {
        prefix
        for prefix, n in label_counts.items()
        if n >= config.label_documents and 2 * n > prefix_counts[prefix]
    }


def build_leaf_templates(variants, config, labels):
    num_tokens = len(variants[0])
    wildcard_budget = num_tokens * (100 - config.fixed_percent) // 100
    min_fixed = (
        config.leading_tokens
        if variants[0][: config.leading_tokens] in labels
        else config.min_fixed
    )
    max_wildcards = max(0, min(wildcard_budget, num_tokens - min_fixed))
    chunks_by_variant = {
        v: list(
            enumerate(split_into_chunks(v[config.leading_tokens :], max_wildcards + 1))
        )
        for v in variants
    }
    chunk_counts = Counter(
        chunk for chunks in chunks_by_variant.values() for chunk in chunks
    )
    candidates = [
        v
        for v in variants
        if any(chunk_counts[chunk] > 1 for chunk in chunks_by_variant[v])
    ]
    support = Counter(field for variant in candidates for field in enumerate(variant))
    templates = {variant: variant for variant in variants}
    for variant in candidates:
        min_support = sorted(support[field] for field in enumerate(variant))[
            max_wildcards
        ]
        templates[variant] = tuple(
            field for field in enumerate(variant) if support[field] >= min_support
        )
    return templates


def reference_remove_template_lines(texts, config):
    labels = find_labels(texts, config)
    variants_by_line = {
        line: [
            fields
            for fields, _, needs_label in parse_line_variants(line, config)
            if not needs_label or fields[: config.leading_tokens] in labels
        ]
        for text in texts
        for line in text.split("\n")
        if split_words(line)
    }
    leaves = group_by(
        set().union(*variants_by_line.values()),
        lambda v: (len(v), *v[: config.leading_tokens]),
    )
    template_by_variant = {
        variant: (leaf, template)
        for leaf, leaf_variants in leaves.items()
        for variant, template in build_leaf_templates(
            leaf_variants, config, labels
        ).items()
    }

    def get_templates(text):
        return {
            template_by_variant[fields]
            for line in text.split("\n")
            for fields in variants_by_line.get(line, [])
        }

    doc_frequency = Counter(
        template for text in set(texts) for template in get_templates(text)
    )
    recurring = {
        template for template, n in doc_frequency.items() if n >= config.min_documents
    }
    return [
        "\n".join(x for x in t.split("\n") if not get_templates(x) & recurring)
        for t in texts
    ]


def test_drops_templated_lines_and_keeps_prose(spark):
    def make_page(n):
        author, topic = generate_text(f"byline {n}", 2).split()
        notice = f"{generate_text('start', 30)} {author} {generate_text('end', 17)}"
        byline = f"Last edited by {author} on {n} May under {topic} news"
        return [
            byline,
            generate_text(n),
            "",
            f"{n} {n * n} apples",
            notice,
            "Share this",
        ]

    pages = [make_page(n) for n in range(6)]
    pages.append(
        ["Last edited texts read much better than their drafts did", "Share that"]
    )
    cleaned_df = drop_recurring_lines(make_documents_df(spark, map("\n".join, pages)))
    templates = [
        "Last edited by <*> on <*> May under <*> news",
        f"{generate_text('start', 30)} <*> {generate_text('end', 17)}",
        "Share this",
    ]
    expected = [(n, 6, 3, templates, "\n".join(pages[n][1:4])) for n in range(6)]
    assert_same_rows(cleaned_df, [*expected, (6, 2, 0, [], "\n".join(pages[6]))])
    assert not uses_python_udf(cleaned_df)


@pytest.mark.parametrize(
    ("size", "varying", "recurs"),
    [
        (40, range(4, 40, 6), True),
        (500, range(99, 499, 2), True),
        (500, range(97, 499, 2), False),
    ],
)
def test_long_line_wildcards_are_limited_only_by_fixed_percent(
    spark, size, varying, recurs
):
    def make_line(slot_value):
        words = generate_text("notice", size).split()
        return " ".join(
            slot_value if n in varying else word for n, word in enumerate(words)
        )

    texts = [make_line(name) for name in ("ann", "bob", "eve", "li", "omar")]
    cleaned_df = drop_recurring_lines(make_documents_df(spark, texts)).select(
        "templates", "text"
    )
    assert_same_rows(
        cleaned_df,
        [([make_line("<*>")], "") if recurs else ([], text) for text in texts],
    )


def test_short_and_number_heavy_lines_allow_wildcards_after_common_label(spark):
    def make_page(n):
        word = generate_text(f"word {n}", 2).replace(" ", "")
        retained_lines = [f"It was {word}", f"{n} {n * n} apples"]
        if n:
            retained_lines += [f"Thanks to {word}", f"Total {n} {n + 1}"]
        return [
            f"Posted by {word}",
            f"Updated 2024-01-{n + 1:02} 12:30:{n:02}",
            *retained_lines,
        ]

    pages = [make_page(n) for n in range(20)]
    prose_texts = [f"It was {generate_text(n, 10 + n)}" for n in range(30)]
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, [*map("\n".join, pages), *prose_texts])
    )
    expected = [
        (["Posted by <*>", "Updated <*> <*>"], "\n".join(lines[2:])) for lines in pages
    ]
    expected += [([], text) for text in prose_texts]
    assert_same_rows(cleaned_df.select("templates", "text"), expected)


def test_duplicate_documents_repeated_lines_and_edge_cases_are_not_recurring(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, "one text\nunder many ids") for n in range(9)],
        (9, "again\n" * 9),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    cleaned_df = drop_recurring_lines(docs_df).select("doc_id", "n_dropped", "text")
    assert_same_rows(cleaned_df, [(doc_id, 0, text or "") for doc_id, text, *_ in rows])
    assert drop_recurring_lines(docs_df.limit(0)).isEmpty()


def test_non_recurring_lines_use_less_than_one_byte_of_disk_per_word(spark):
    def get_stored_bytes():
        parquet_files = to_local_path(runtime.get_shared_folder(spark)).rglob(
            "*.parquet"
        )
        return sum(file.stat().st_size for file in parquet_files)

    prose_texts = [generate_text(n, 1_000) for n in range(100)]
    bytes_before = get_stored_bytes()
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, [f"{text}\nShare this" for text in prose_texts])
    )
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(prose_texts))
    assert get_stored_bytes() - bytes_before < 100 * 1_000


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, -1])
def test_matches_reference_implementation_on_random_input(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(10)
    config = TemplateTreeConfig(1, min_fixed=3, min_documents=3)

    def make_random_line():
        return " ".join(rng.choices([*"aabcé7", "x9"], k=rng.randint(0, 9)))

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randint(1, 6)))
        for _ in range(300)
    ]
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, texts).repartition(3), config
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        enumerate(reference_remove_template_lines(texts, config)),
    )


def test_matches_reference_implementation_on_sample_data(spark):
    ids, texts = (
        [row[name] for row in read_test_rows("documents")]
        for name in ("doc_id", "text")
    )
    cleaned_df = queries.deduplicated_lines(spark, get_test_data_dir()).select(
        "doc_id", "text"
    )
    assert_same_rows(
        cleaned_df,
        zip(
            ids,
            reference_remove_template_lines(texts, DEFAULT_TREE_CONFIG),
            strict=True,
        ),
    )
