"""Quality filtering: remove per-host boilerplate lines and reject documents with too little content.

Menus, footers and notices recur within one site, while prose does not. Only line hashes and
counts are shuffled, and everything is implemented with DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once, bind_once
from shelfmark.llm.arrays import covered_length, one_based_indices, rolling_hashes
from shelfmark.llm.documents import (
    WORD_PATTERN,
    split_lines,
    text_hash,
    text_or_empty,
    remove_lines,
    split_on_whitespace,
)
from shelfmark.operators.joins import lookup, semi_join
from shelfmark.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than `line_share` of its host's documents, with that
    cutoff clamped between `rare_line` and `common_line` documents. A document must have at least
    `min_words` both before and after removal, and must retain `min_kept_percent` of its words. At
    most `max_repeat_percent` of its words may be in passages repeated within the document.
    """

    line_share: float = 0.005
    rare_line: int = 3
    common_line: int = 1000
    min_words: int = 20
    min_kept_percent: int = 30
    max_repeat_percent: int = 30


DEFAULT_THRESHOLDS = QualityThresholds()


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply the quality rules to each row's full `text`.

    `host` is a column name or an expression, such as part of a URL. Returns `doc_id`, the counts
    from `text_statistics`, `base_failed` (too short or repetitive before boilerplate removal),
    `n_removed_lines`, `n_removed_words`, `kept` and `clean_text`.

    Line matching ignores case, digit values, punctuation and whitespace; lines with no letter or
    digit are never removed. Documents are deduplicated by text, so copies and duplicate rows count
    once and get the same result. A null host is treated as a separate host, and null text is
    treated as empty and rejected. IDs do not affect the result, other columns are ignored, and
    empty input produces empty output.
    """
    host = F.col(host) if isinstance(host, str) else host
    keyed_docs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.xxhash64(host.cast("string")).alias("host"),
        text_hash().alias("text_key"),
    )
    boilerplate = _find_boilerplate_lines(keyed_docs, thresholds)
    with_stats = keyed_docs.withColumn(
        "counts", evaluate_once(text_statistics(F.col("text")))
    )
    joined = lookup(
        with_stats.select("*", "counts.*"), boilerplate, ["host", "text_key"]
    )
    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    n_remaining = n_words - n_removed
    too_few_remaining = (n_remaining < thresholds.min_words) | (
        100 * n_remaining < thresholds.min_kept_percent * n_words
    )
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        F.coalesce(F.array_size("places"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        remove_lines(F.col("text"), F.col("places")).alias("clean_text"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of statistics computed from the text alone.

    The fields are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in 8-grams that occur more than once).
    """

    def compute_stats(words: Column) -> Column:
        lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return bind_once(split_on_whitespace(text), compute_stats)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. N-gram strings are only built and compared if two hashes match."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return F.struct(ngram_text.alias("words"), start.alias("place"))

    ngrams = F.transform(
        one_based_indices(F.size(words) - REPEAT_WINDOW + 1), build_ngram
    )
    repeat_positions = bind_once(F.sort_array(ngrams), _duplicate_positions)
    all_distinct = (
        bind_once(rolling_hashes(words, REPEAT_WINDOW), _count_duplicates) == 0
    )
    return F.when(all_distinct, 0).otherwise(
        covered_length(repeat_positions, REPEAT_WINDOW)
    )


def _duplicate_positions(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ordered, index - 1)
        next_ngram = F.get(ordered, index + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    return F.filter(ordered, is_duplicate)["place"]


def _find_boilerplate_lines(
    docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return boilerplate line positions (`places`) and `n_removed_words` per `host` and `text_key`."""
    line_features = F.transform(split_lines(F.col("text")), _line_features)
    distinct_texts = materialize(
        docs.select("host", "text_key", F.array_compact(line_features).alias("lines"))
        .groupBy("host", "text_key")
        .agg(F.first("lines").alias("lines"))
    )
    cutoff = F.greatest(
        F.count("*") * thresholds.line_share, F.lit(thresholds.rare_line)
    )
    host_cutoffs = distinct_texts.groupBy("host").agg(
        F.least(cutoff, F.lit(thresholds.common_line)).alias("limit")
    )
    line_counts = (
        distinct_texts.select(
            "host", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .groupBy("host", "line")
        .count()
        .where(F.col("count") > min(thresholds.rare_line, thresholds.common_line))
    )
    frequent_lines = lookup(line_counts, host_cutoffs, "host", "inner").where(
        F.col("count") > F.col("limit")
    )
    lines = distinct_texts.select("host", "text_key", F.inline("lines"))
    return (
        semi_join(lines, frequent_lines, ["host", "line"])
        .groupBy("host", "text_key")
        .agg(
            F.collect_list("place").alias("places"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _line_features(line: Column, place: Column) -> Column:
    def build_features(normalized: Column) -> Column:
        word_count = F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words")
        features = F.struct(
            F.xxhash64(normalized).alias("line"), place.alias("place"), word_count
        )
        return F.when(normalized != "", features)

    alphanumeric = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    return bind_once(F.regexp_replace(alphanumeric, "[0-9]+", "0"), build_features)
