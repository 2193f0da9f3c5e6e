"""Detect benchmark questions in a corpus, including variants with different numbers, names or units.

Items and documents are normalized to templates and split into sliding windows, which are joined on
their hash. Aligned windows form an occurrence. An occurrence is a match if it covers enough of the
item and fills the item's slots consistently, i.e. original and substituted values map one-to-one.
Literal windows are joined as well, so that case changes cannot hide a match.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.documents import document_key, select_texts_for_udf
from shelfmark.llm.question_templates import NUMBER, WORD, Tokens, tokenize
from shelfmark.llm.word_arrays import (
    WindowHashes,
    lengths_to_offsets,
    hash_slices,
    concat_ranges,
    chunk_batches,
)
from shelfmark.operators.joins import lookup, anti_join
from shelfmark.runtime import MeasuredFrame, materialize_and_measure

_MAX_BLOOM_FILTER_WORDS = 1 << 21
_WINDOW_SCHEMA = "size int, start int, window long, literal boolean, types array<byte>, fillers array<long>"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for counting an occurrence as a match.

    An occurrence must cover `min_tokens` of an item, or `min_share` of a shorter item. Matching
    uses windows of `width` tokens; an item shorter than that only matches in full.

    A template with only slots would match any table or list of names. When slot values differ,
    half of the required tokens must therefore be plain words, or `min_plain` of them if the
    occurrence covers `min_share` of the item. Only the latter condition applies to an item under
    `width` tokens inside a longer document.
    """

    width: int = 6
    min_tokens: int = 13
    min_share: float = 0.8
    min_plain: int = 3


DEFAULT_RULE = MatchRule()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Check each row's full `text` against all benchmark items (`item_id`, `text`).

    Returns `doc_id`, `contaminated`, the sorted matching `item_ids`, the `matched_tokens` of the
    longest occurrence, and `match_kind`: `verbatim` if any item occurs unchanged apart from case
    and punctuation, otherwise `reparameterised`, or null for a clean document.

    Null and empty texts never match. Rows with a null or duplicate id are each evaluated on their
    own text. An item with a null id is matched but omitted from `item_ids`. Other columns are
    ignored. Empty `docs` returns no rows; with an empty benchmark, all documents are clean.
    """
    match_kind = F.when(F.bool_or("verbatim"), "verbatim").otherwise("reparameterised")
    occurrences_by_doc = find_occurrences(docs, benchmark, rule).groupBy("key")
    summary = occurrences_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("matched_tokens").alias("matched_tokens"),
        match_kind.alias("match_kind"),
    )
    return lookup(docs.select(document_key().alias("key")), summary, "key").select(
        "key.doc_id",
        F.col("match_kind").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        "match_kind",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    contaminated_keys = materialize_and_measure(
        find_occurrences(docs, benchmark, rule).select("key").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    return anti_join(keyed_docs, contaminated_keys.join_side, "key").select("row.*")


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return the document `key`, `item_id`, `matched_tokens` and `verbatim` of each occurrence."""
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    all_windows = _extract_windows(
        items, rule.width, range(1, rule.width), lambda h: np.ones(len(h), bool)
    )
    item_windows = materialize_and_measure(
        all_windows.where(F.size("types") >= F.least("size", F.lit(rule.width))).toDF(
            "item",
            "item_size",
            "place",
            "window",
            "item_literal",
            "item_types",
            "item_fillers",
        )
    )
    item_size = F.col("item_size")
    short_widths, max_length = item_windows.rows.agg(
        F.collect_set(F.when(item_size < rule.width, item_size)),
        F.max(F.size("item_types")),
    ).first()
    doc_windows = _extract_windows(
        docs,
        rule.width,
        short_widths,
        _build_bloom_filter(item_windows),
        max_length or 0,
    )
    matches = lookup(doc_windows, item_windows.join_side, "window", "inner")

    # Windows from the same occurrence have roughly the same offset, even after small insertions.
    offset = F.col("start") - F.col("place")
    by_offset = Window.partitionBy("key", "item").orderBy(offset)
    with_gaps = matches.withColumn(
        "jump", offset - F.lag(offset).over(by_offset) > rule.width
    )
    aligned = with_gaps.withColumn("occurrence", F.count_if("jump").over(by_offset))
    # A repetitive item also matches its own copy shifted by a few tokens, which breaks the slot
    # mapping. When an occurrence has multiple offsets, also evaluate each offset separately.
    by_occurrence = Window.partitionBy("key", "item", "occurrence")
    flagged = aligned.withColumn(
        "mixed", F.min(offset).over(by_occurrence) < F.max(offset).over(by_occurrence)
    )
    offsets = F.when(F.col("mixed"), F.array(F.lit(None), offset))
    alignments = flagged.withColumn("only_offset", F.explode_outer(offsets))
    token_pairs = F.posexplode(F.arrays_zip("item_types", "item_fillers", "fillers"))
    tokens = alignments.select("*", token_pairs.alias("step", "token")).select(
        "key",
        "item",
        "size",
        "item_size",
        "occurrence",
        "only_offset",
        "literal",
        (F.col("place") + F.col("step")).alias("place"),
        F.col("token.item_types").alias("type"),
        F.col("token.item_fillers").alias("asked"),
        F.col("token.fillers").alias("found"),
    )
    return _apply_match_rule(tokens, rule)


def _apply_match_rule(tokens: DataFrame, rule: MatchRule) -> DataFrame:
    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct(*columns))))

    # Two numbers can be equal by chance, so number slots are exempt from the one-to-one check.
    is_checked_slot = ~F.col("type").isin(WORD, NUMBER)
    n_mappings = count_distinct_if(is_checked_slot, "asked", "found")
    is_consistent = (n_mappings == count_distinct_if(is_checked_slot, "asked")) & (
        n_mappings == count_distinct_if(is_checked_slot, "found")
    )
    grouped = tokens.groupBy(
        "key", "item", "size", "item_size", "occurrence", "only_offset"
    )
    occurrences = grouped.agg(
        count_distinct_if(F.lit(True), "place").alias("matched_tokens"),
        count_distinct_if(F.col("literal"), "place").alias("literal_tokens"),
        count_distinct_if(F.col("type") == WORD, "place").alias("plain_tokens"),
        is_consistent.alias("consistent"),
        F.bool_and(F.col("asked") == F.col("found")).alias("verbatim"),
    )
    min_coverage = F.ceil(F.col("item_size") * rule.min_share)
    n_required = F.least(F.lit(rule.min_tokens), min_coverage)
    n_matched = F.col("matched_tokens")
    n_plain = F.col("plain_tokens")
    fills_window = F.col("item_size") >= F.least("size", F.lit(rule.width))
    is_template_match = (
        (n_matched >= n_required)
        & (2 * n_plain >= n_required)
        & fills_window
        & F.col("consistent")
    )
    is_passage_match = F.col("only_offset").isNull() & (
        (F.col("literal_tokens") >= n_required) | is_template_match
    )
    is_item_match = (
        (n_matched >= min_coverage) & (n_plain >= rule.min_plain) & F.col("consistent")
    )
    return occurrences.where(is_passage_match | is_item_match).select(
        "key", F.col("item.doc_id").alias("item_id"), "matched_tokens", "verbatim"
    )


def _extract_windows(
    docs: DataFrame,
    width: int,
    short_widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
    max_length: float = np.inf,
) -> DataFrame:
    """Return the literal and template windows that pass `hash_filter`, along with their tokens.

    At least a third of a template window must be plain words. Slot-heavy spans use wider windows
    that extend to include two plain words, up to `max_length` tokens.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = tokenize(chunk["text"])
            build_batch = partial(_build_window_batch, chunk["key"], tokens)
            for size in (width, *short_widths):
                literal = tokens.literal_windows(size)
                template = tokens.template_windows(size)
                yield build_batch(
                    *_select_windows(
                        tokens, size, literal, hash_filter(literal.hashes)
                    ),
                    is_literal=True,
                )
                template_mask = hash_filter(template.hashes) & (
                    template.hashes != literal.hashes
                )
                firsts, lengths, hashes = _select_windows(
                    tokens, size, template, template_mask
                )
                has_enough_words = 3 * tokens.plain_words(firsts, lengths) >= lengths
                yield build_batch(firsts, lengths, hashes, is_literal=False).filter(
                    has_enough_words
                )

            firsts, lengths = tokens.anchored_runs()
            is_wide = (lengths > width) & (lengths <= max_length)
            if is_wide.any():
                firsts = firsts[is_wide]
                lengths = lengths[is_wide]
                hashes = hash_slices(tokens.template(), firsts, lengths)
                mask = hash_filter(hashes)
                yield build_batch(
                    firsts[mask], lengths[mask], hashes[mask], is_literal=False
                )

    texts = select_texts_for_udf(docs, document_key().alias("key"))
    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(generate_windows, f"key {key_type}, {_WINDOW_SCHEMA}")


def _select_windows(
    tokens: Tokens, width: int, windows: WindowHashes, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first token index, length and hash of each window selected by `mask`."""
    selected = np.flatnonzero(mask)
    row_indices = np.searchsorted(windows.bounds, selected, "right") - 1
    firsts = tokens.bounds[row_indices] + selected - windows.bounds[row_indices]
    return (
        firsts,
        np.minimum(np.diff(tokens.bounds)[row_indices], width),
        windows.hashes[selected],
    )


def _build_window_batch(
    keys: pa.Array,
    tokens: Tokens,
    firsts: np.ndarray,
    lengths: np.ndarray,
    hashes: np.ndarray,
    is_literal: bool,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(tokens.bounds, firsts, "right") - 1
    sizes = np.diff(tokens.bounds)[row_indices]
    starts = firsts - tokens.bounds[row_indices]
    token_indices = concat_ranges(firsts, lengths)
    offsets = lengths_to_offsets(lengths)
    columns = {
        "key": keys.take(row_indices),
        "size": sizes.astype(np.int32),
        "start": starts.astype(np.int32),
        "window": hashes,
        "literal": np.full(len(hashes), is_literal),
        "types": pa.ListArray.from_arrays(offsets, tokens.types[token_indices]),
        "fillers": pa.ListArray.from_arrays(
            offsets, tokens.values[token_indices].view(np.int64)
        ),
    }
    return pa.record_batch(columns)


def _build_bloom_filter(windows: MeasuredFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the window hashes to prune non-matching rows before the join.

    The filter is capped at 16 MB; beyond that, a larger benchmark only adds false positives.
    """
    n_words = min(1 << (4 * windows.row_count).bit_length(), _MAX_BLOOM_FILTER_WORDS)
    shifts = [40, 46, 52]
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in shifts
    )
    word_index = F.col("window").bitwiseAND(n_words - 1)
    nonzero_words = (
        windows.rows.groupBy(word_index).agg(F.bit_or(F.expr(mask_sql))).toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
    broadcast_bitset = windows.rows.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        mask = np.bitwise_or.reduce([1 << (hashes >> shift & 63) for shift in shifts])
        return broadcast_bitset.value[hashes & (n_words - 1)] & mask == mask

    return might_contain
