"""Regex-based credential detection, with a trigram index to prefilter candidate documents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import bind_once
from shelfmark.llm.arrays import cumulative_sums
from shelfmark.llm.documents import text_or_empty
from shelfmark.llm.spans import redact
from shelfmark.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    trigram_query,
)
from shelfmark.runtime import materialize_and_measure

_SPANS_SCHEMA = "array<struct<start:int,rule:int,end:int>>"


class SecretRule(NamedTuple):
    """A detection rule. `pattern` is a Java regex that must never produce an empty match.

    Matches whose capture `group` is shorter than `min_length` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of widely used credentials.
SERVICE_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:@/]++:[^\s:@/]{3,}+@"),
)
DEFAULT_RULES = BASE_RULES + SERVICE_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, the secret `spans` (kind, start, end) and the `redacted` text.

    Each rule yields its leftmost non-overlapping matches in `text`. Offsets are zero-based code
    points with an exclusive end, and spans are sorted by start and then by rule. A rule runs only
    on documents that match its trigram query, or on all of them if it has no required trigram.
    `index` is a precomputed `build_index(docs)`; if omitted, the index is built on the fly.

    Null text is treated as empty. Rows with null or duplicate IDs are each checked against their
    own text. Other columns are ignored, and empty input produces empty output.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    indexed_queries = {
        rule_id: query for rule_id, query in enumerate(queries) if query != MATCH_ALL
    }
    index_hits = search_index(
        build_index(docs) if index is None else index, indexed_queries
    )
    candidates = materialize_and_measure(
        index_hits.withColumnRenamed("doc_id", "candidate")
    ).join_side
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    joined = texts.join(
        candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left"
    )

    def match_if_candidate(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("admitted_by", rule_id)
            if rule_id in indexed_queries
            else F.lit(True)
        )
        return F.when(is_candidate, _match_rule(F.col("text"), rule, rule_id))

    spans_by_rule = F.array(
        *[match_if_candidate(*entry) for entry in enumerate(rules)]
    ).cast(f"array<{_SPANS_SCHEMA}>")
    kinds = F.array(*[F.lit(rule.kind) for rule in rules]).cast("array<string>")

    def label_span(span: Column) -> Column:
        kind = kinds[span["rule"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(spans_by_rule))), label_span
    )
    redacted = redact(F.col("text"), F.col("spans")).alias("redacted")
    return joined.withColumn("spans", spans).select("doc_id", "spans", redacted)


def _match_rule(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's spans, or null if its pattern does not match.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), group)

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(
            start.alias("start"), F.lit(rule_id).alias("rule"), end.alias("end")
        )

    def keep_if_long_enough(span: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, cumulative_sums(segment_lengths), build_span)
        valid_spans = F.array_compact(
            F.zip_with(spans, extract_group(rule.group), keep_if_long_enough)
        )
        return F.when(F.size(matches) > 0, valid_spans)

    return bind_once(extract_group(0), locate_matches)
