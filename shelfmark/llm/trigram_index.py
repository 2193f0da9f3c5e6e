"""A trigram inverted index and a compiler from regular expressions to Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): every match of
`gh[po]_\\w+` contains "ghp" and "hp_", or "gho" and "ho_". A trigram is three bytes of the
lowercased text. Queries may return false positives, but never false negatives.
"""

import operator
import re
import warnings
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _constants as ops
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import one_based_indices
from shelfmark.llm.documents import text_or_empty

_MAX_EXACT_STRINGS = 16
# Syntax that Python accepts but interprets differently from Java: vertical whitespace, octal escapes,
# nested or intersected character classes, and the Unicode case and comments flags.
_INCOMPATIBLE_SYNTAX = r"\\[v0]|\[[^\]]*\[|&&|\(\?[a-z]*[ux]"


class Query(NamedTuple):
    """A Boolean query that requires `all` or `any` of its terms, which are trigrams or subqueries."""

    needs: str
    terms: tuple["Query | str", ...]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Return whether an array of trigrams satisfies the query, as a Boolean column."""
        conditions = [
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds_for(doc_trigrams)
            )
            for term in self.terms
        ]
        requires_all = self.needs == "all"
        return reduce(
            operator.and_ if requires_all else operator.or_,
            conditions,
            F.lit(requires_all),
        )


MATCH_ALL = Query("all", ())


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings: one row per distinct (`trigram`, `doc_id`) pair from the `text` column.

    Store them sorted by trigram to evaluate future rules without rescanning the texts. If they
    are queried directly instead, Spark pushes the trigram filter down below the shuffle.
    """
    lowercased = docs.select(
        "doc_id", F.lower(text_or_empty()).cast("binary").alias("folded")
    )
    positions = lowercased.withColumn(
        "place", F.explode(one_based_indices(F.length("folded") - 2))
    )
    trigram = F.col("folded").substr(F.col("place"), F.lit(3))
    return positions.select(trigram.alias("trigram"), "doc_id").distinct()


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each `doc_id` that matches any query, with the matching query keys in `admitted_by`.

    All posting lists are intersected in a single aggregation by document. `queries` must not
    contain `MATCH_ALL`.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    trigram = F.col("trigram").cast("string")
    postings = index.where(trigram.isin(query_trigrams))
    trigrams_by_doc = postings.groupBy("doc_id").agg(
        F.collect_set(trigram).alias("found")
    )
    keys = [
        F.when(query.holds_for(F.col("found")), key) for key, query in queries.items()
    ]
    matched_keys = F.array_compact(F.array(*keys).cast("array<int>"))
    return trigrams_by_doc.select("doc_id", matched_keys.alias("admitted_by")).where(
        F.size("admitted_by") > 0
    )


def trigram_query(pattern: str) -> Query:
    """Compile a regex into a trigram query that every text containing a match satisfies.

    Returns `MATCH_ALL` if no trigram is required, or if the pattern uses syntax that Java and
    Python interpret differently.
    """
    with warnings.catch_warnings(action="error"):
        try:
            parsed = regex_parser.parse(pattern)
        except (re.error, Warning):
            return MATCH_ALL
    return (
        MATCH_ALL
        if re.search(_INCOMPATIBLE_SYNTAX, pattern)
        else _as_query(_analyze_sequence(parsed))
    )


# Analysis result for a subpattern: the exact set of strings it matches if small, otherwise a query.
_MatchInfo = frozenset[str] | Query


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    required, exact_strings = [], frozenset({""})
    for item in items:
        match_info = _analyze_item(*item)
        if isinstance(match_info, Query):
            required += [_as_query(exact_strings), match_info]
            exact_strings = frozenset({""})
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return (
        _combine_queries("all", [*required, _as_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyze_item(opcode: int, value) -> _MatchInfo:
    if opcode is ops.LITERAL and value < 128:
        return frozenset({chr(value).lower()})
    if opcode is ops.IN:
        return _analyze_alternation([_analyze_item(*member) for member in value])
    if opcode is ops.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is ops.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is ops.ATOMIC_GROUP:
        return _analyze_sequence(value)
    if opcode in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        return _analyze_repeat(*value)
    if opcode in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return frozenset({""})
    return MATCH_ALL


def _analyze_repeat(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> _MatchInfo:
    if min_count == 0:
        return (
            _analyze_alternation([frozenset({""}), _analyze_sequence(body)])
            if max_count == 1
            else MATCH_ALL
        )
    match_info = _analyze_sequence(list(body) * min(min_count, 3))
    return match_info if min_count == max_count <= 3 else _as_query(match_info)


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if not any(isinstance(branch, Query) for branch in branches):
        exact_strings = frozenset().union(*branches)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _combine_queries("any", map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_lists = [
        [literal[i : i + 3] for i in range(len(literal) - 2)]
        for literal in sorted(known)
    ]
    return _combine_queries(
        "any", [_combine_queries("all", trigrams) for trigrams in trigram_lists]
    )


def _combine_queries(mode: str, terms: Iterable[Query | str]) -> Query:
    distinct_terms = list(dict.fromkeys(terms))
    if mode == "any" and MATCH_ALL in distinct_terms:
        return MATCH_ALL
    selective_terms = [term for term in distinct_terms if term != MATCH_ALL]
    if len(selective_terms) == 1 and isinstance(selective_terms[0], Query):
        return selective_terms[0]
    return Query(mode, tuple(selective_terms))
