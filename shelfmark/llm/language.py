"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams by descending frequency. A document is assigned the
language whose profile has the smallest out-of-place distance to its own. Each n-gram has one to
three lowercase letters, of which the first and last may be a word boundary, and is packed into a
single integer.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once
from shelfmark.llm.documents import valid_utf8_text, select_texts_for_udf
from shelfmark.llm.word_arrays import concat_ranges, chunk_batches
from shelfmark.operators.selection import filter_not_null, top_n_per_group

UNDETERMINED = "und"

_WORD_BOUNDARY = ord(" ")
_CODE_POINT_BITS = 21
_DOCUMENT_PROFILE_SIZE = 300
_PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageProfiles:
    """The `size` most frequent n-grams per language, with ties broken by the lower n-gram value.

    `medians` holds the median score of each language's training texts, bucketed by the bit length
    of the text length.
    """

    ranked: dict[str, list[int]]
    size: int
    medians: dict[str, dict[int, float]] = field(default_factory=dict)

    def typical_score(self, language: str, length: int) -> float:
        """Return the language's median score for the nearest length bucket, or 0 if unknown."""
        medians = self.medians.get(language, {0: 0.0})
        return medians[
            min(medians, key=lambda bits: (abs(bits - length.bit_length()), bits))
        ]


def train_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 1000, calibrate: bool = True
) -> LanguageProfiles:
    """Train profiles on the full `text` of every row with a non-null `lang`, including duplicates.

    Counts are pre-aggregated before the shuffle, and only the profiles are collected to the driver.
    Raises `ValueError` if there are more than `max_languages` profiles, since `lang` is then not a
    plausible language label. If `calibrate` is set, a second pass scores the same texts; only
    `filter_identified_language` needs this.
    """
    labelled = select_texts_for_udf(
        filter_not_null(docs, "lang"), F.col("lang").cast("string")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams = top_n_per_group(totals, ["lang"], [F.desc("n"), "gram"], size)
    ranked = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    rows = ranked.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"The lang column has over {max_languages} distinct values.")
    profiles = LanguageProfiles(dict(map(tuple, rows)), size)
    return (
        replace(profiles, medians=_median_scores(labelled, profiles))
        if calibrate
        else profiles
    )


def predict_language(
    profiles: LanguageProfiles, document_size: int = _DOCUMENT_PROFILE_SIZE
) -> Column:
    """Predict the `lang` of each row's full `text`, with a `score` from 0 to 1.

    Compares the text's `document_size` most frequent n-grams with each profile. An n-gram missing
    from a profile gets the maximum out-of-place penalty, and the score is
    1 - distance / maximum distance. Ties are broken by language name. Returns `und` with score 0
    if the text is null or has no letters, or if there are no profiles.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles, document_size)
        for texts in batches:
            yield pa.array(
                [matcher.nearest(text.as_py()) for text in texts], _PREDICTION_TYPE
            )

    return F.arrow_udf(predict_batches, "lang string, score double")(valid_utf8_text())


def filter_identified_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    min_share: float = 0.6,
) -> DataFrame:
    """Keep rows whose text matches a known language or, without profiles, contains a letter.

    A shared alphabet is enough to reach `min_score`, so a text must also exceed `min_share` of the
    median score for its predicted language and length. A few foreign words may still pass.
    """
    if not profiles.ranked:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def is_identified(matcher: _ProfileMatcher, text: str) -> bool:
        language, score = matcher.nearest(text)
        return bool(
            score
            > max(min_score, min_share * profiles.typical_score(language, len(text)))
        )

    def flag_identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles, _DOCUMENT_PROFILE_SIZE)
        for texts in batches:
            yield pa.array(
                [is_identified(matcher, text.as_py()) for text in texts], pa.bool_()
            )

    return docs.where(F.arrow_udf(flag_identified, "boolean")(valid_utf8_text()))


def _median_scores(
    labelled: DataFrame, profiles: LanguageProfiles
) -> dict[str, dict[int, float]]:
    """Compute the median score per language and length bucket, excluding misclassified texts."""
    length_bucket = F.length(F.bin(F.length("text"))).alias("bits")
    scored = labelled.select(
        "lang", length_bucket, evaluate_once(predict_language(profiles)).alias("guess")
    )
    correct_by_bucket = scored.where(F.col("guess.lang") == F.col("lang")).groupBy(
        "lang", "bits"
    )
    medians = {}
    # An exact median keeps a count per distinct value, so round the scores to bound memory usage.
    for language, length_bits, median in correct_by_bucket.agg(
        F.median(F.round("guess.score", 3))
    ).collect():
        medians.setdefault(language, {})[length_bits] = median
    return medians


class _NgramCounter:
    def __init__(self) -> None:
        self._is_letter = np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct n-grams in ascending order, and their counts."""
        code_points = np.frombuffer(
            f" {text.lower()} ".encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        is_letter = self._is_letter[code_points]
        code_points[~is_letter] = _WORD_BOUNDARY
        bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
        # Each letter is the middle of one trigram, so trigram counts also give the shorter n-grams.
        trigrams, counts = np.unique(trigrams[is_letter[1:-1]], return_counts=True)
        char_mask = (1 << _CODE_POINT_BITS) - 1
        prefixes = trigrams >> _CODE_POINT_BITS
        suffixes = trigrams & (char_mask << _CODE_POINT_BITS | char_mask)
        is_word_end = trigrams & char_mask == _WORD_BOUNDARY
        all_ngrams = np.concatenate(
            [prefixes & char_mask, prefixes, suffixes[is_word_end], trigrams]
        )
        ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
        weights = np.concatenate([counts, counts, counts[is_word_end], counts])
        return ngrams, np.bincount(inverse, weights).astype(np.int64)


class _ProfileMatcher:
    def __init__(self, profiles: LanguageProfiles, document_size: int) -> None:
        self._counter = _NgramCounter()
        self._languages = sorted(profiles.ranked)
        self._document_size = document_size
        self._farthest = max(profiles.size, document_size)
        entries = sorted(
            (ngram, language_index, rank)
            for language_index, language in enumerate(self._languages)
            for rank, ngram in enumerate(profiles.ranked[language])
        )
        self._grams, self._owners, self._ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = self._counter.count(text)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        starts = np.searchsorted(self._grams, doc_profile)
        n_matches = np.searchsorted(self._grams, doc_profile, "right") - starts
        indices = concat_ranges(starts, n_matches)
        rank_distances = np.abs(
            self._ranks[indices] - np.repeat(np.arange(len(doc_profile)), n_matches)
        )
        scores = np.bincount(
            self._owners[indices], self._farthest - rank_distances, len(self._languages)
        )
        return self._languages[scores.argmax()], scores.max() / (
            len(doc_profile) * self._farthest
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for chunk in chunk_batches(batches):
        for language in pc.unique(chunk["lang"]):
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            ngrams, counts = counter.count(" ".join(texts.to_pylist()))
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})
