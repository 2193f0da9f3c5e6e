"""PII detection using weak supervision.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's accuracy from the votes across the corpus. The resulting soft labels train a span
classifier, which also uses span shape and context words as features and makes the final prediction.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfmark.llm.documents import select_texts_for_udf
from shelfmark.llm.pii_labelers import (
    ENTITY_TYPES,
    LABELERS,
    PRIOR_ACCURACY,
    CandidateSpan,
    CandidateGenerator,
)
from shelfmark.llm.spans import redact
from shelfmark.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    posterior,
    sigmoid,
)
from shelfmark.llm.word_arrays import chunk_batches
from shelfmark.runtime import materialize, materialize_and_measure

_NUM_VOTE_FEATURES = len(ENTITY_TYPES) * len(LABELERS) * 3
_NUM_HASHED_FEATURES = 1 << 16
# Context words are weak evidence, so their weights are regularized more strongly than vote weights.
_VOTE_PENALTY, _WORD_PENALTY = 0.1, 5.0
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated `accuracies` per entity type and labeler, and the classifier's feature `weights`."""

    accuracies: np.ndarray
    weights: np.ndarray


def train_span_classifier(
    docs: DataFrame, max_examples: int = 50_000
) -> SpanClassifier:
    """Train a span classifier using only the `text` column.

    Labeler accuracies are estimated from the votes on all candidates, aggregated in Spark to one
    count per entity type and vote pattern. The classifier is fitted on at most `max_examples`
    distinct candidates, sampled by hash and stratified so that rare patterns are as well represented
    as common ones. One synthetic vote-only example is added for every possible pattern, so the
    classifier falls back to the votes where the corpus provides no other evidence.
    """
    texts = select_texts_for_udf(docs)
    candidates = texts.mapInArrow(
        _generate_examples, "kind int, votes array<int>, features array<int>"
    )
    examples = materialize(candidates.groupBy("kind", "votes", "features").count())
    aggregations = [F.sum("count").alias("seen"), F.count("*").alias("variants")]
    vote_patterns = materialize_and_measure(
        examples.groupBy("kind", "votes").agg(*aggregations)
    )
    pattern_counts = vote_patterns.rows.collect()
    accuracies = np.array(
        [
            _estimate_labeler_accuracies(type_index, pattern_counts)
            for type_index in range(len(ENTITY_TYPES))
        ]
    )

    sample_rank = (
        F.pmod(F.xxhash64("features"), F.lit(1 << 52)) / (1 << 52) * F.col("variants")
    )
    quota = _balanced_sample_quota(
        [row.variants for row in pattern_counts], max_examples
    )
    sampled = examples.join(vote_patterns.join_side, ["kind", "votes"]).where(
        sample_rank < quota
    )
    sample_rows = (
        sampled.orderBy(sample_rank, "features")
        .select("kind", "votes", "features")
        .take(max_examples)
    )
    type_indices, votes, features = map(
        np.array, zip(*sample_rows, *_generate_vote_only_examples(), strict=True)
    )
    penalties = np.repeat(
        [_VOTE_PENALTY, _WORD_PENALTY], [_NUM_VOTE_FEATURES, _NUM_HASHED_FEATURES]
    )
    weights = fit_logistic(
        features, posterior(votes, accuracies[type_indices]), penalties
    )
    return SpanClassifier(accuracies, weights.astype(np.float32))


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Return each row's `doc_id`, the PII `spans` in its full `text`, and the `redacted` text.

    A span has `kind`, `start`, `end` (code points, end exclusive), `score`, and `certain`. Valid
    email addresses, IPv4 addresses, card numbers and international phone numbers are marked
    `certain` and always reported. Other spans must score above `threshold` and must not overlap a
    higher-priority span. Spans are sorted by entity type, with those four first, and then by start.

    Null text is treated as empty. Rows are processed independently, so null and duplicate IDs have
    no effect. Other columns are ignored, and empty input produces empty output.
    """

    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        generator = CandidateGenerator()
        for batch in batches:
            spans = [
                _predict_spans(text.as_py(), generator, classifier, threshold)
                for text in batch
            ]
            yield pa.array(spans, _SPANS_TYPE)

    texts = select_texts_for_udf(docs, "doc_id")
    with_spans = texts.withColumn(
        "spans", F.arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))("text")
    )
    return with_spans.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )


def _estimate_labeler_accuracies(type_index: int, pattern_counts: list) -> np.ndarray:
    type_rows = [row for row in pattern_counts if row.kind == type_index]
    votes = np.array([row.votes for row in type_rows]).reshape(-1, len(LABELERS))
    return estimate_accuracies(
        votes, np.array([row.seen for row in type_rows]), np.array(PRIOR_ACCURACY)
    )


def _balanced_sample_quota(group_sizes: list[int], budget: int) -> float:
    """Return the per-group cap that yields `budget` samples. Smaller groups are taken in full."""
    for i, size in enumerate(sorted(group_sizes)):
        if size * (len(group_sizes) - i) > budget:
            return budget / (len(group_sizes) - i)
        budget -= size
    return float("inf")


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    generator = CandidateGenerator()
    int_list_type = pa.list_(pa.int32())
    example_type = pa.struct(
        {"kind": pa.int32(), "votes": int_list_type, "features": int_list_type}
    )
    for chunk in chunk_batches(batches):
        rows = [
            (candidate.kind, candidate.votes, _extract_features(candidate, text))
            for text in chunk["text"].to_pylist()
            for candidate in generator.candidates(text)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, example_type))


def _generate_vote_only_examples() -> Iterator[tuple]:
    for type_index, votes in product(
        range(len(ENTITY_TYPES)), product([-1, 0, 1], repeat=len(LABELERS))
    ):
        yield type_index, votes, _extract_features(
            CandidateSpan(type_index, 0, 0, False, votes, "", ""), ""
        )


def _extract_features(candidate: CandidateSpan, text: str) -> list[int]:
    type_offset = candidate.kind * len(LABELERS)
    vote_features = [
        3 * (type_offset + labeler_index) + vote + 1
        for labeler_index, vote in enumerate(candidate.votes)
    ]
    span = text[candidate.start : candidate.end]
    text_features = {
        "shape": re.sub("[0-9]", "9", re.sub(r"[^\W\d]+", "a", span)),
        "before": re.findall(r"\w+", candidate.before.lower())[-1:],
        "after": re.findall(r"\w+", candidate.after.lower())[:1],
    }
    hashes = (
        zlib.crc32(f"{candidate.kind} {feature}".encode())
        for feature in text_features.items()
    )
    return [
        *vote_features,
        *(_NUM_VOTE_FEATURES + value % _NUM_HASHED_FEATURES for value in hashes),
    ]


def _predict_spans(
    text: str,
    generator: CandidateGenerator,
    classifier: SpanClassifier,
    threshold: float,
) -> list:
    candidates = list(generator.candidates(text))
    if not candidates:
        return []
    features = np.array(
        [_extract_features(candidate, text) for candidate in candidates]
    )
    scores = sigmoid(classifier.weights[features].sum(axis=1)).tolist()
    ranked = sorted(
        zip(scores, candidates, strict=True),
        key=lambda pair: (-pair[1].certain, -pair[0]),
    )
    covered, spans = np.zeros(len(text), bool), []
    for score, (type_index, start, end, certain, *_) in ranked:
        if certain or (score > threshold and not covered[start:end].any()):
            covered[start:end] = True
            spans.append((ENTITY_TYPES[type_index].name, start, end, certain, score))
    type_names = [entity_type.name for entity_type in ENTITY_TYPES]
    return sorted(spans, key=lambda span: (type_names.index(span[0]), span[1]))
