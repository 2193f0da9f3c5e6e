"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.decontamination import flag_contamination
from shelfmark.llm.documents import read_table
from shelfmark.llm.jaccard import similarity_groups
from shelfmark.llm.language import predict_language, train_profiles
from shelfmark.llm.line_templates import drop_recurring_lines
from shelfmark.llm.mixing import mix_sources, compute_sampling_rates
from shelfmark.llm.packing import pack_documents
from shelfmark.llm.pii import detect_pii, train_span_classifier
from shelfmark.llm.quality import apply_quality_rules
from shelfmark.llm.secret_scan import BASE_RULES, find_secrets
from shelfmark.llm.spans import count_spans, format_spans
from shelfmark.llm.token_files import write_packed
from shelfmark.llm.tokenizing import Vocabulary
from shelfmark.runtime import new_scratch_path

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER eight AS words
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    docs = read_table(spark, sf_dir, "documents")
    return flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, write them to shared storage and read them back."""
    sequences = pack_documents(
        read_table(spark, sf_dir, "documents"), Vocabulary.read()
    )
    return write_packed(sequences, new_scratch_path(spark, "packed"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    detections = find_secrets(read_table(spark, sf_dir, "documents"))
    return _build_span_report(
        detections, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return similarity_groups(
        read_table(spark, sf_dir, "documents"), width=3, percent=90
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is kept after per-source boilerplate removal."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents")).drop(
        "clean_text"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""
    docs = read_table(spark, sf_dir, "documents")
    detections = detect_pii(docs, train_span_classifier(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(
        detections, certain_spans, ["email", "ip", "card", "phone"]
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of the documents held out from profile training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    prediction = predict_language(
        train_profiles(docs.where(~F.col("held_out")), calibrate=False)
    )
    return docs.withColumn("guess", prediction).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents"))


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *[count_spans(F.col("base"), kind) for kind in kinds],
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
