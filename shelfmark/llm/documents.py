"""Shared helpers for reading documents and deriving their text, words, lines and keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import bind_once
from shelfmark.runtime import limit_arrow_batches, repartition_small_input

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, repartitioning small inputs to use all cores."""
    return repartition_small_input(spark.read.parquet(f"{folder}/{name}.parquet"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8, which Python rejects, replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def select_texts_for_udf(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `extra_columns` and valid UTF-8 `text`, and limit the Arrow batch size for UDFs."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(*extra_columns, valid_utf8_text().alias("text"))


def text_hash() -> Column:
    """Return a 128-bit hash of the text, shared by exact duplicates regardless of id."""
    return F.unhex(F.md5(text_or_empty()))


def document_key() -> Column:
    """Return a join key of `doc_id` and a text hash. The key is non-null even if the id is null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def split_on_whitespace(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at the distinct, zero-based `indices`; null `indices` removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        sorted_indices = F.sort_array(indices)
        segments = F.zip_with(
            F.array_prepend(sorted_indices, -1),
            F.array_append(sorted_indices, F.size(lines)),
            lambda prev_index, next_index: F.slice(
                lines, prev_index + 2, next_index - prev_index - 1
            ),
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.when(indices.isNull(), text).otherwise(
        bind_once(split_lines(text), join_remaining_lines)
    )
