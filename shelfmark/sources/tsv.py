"""Parse TSV files into sheets using built-in Spark expressions.

Spark's CSV source matches columns across files by position, provides no row numbers, and reads a
file with quoted line breaks in a single task. Loads need name-based matching, row numbers and
parallel reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once
from shelfmark.functions.tab_separated import (
    NULL_TOKENS,
    split_cells,
    split_records,
    strip_bom,
)
from shelfmark.functions.text import null_if_in
from shelfmark.operators.selection import union_by_name
from shelfmark.sources.files import FileSet, Listing, is_compressed, list_files
from shelfmark.sources.tsv_blocks import parse_chunked_records

CHUNK_BYTES = 16 * 1024 * 1024


def read_tsv(spark: SparkSession, root: str, file_set: FileSet) -> DataFrame:
    """Read a set of TSV files under `root` into a sheets DataFrame."""
    return listed_tsv(list_files(spark, root, file_set))


def listed_tsv(
    listing: Listing,
    null_tokens: Sequence[str] = NULL_TOKENS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the plain or gzipped TSV files in a listing into a sheets DataFrame.

    Files larger than `piece_bytes` are split into chunks and parsed in parallel.
    """
    needs_chunking = is_compressed() | (F.col("size") > piece_bytes)
    record_dfs = [_parse_whole_files(listing.where(~needs_chunking).contents())]
    chunked_listing = listing.where(needs_chunking)
    if not chunked_listing.files.isEmpty():
        record_dfs.append(
            parse_chunked_records(
                chunked_listing.files, chunked_listing.line_pieces(piece_bytes)
            )
        )
    return _records_to_sheets(union_by_name(record_dfs), null_tokens)


def parse_tsv_files(
    files_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse TSV files, given as `path` and `content` columns, into a sheets DataFrame."""
    return _records_to_sheets(_parse_whole_files(files_df), null_tokens)


def _records_to_sheets(records_df: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    cells = F.transform(
        split_cells(F.col("record")), lambda cell: null_if_in(cell, null_tokens)
    )
    return records_df.select(
        "path", "header", "row_no", evaluate_once(cells).alias("cells"), "error"
    )


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    records = split_records(strip_bom(F.col("content").cast("string")))
    header = F.coalesce(split_cells(F.get("records", 0)), F.array())
    return (
        files_df.select("path", evaluate_once(records).alias("records"))
        .select("path", "records", evaluate_once(header).alias("header"))
        .select(
            "path", "header", F.posexplode_outer("records").alias("row_no", "record")
        )
        .fillna({"row_no": 0})
        .withColumn("error", F.lit(None).cast("string"))
    )
