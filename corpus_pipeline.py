"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All but the last return exactly the columns of `documents`. Handling of nulls, ties, duplicate rows
and empty tables is defined by each stage's underlying operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.decontamination import drop_contaminated
from shelfmark.llm.documents import DOCUMENT_COLUMNS, read_table
from shelfmark.llm.jaccard import drop_near_duplicates
from shelfmark.llm.language import filter_identified_language, train_profiles
from shelfmark.llm.mixing import mix_sources, compute_sampling_rates
from shelfmark.llm.packing import pack_documents
from shelfmark.llm.token_files import write_matrices
from shelfmark.llm.tokenizing import Vocabulary
from shelfmark.runtime import build_session, materialize_as_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    return filter_identified_language(
        docs.select(DOCUMENT_COLUMNS), train_profiles(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingles, 80% Jaccard threshold)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources, then shuffle. Upsampled copies keep the original id."""
    return mix_sources(docs, compute_sampling_rates(docs)).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences of length 2,048."""
    return pack_documents(docs, Vocabulary.read())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the input tables and write token matrices to the output directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the .npy files and their manifest"
    )
    args = parser.parse_args()
    write_matrices(
        run(build_session("corpus pipeline"), args.inputs), args.output
    ).show()


if __name__ == "__main__":
    main()
