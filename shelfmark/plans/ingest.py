"""Ingest analyses: resolve foreign keys, create missing datasets and terms, and normalize metadata.

Submissions have a `source_file`, a `row_id` and the seven analysis columns. New ids continue from
each table's maximum id, in submission order for analyses and in name order for datasets and terms,
so they are independent of input partitioning. New datasets are annotated from `replies`, which is
either a log of archive responses or a `Service` queried for only the new accessions.
"""

import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.strict_json import object_entries, object_keys, value_text
from shelfmark.functions.text import strip_non_ascii
from shelfmark.operators.joins import distinct_keys, join_foreign_key, lookup, anti_join
from shelfmark.operators.numbering import assign_next_ids
from shelfmark.operators.selection import union_by_name
from shelfmark.operators.surrogate_keys import ResolvedKeys, get_or_create_ids
from shelfmark.plans.annotations import annotate_with_dataset_columns
from shelfmark.plans.fetching import ReplySource, resolve_reply_log
from shelfmark.plans.natural_keys import (
    get_datasets_with_aliases,
    build_repository_lookup,
    term_name,
)
from shelfmark.plans.publishing import AUDITED_TABLES, Batch, resume_interrupted_publish
from shelfmark.plans.screening import screen_submissions
from shelfmark.runtime import (
    run_concurrently,
    estimate_size_bytes,
    materialize,
    materialize_as_table,
)
from shelfmark.schemas import (
    ANALYSIS,
    ANALYSIS_COLUMNS,
    ANALYSIS_FILE,
    ANALYSIS_TEXT_COLUMNS,
    DATASET_FILE,
    METADATA,
)
from shelfmark.sources.sheets import (
    has_headers,
    is_complete_row,
    is_data_row,
    cast_cells,
)
from shelfmark.storage.catalog import Catalog, conform_to_schema
from shelfmark.storage.exports import write_tsv

ARRIVAL_ORDER = ("row_id",)
# Above this input size, materialize the sorted rows as Parquet to benefit from column pruning.
COLUMNAR_BYTES = 64 * 1024 * 1024


class EnsuredDatasets(NamedTuple):
    """The newly created datasets, and the input rows with `dataset_fk` added."""

    created: DataFrame
    keyed_rows: DataFrame


def resolve_datasets(
    catalog: Catalog, rows: DataFrame, replies: ReplySource
) -> ResolvedKeys:
    """Resolve each accession to a `dataset_fk`, building annotated rows for missing datasets."""
    key = "dataset_accession"
    resolved = get_or_create_ids(
        distinct_keys(rows, key), key, get_datasets_with_aliases(catalog), F.col(key)
    )
    reply_log = resolve_reply_log(catalog, resolved.created, replies)
    annotated = annotate_with_dataset_columns(resolved.created, reply_log)
    with_repository = lookup(
        annotated,
        build_repository_lookup(catalog.read("repository")),
        "repository_name",
    )
    ids = resolved.ids.select(key, F.col("id").alias("dataset_fk"))
    return ResolvedKeys(
        ids, materialize(with_repository.select("id", *DATASET_FILE.names))
    )


def resolve_terms(catalog: Catalog, term_names: DataFrame) -> ResolvedKeys:
    """Resolve each distinct `term_name` to a `term_fk`, building rows for missing terms."""
    ids, created = get_or_create_ids(
        term_names, "term_name", catalog.read("term"), F.lower("term_name")
    )
    new_terms = created.select("id", "term_name", F.lit("").alias("term_description"))
    return ResolvedKeys(ids.withColumnRenamed("id", "term_fk"), new_terms)


def ensure_datasets(
    catalog: Catalog, rows: DataFrame, replies: ReplySource
) -> EnsuredDatasets:
    """Insert a dataset for each accession in `rows` that is not yet in the catalog."""
    ids, created = resolve_datasets(catalog, rows, replies)
    catalog.append("dataset", created)
    return EnsuredDatasets(created, lookup(rows, ids, "dataset_accession"))


def ensure_terms(catalog: Catalog, rows: DataFrame) -> DataFrame:
    """Insert a term for each new metadata key in `rows` and return the key-to-term mapping."""
    keys = rows.select(F.explode(object_keys("metadata", term_name)).alias("term_name"))
    terms = resolve_terms(
        catalog, keys.groupBy("term_name").agg(F.count("*").alias("analyses"))
    )
    catalog.append("term", terms.created)
    return terms.ids.select("term_name", "term_fk", "created", "analyses")


def plan_ingest(
    catalog: Catalog,
    submissions: DataFrame,
    replies: ReplySource,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    ascii_only: bool = True,
) -> dict[str, DataFrame]:
    """Return the rows an ingest would add to each table, parent tables first, without writing them.

    If `ascii_only` is set, non-ASCII characters are stripped from text columns and metadata values.
    """

    def clean_text(name: str) -> Column:
        return strip_non_ascii(F.col(name)) if ascii_only else F.col(name)

    def parse_and_materialize(sorted_rows: DataFrame) -> DataFrame:
        is_large = estimate_size_bytes(submissions) > COLUMNAR_BYTES
        parsed = sorted_rows.withColumn(
            "metadata", object_entries("metadata", term_name)
        )
        return materialize_as_table(parsed) if is_large else materialize(parsed)

    def build_analyses_terms_and_metadata() -> tuple[DataFrame, DataFrame, DataFrame]:
        existing = catalog.read("canned_analysis")
        with_ids = assign_next_ids(
            validated.accepted, existing, order_by, parse_and_materialize
        )
        entries = with_ids.select("id", F.inline("metadata")).select(
            F.col("id").alias("canned_analysis_fk"),
            F.col("key").alias("term_name"),
            value_text(F.col("tagged")).alias("value"),
        )
        term_ids, new_terms = resolve_terms(
            catalog, distinct_keys(entries, "term_name")
        )
        with_term_fk = lookup(entries, term_ids, "term_name").withColumn(
            "value", clean_text("value")
        )
        return with_ids, new_terms, with_term_fk.select(*METADATA.names)

    validated = screen_submissions(submissions, catalog.read("tool"))
    build_datasets = partial(resolve_datasets, catalog, validated.accessions, replies)
    (with_ids, terms, metadata), (dataset_ids, datasets) = run_concurrently(
        catalog.spark, [build_analyses_terms_and_metadata, build_datasets]
    )
    text_columns = {name: clean_text(name) for name in ANALYSIS_TEXT_COLUMNS}
    analyses = lookup(with_ids, dataset_ids, "dataset_accession").withColumns(
        text_columns
    )
    key_count = F.size("metadata").alias("metadata_keys")
    return {
        "dataset": datasets,
        "term": terms,
        "canned_analysis": analyses.select(*ANALYSIS.names),
        "canned_analysis_metadata": metadata,
        "analysis_origin": with_ids.select("id", "source_file", "row_id", key_count),
        "rejected_file": validated.rejected_files,
    }


def export_audit(
    catalog: Catalog, submissions: DataFrame, replies: ReplySource, folder: str
) -> None:
    """Dry-run an ingest, exporting the rows it would add as TSV with one subdirectory per table."""
    additions = plan_ingest(catalog, submissions, replies)
    writes = [
        partial(
            write_tsv,
            conform_to_schema(additions[table], catalog.schema(table)),
            f"{folder}/{table}",
        )
        for table in AUDITED_TABLES
    ]
    run_concurrently(catalog.spark, writes)


def stage(
    catalog: Catalog,
    batch_id: str,
    submissions: DataFrame,
    replies: ReplySource,
    audit: bool = True,
) -> Batch:
    """Stage an ingest for review. Its rows are not visible to readers until it is published."""
    plan = partial(plan_ingest, catalog, submissions, replies)
    return Batch(catalog, batch_id).stage(plan, audit)


def ingest(
    catalog: Catalog,
    batch_id: str,
    submissions: DataFrame,
    replies: ReplySource,
    audit: bool = True,
) -> Batch:
    """Stage and publish an ingest. Rerunning with the same `batch_id` resumes it idempotently."""
    batch = stage(catalog, batch_id, submissions, replies, audit)
    batch.publish()
    return batch


def plan_files(
    catalog: Catalog, batch_id: str, sheets: DataFrame, replies: ReplySource
) -> dict[str, DataFrame]:
    """Run `plan_ingest` on analysis files not yet loaded, adding a `file_outcome` row per file."""
    loaded_files = catalog.read("file_outcome").where(F.col("status") == "loaded")
    rows = materialize(
        anti_join(sheets, loaded_files, "path").select(
            "path",
            "row_no",
            F.when(F.col("error").isNotNull(), "unreadable")
            .when(~has_headers(ANALYSIS_COLUMNS), "missing_columns")
            .alias("flaw"),
            is_complete_row().alias("complete"),
            *cast_cells(ANALYSIS_FILE),
        )
    )
    submissions = rows.where(F.col("flaw").isNull() & F.col("complete")).select(
        F.col("path").alias("source_file"),
        F.col("row_no").alias("row_id"),
        *ANALYSIS_COLUMNS,
    )
    additions = plan_ingest(catalog, submissions, replies, ["source_file", "row_id"])
    outcomes = _summarize_file_outcomes(rows, additions).withColumn(
        "batch_id", F.lit(batch_id)
    )
    return {**additions, "file_outcome": outcomes}


def stage_files(
    catalog: Catalog,
    batch_id: str,
    sheets: DataFrame,
    replies: ReplySource,
    audit: bool = True,
) -> Batch:
    """Stage the analysis files that have not been loaded yet."""
    plan = partial(plan_files, catalog, batch_id, sheets, replies)
    return Batch(catalog, batch_id).stage(plan, audit)


def ingest_files(
    catalog: Catalog, sheets: DataFrame, replies: ReplySource
) -> DataFrame:
    """Ingest the analysis files that have not been loaded yet and return each file's outcome."""
    resume_interrupted_publish(catalog)
    batch = stage_files(
        catalog, f"files-{uuid.uuid4().hex}", sheets, replies, audit=False
    )
    batch.publish()
    return batch.rows("file_outcome").drop("batch_id")


def get_ingested_analyses(catalog: Catalog) -> DataFrame:
    """Return the ingested analyses joined with their origin and dataset columns."""
    analyses = catalog.read("canned_analysis").join(
        catalog.read("analysis_origin"), "id"
    )
    return join_foreign_key(
        analyses, "dataset_fk", catalog.read("dataset"), *DATASET_FILE.names
    )


def with_added_metadata_count(
    analyses: DataFrame, current: DataFrame, previous: DataFrame
) -> DataFrame:
    """Add `metadata_rows`, each analysis's net change in metadata rows from `previous` to `current`.

    This counts the rows actually visible to readers, so unlike `metadata_keys` in
    `analysis_origin`, it reveals data loss.
    """
    signed_rows = [
        current.withColumn("sign", F.lit(1)),
        previous.withColumn("sign", F.lit(-1)),
    ]
    by_analysis = union_by_name(signed_rows).groupBy(
        F.col("canned_analysis_fk").alias("id")
    )
    with_counts = analyses.join(
        by_analysis.agg(F.sum("sign").alias("metadata_rows")), "id", "left"
    )
    return with_counts.fillna({"metadata_rows": 0})


def _summarize_file_outcomes(
    rows: DataFrame, additions: dict[str, DataFrame]
) -> DataFrame:
    path = F.col("source_file").alias("path")
    row_counts = rows.groupBy("path", "flaw").agg(
        F.count_if(is_data_row()).alias("data_rows")
    )
    added_counts = (
        additions["analysis_origin"]
        .groupBy(path)
        .agg(
            F.count("*").alias("analyses_added"),
            F.sum("metadata_keys").alias("metadata_added"),
        )
    )
    status = F.coalesce("flaw", "reason", F.lit("loaded"))
    return (
        row_counts.join(
            additions["rejected_file"].select(path, "reason"), "path", "left"
        )
        .join(added_counts, "path", "left")
        .select(
            "path",
            status.alias("status"),
            "data_rows",
            "analyses_added",
            "metadata_added",
        )
        .fillna(0)
    )
