"""Build the dataset table by extracting, merging and loading datasets from each source."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_literal
from shelfmark.functions.tab_separated import NULL_TOKENS
from shelfmark.functions.text import null_if_in
from shelfmark.operators.joins import distinct_keys, lookup
from shelfmark.operators.numbering import assign_sequential_ids
from shelfmark.operators.selection import keep_first, filter_not_null, union_by_name
from shelfmark.plans.annotations import annotate_with_dataset_columns
from shelfmark.plans.loading import LOAD_DATE
from shelfmark.runtime import run_concurrently, materialize
from shelfmark.schemas import DATASET_FILE, DATASET_TEXT_COLUMNS
from shelfmark.sources.portal import portal_records
from shelfmark.sources.sheets import FILE_ORDER, get_typed_rows
from shelfmark.storage.catalog import Catalog
from shelfmark.storage.exports import write_tsv
from shelfmark.storage.folders import make_unique_path

# Primary keys of the archive and the data portal in the repository table.
ARCHIVE_REPOSITORY_ID = 20
PORTAL_REPOSITORY_ID = 27


def datasets_from_analyses(
    submissions: DataFrame,
    replies: DataFrame,
    repository_fk: int = ARCHIVE_REPOSITORY_ID,
) -> DataFrame:
    """Return one dataset per `source_file` and accession, looking up each accession only once."""
    accessions = distinct_keys(submissions, "dataset_accession")
    return get_datasets_by_file(
        submissions, add_archive_descriptions(accessions, replies, repository_fk)
    )


def get_datasets_by_file(submissions: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the distinct accessions in each `source_file`, joined to their descriptions."""
    file_accessions = filter_not_null(submissions, "dataset_accession").select(
        "source_file", "dataset_accession"
    )
    return lookup(file_accessions.distinct(), descriptions, "dataset_accession")


def add_archive_descriptions(
    accessions: DataFrame,
    replies: DataFrame,
    repository_fk: int = ARCHIVE_REPOSITORY_ID,
) -> DataFrame:
    """Add the archive's text columns, using null rather than an empty string for missing values."""
    columns = {name: null_if_in(F.col(name), [""]) for name in DATASET_TEXT_COLUMNS}
    columns["repository_fk"] = F.lit(repository_fk).cast("long")
    return (
        annotate_with_dataset_columns(accessions, replies)
        .withColumns(columns)
        .drop("repository_name")
    )


def datasets_from_portal(
    replies: DataFrame, repository_fk: int = PORTAL_REPOSITORY_ID
) -> DataFrame:
    """Return one dataset per record in the portal responses, with its `reply_id` and `position`."""
    records = portal_records(replies).drop("fetched_at", "identified")
    return records.withColumn("repository_fk", F.lit(repository_fk).cast("long"))


def merge_datasets(sheets: DataFrame) -> DataFrame:
    """Deduplicate dataset files by accession, keeping the first row even if it is mostly null."""
    rows = get_typed_rows(sheets, DATASET_FILE)
    return keep_first(rows, ["dataset_accession"], FILE_ORDER).drop(*FILE_ORDER)


def find_source_conflicts(sheets: DataFrame) -> DataFrame:
    """Report conflicting fields across dataset files and what `merge_datasets` keeps and drops."""
    field_key = ["dataset_accession", "field"]
    value_counts = materialize(
        get_typed_rows(sheets, DATASET_FILE)
        .dropna(subset="dataset_accession")
        .unpivot(
            ["dataset_accession", *FILE_ORDER],
            list(DATASET_TEXT_COLUMNS),
            "field",
            "value",
        )
        .groupBy(*field_key, "value")
        .agg(
            F.count("*").alias("rows"),
            F.min(F.struct(*FILE_ORDER)).alias("first_place"),
        )
    )
    conflicts = (
        value_counts.groupBy(*field_key)
        .agg(
            F.count("*").alias("distinct_values"),
            F.min_by("value", "first_place").alias("kept_value"),
        )
        .where(F.col("distinct_values") > 1)
    )
    non_null_position = F.when(F.col("value").isNotNull(), F.col("first_place"))
    return (
        lookup(value_counts, conflicts, field_key, "inner")
        .where(~F.col("value").eqNullSafe(F.col("kept_value")))
        .groupBy(*field_key, "distinct_values", "kept_value")
        .agg(
            F.sum("rows").alias("overruled_rows"),
            F.min_by("value", non_null_position).alias("first_alternative"),
        )
    )


def assign_dataset_ids(sheets: DataFrame, load_date: date = LOAD_DATE) -> DataFrame:
    """Return dataset file rows with the load date and sequential ids from 1, in file order."""
    rows = materialize(get_typed_rows(sheets, DATASET_FILE))
    return (
        assign_sequential_ids(rows, FILE_ORDER)
        .drop(*FILE_ORDER)
        .withColumn("date", date_literal(load_date))
    )


def load_datasets(
    catalog: Catalog, sheets: DataFrame, load_date: date = LOAD_DATE
) -> None:
    """Reload `dataset` with new ids. Analyses are not rekeyed; see `reload_and_rekey_datasets`."""
    catalog.reload("dataset", assign_dataset_ids(sheets, load_date))


def build_dataset_table(
    catalog: Catalog,
    submissions: DataFrame,
    archive_replies: DataFrame,
    portal_replies: DataFrame,
    output_dir: str,
    load_date: date = LOAD_DATE,
) -> str:
    """Reload `dataset` from the annotated submission accessions, followed by the portal records.

    The first occurrence of each accession is kept and determines its id. The merged list is also
    exported as TSV to a new directory under `output_dir`, whose path is returned. The result
    depends only on the input, so an interrupted run can safely be rerun.
    """
    occurrences = submissions.select(
        "dataset_accession", "source_file", "row_id"
    ).dropna()
    first_occurrences = keep_first(
        occurrences, ["dataset_accession"], ["source_file", "row_id"]
    )
    submitted = add_archive_descriptions(first_occurrences, archive_replies)
    sources = [submitted, datasets_from_portal(portal_replies)]
    combined = union_by_name(
        df.withColumn("source", F.lit(priority)) for priority, df in enumerate(sources)
    )
    order_by = ["source", "source_file", "row_id", "reply_id", "position"]

    # Convert null tokens to null, consistent with how dataset files are read.
    text_columns = ["dataset_accession", *DATASET_TEXT_COLUMNS]
    normalized = combined.withColumns(
        {name: null_if_in(F.col(name), NULL_TOKENS) for name in text_columns}
    )
    merged = assign_sequential_ids(
        keep_first(normalized, ["dataset_accession"], order_by), order_by
    ).drop(*order_by)

    export_path = make_unique_path(output_dir, "datasets")
    _, change = run_concurrently(
        catalog.spark,
        [
            lambda: write_tsv(merged.select(*DATASET_FILE.names), export_path),
            lambda: catalog.reloading(
                "dataset", merged.withColumn("date", date_literal(load_date))
            ),
        ],
    )
    catalog.commit(change)
    return export_path
