"""Update the dataset table while preserving foreign key references from analyses."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_literal
from shelfmark.operators.joins import distinct_keys, join_foreign_key, lookup, anti_join
from shelfmark.operators.numbering import get_max_value, assign_next_ids
from shelfmark.operators.selection import keep_first, keep_last, union_by_name
from shelfmark.plans.annotations import annotate_with_dataset_columns
from shelfmark.plans.datasets import (
    PORTAL_REPOSITORY_ID,
    add_archive_descriptions,
    get_datasets_by_file,
    assign_dataset_ids,
)
from shelfmark.plans.fetching import fetch_accessions
from shelfmark.plans.loading import LOAD_DATE
from shelfmark.plans.natural_keys import get_datasets_with_aliases, with_dataset_keys
from shelfmark.runtime import run_concurrently, materialize, materialize_and_measure
from shelfmark.schemas import DATASET_FILE, DATASET_TEXT_COLUMNS
from shelfmark.sources.archive import is_archive_accession
from shelfmark.sources.portal import RECORD_ORDER, get_records_with_accession
from shelfmark.sources.remote import Service
from shelfmark.sources.sheets import FILE_ORDER, get_typed_rows
from shelfmark.storage.catalog import Catalog
from shelfmark.storage.exports import write_tsv
from shelfmark.storage.folders import make_unique_path


def upsert_portal_datasets(
    catalog: Catalog,
    replies: DataFrame,
    repository_fk: int = PORTAL_REPOSITORY_ID,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Upsert the latest portal records into `dataset`, preserving existing ids.

    Returns the merged table with the `action` taken on each row.
    """
    datasets = catalog.read("dataset")
    records = keep_last(
        get_records_with_accession(replies), ["dataset_accession"], RECORD_ORDER
    )
    latest = materialize(records.drop(*RECORD_ORDER))

    text_struct = F.struct(*DATASET_TEXT_COLUMNS)
    updates = latest.select("dataset_accession", text_struct.alias("update"))
    is_changed = F.col("update").isNotNull() & ~F.col("update").eqNullSafe(text_struct)
    existing = lookup(datasets, updates, "dataset_accession").withColumn(
        "action", F.when(is_changed, "updated").otherwise("unchanged")
    )
    new_records = anti_join(
        latest, get_datasets_with_aliases(catalog), "dataset_accession"
    )
    inserted = assign_next_ids(
        new_records, datasets, ["dataset_accession"]
    ).withColumns(
        {
            "repository_fk": F.lit(repository_fk),
            "date": date_literal(load_date),
            "action": F.lit("inserted"),
        }
    )
    merged = materialize(union_by_name([_apply_update(existing), inserted]))
    catalog.reload("dataset", merged.drop("action"))
    return merged


def add_listed_datasets(
    catalog: Catalog, sheets: DataFrame, load_date: date = LOAD_DATE
) -> None:
    """Append the first row for each accession not yet in the catalog, preserving existing ids."""
    records = get_typed_rows(sheets, DATASET_FILE).dropna(subset="dataset_accession")
    new_records = anti_join(
        records, get_datasets_with_aliases(catalog), "dataset_accession"
    )
    deduplicated = keep_first(new_records, ["dataset_accession"], FILE_ORDER)
    new_datasets = assign_next_ids(
        deduplicated, catalog.read("dataset"), FILE_ORDER
    ).drop(*FILE_ORDER)
    catalog.append("dataset", new_datasets.withColumn("date", date_literal(load_date)))


def backfill_annotations(catalog: Catalog, replies: DataFrame) -> DataFrame:
    """Backfill the text columns of untitled archive datasets whose lookup now returns a title.

    Returns the updated rows. All other rows and columns are unchanged.
    """
    datasets = catalog.read("dataset")
    untitled = datasets.where(
        (F.coalesce("dataset_title", F.lit("")) == "")
        & is_archive_accession(F.col("dataset_accession"))
    ).select("id", "dataset_accession")
    # A failed lookup leaves the landing URL blank.
    annotated = annotate_with_dataset_columns(
        distinct_keys(untitled, "dataset_accession"), replies
    ).where(F.col("dataset_title").isNotNull() & (F.col("dataset_landing_url") != ""))
    backfilled = materialize_and_measure(
        lookup(
            untitled, annotated.drop("repository_name"), "dataset_accession", "inner"
        )
    )
    if backfilled.row_count:
        updates = backfilled.join_side.select(
            "id", F.struct(*DATASET_TEXT_COLUMNS).alias("update")
        )
        catalog.reload("dataset", _apply_update(lookup(datasets, updates, "id")))
    return backfilled.rows


def resync_archive_datasets(
    catalog: Catalog,
    run_id: str,
    submissions: DataFrame,
    service: Service,
    output_dir: str,
) -> DataFrame:
    """Refetch every stored or submitted archive accession and update the stored text columns.

    Fields the archive doesn't return keep their current values, and no rows are inserted. The
    dataset list for each submitted file is written to a new directory under `output_dir`.
    Restarting with the same `run_id` does not repeat requests. Returns each accession's text
    columns, a `found` flag, and its matching (`catalog_rows`) and changed (`updated_rows`) counts.
    """
    key = "dataset_accession"
    watermark_key = f"resync/{run_id}"
    if catalog.mark(watermark_key) is None:
        catalog.commit(
            marks={
                watermark_key: get_max_value(catalog.read("fetched_reply"), "reply_id")
            }
        )
    datasets = catalog.read("dataset")
    accessions = materialize(
        distinct_keys(union_by_name([datasets, submissions.select(key)]), key)
    )
    fetch_accessions(catalog, accessions, service, after=catalog.mark(watermark_key))
    new_replies = catalog.read("fetched_reply").where(
        F.col("reply_id") > catalog.mark(watermark_key)
    )
    annotated = materialize(add_archive_descriptions(accessions, new_replies))

    text_struct = F.struct(*DATASET_TEXT_COLUMNS)
    joined = lookup(datasets, annotated.select(key, text_struct.alias("answer")), key)
    update = F.struct(
        *[
            F.coalesce(f"answer.{name}", name).alias(name)
            for name in DATASET_TEXT_COLUMNS
        ]
    )
    with_updates = joined.withColumn("update", update).drop("answer")
    writes = [
        partial(catalog.reload, "dataset", _apply_update(with_updates)),
        partial(
            write_tsv,
            get_datasets_by_file(submissions, annotated),
            make_unique_path(output_dir, "datasets"),
        ),
    ]
    run_concurrently(catalog.spark, writes)

    counts = with_updates.groupBy(key).agg(
        F.count("*").alias("catalog_rows"),
        F.count_if(~F.col("update").eqNullSafe(text_struct)).alias("updated_rows"),
    )
    is_found = F.col("dataset_landing_url").isNotNull().alias("found")
    lookup_results = annotated.where(is_archive_accession(F.col(key))).select(
        key, is_found, *DATASET_TEXT_COLUMNS
    )
    return lookup_results.join(counts, key, "left").fillna(0)


def _apply_update(datasets: DataFrame) -> DataFrame:
    """Overwrite the text columns from each non-null `update` struct, including its null fields."""
    text_struct = F.coalesce("update", F.struct(*DATASET_TEXT_COLUMNS))
    return datasets.withColumns(
        {name: text_struct[name] for name in DATASET_TEXT_COLUMNS}
    ).drop("update")


def reload_and_rekey_datasets(
    catalog: Catalog, sheets: DataFrame, load_date: date = LOAD_DATE
) -> DataFrame:
    """Reload `dataset` and remap each analysis's `dataset_fk` to the new id in a single commit.

    Returns each analysis's old and new foreign key with a `status`. Analyses left without a
    dataset are also appended to `stranded_analysis` with their previous accession.
    """
    analyses = catalog.read("canned_analysis")
    reloaded = assign_dataset_ids(sheets, load_date)
    id_mapping = with_dataset_keys(catalog.read("dataset"), reloaded).select(
        "id",
        "dataset_accession",
        F.col("dataset_fk").alias("new_dataset_fk"),
        F.when(F.col("dataset_fk").isNull(), "lost")
        .otherwise("rekeyed")
        .alias("status"),
    )
    remapped = materialize(
        join_foreign_key(
            analyses,
            "dataset_fk",
            materialize_and_measure(id_mapping).join_side,
            *id_mapping.columns[1:],
        )
        .withColumnRenamed("dataset_fk", "old_dataset_fk")
        .fillna({"status": "orphan"})
    )
    rekeyed = remapped.withColumnRenamed("new_dataset_fk", "dataset_fk").select(
        *analyses.columns
    )
    unmatched = remapped.where(F.col("status") != "rekeyed").select(
        "id", "old_dataset_fk", "dataset_accession", "status"
    )
    catalog.create("stranded_analysis", unmatched.schema)
    writes = [
        partial(catalog.reloading, "dataset", reloaded),
        partial(catalog.reloading, "canned_analysis", rekeyed),
        partial(catalog.appending, "stranded_analysis", unmatched),
    ]
    catalog.commit(*run_concurrently(catalog.spark, writes))
    return remapped.select("id", "old_dataset_fk", "new_dataset_fk", "status")
