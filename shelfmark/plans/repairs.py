"""Detect and repair the orphaned and duplicate rows left by reloads and repeated ingests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.digests import row_digest, set_digest
from shelfmark.functions.text import null_if_in
from shelfmark.operators.graphs import connected_components
from shelfmark.operators.joins import (
    distinct_keys,
    join_foreign_key,
    lookup,
    min_id_per_key,
    semi_join,
    anti_join,
)
from shelfmark.operators.selection import union_by_name
from shelfmark.plans.natural_keys import build_term_lookup
from shelfmark.runtime import run_concurrently, materialize, materialize_and_measure
from shelfmark.schemas import DATASET_TEXT_COLUMNS, FOREIGN_KEYS, PLACEHOLDERS
from shelfmark.storage.catalog import Catalog


def find_orphan_keys(catalog: Catalog) -> DataFrame:
    """Return each foreign key value that has no parent row, with its row count."""

    def find_orphans(table: str, foreign_key: str, parent_table: str) -> DataFrame:
        keys_df = (
            catalog.read(table).select(F.col(foreign_key).alias("missing_id")).dropna()
        )
        key_counts_df = keys_df.groupBy("missing_id").agg(
            F.count("*").alias("row_count")
        )
        parent_ids_df = catalog.read(parent_table).select(
            F.col("id").alias("missing_id")
        )
        reference = F.lit(f"{table}.{foreign_key}").alias("reference")
        return key_counts_df.join(parent_ids_df, "missing_id", "left_anti").select(
            reference, "*"
        )

    return union_by_name(find_orphans(*constraint) for constraint in FOREIGN_KEYS)


def quarantine_orphans(catalog: Catalog) -> DataFrame:
    """Restore referential integrity without losing any orphaned rows.

    Datasets with a missing repository have `repository_fk` set to null. Analyses with a missing
    dataset or tool, and metadata with a missing analysis or term, move to `quarantined_<table>`
    with a `reason`. Metadata of a quarantined analysis moves too, with reason `cascade`. All tables
    change in one commit.
    Returns the `table_name`, `id`, `reason` and `broken_key` of each updated or quarantined row.
    """

    def check_foreign_keys(table: str, **parents: DataFrame) -> DataFrame:
        """Add each row's first foreign key violation as `fault`, cascading parent violations."""
        df, violations = catalog.read(table), []
        for key, parent_df in parents.items():
            is_parent_valid = F.every(F.col("fault").isNull()).alias(f"{key}_sound")
            df = join_foreign_key(
                df, key, parent_df.groupBy("id").agg(is_parent_valid), f"{key}_sound"
            )
            parent_name = key.removesuffix("_fk").removeprefix("canned_")
            reason = F.when(F.col(f"{key}_sound").isNull(), parent_name).otherwise(
                "cascade"
            )
            is_orphan = F.col(key).isNotNull() & ~F.col(f"{key}_sound").eqNullSafe(True)
            violation = F.struct(reason.alias("reason"), F.col(key).alias("broken_key"))
            violations.append(F.when(is_orphan, violation))
        column_names = catalog.schema(table).names
        return materialize(
            df.select(*column_names, F.coalesce(*violations).alias("fault"))
        )

    def read_ids_as_valid(table: str) -> DataFrame:
        return catalog.read(table).select("id", F.lit(None).alias("fault"))

    datasets_df = check_foreign_keys(
        "dataset", repository_fk=read_ids_as_valid("repository")
    )
    analyses_df = check_foreign_keys(
        "canned_analysis",
        dataset_fk=read_ids_as_valid("dataset"),
        tool_fk=read_ids_as_valid("tool"),
    )
    metadata_df = check_foreign_keys(
        "canned_analysis_metadata",
        canned_analysis_fk=analyses_df,
        term_fk=read_ids_as_valid("term"),
    )
    is_valid = F.col("fault").isNull()
    repaired_datasets_df = datasets_df.withColumn(
        "repository_fk", F.when(is_valid, F.col("repository_fk"))
    )
    writes = [partial(catalog.reloading, "dataset", repaired_datasets_df.drop("fault"))]
    for table, df in [
        ("canned_analysis", analyses_df),
        ("canned_analysis_metadata", metadata_df),
    ]:
        quarantined_df = (
            df.where(~is_valid)
            .withColumn("reason", F.col("fault.reason"))
            .drop("fault")
        )
        catalog.create(f"quarantined_{table}", quarantined_df.schema)
        writes.append(
            partial(catalog.appending, f"quarantined_{table}", quarantined_df)
        )
        writes.append(
            partial(catalog.reloading, table, df.where(is_valid).drop("fault"))
        )

    checked_tables = {
        "dataset": datasets_df,
        "canned_analysis": analyses_df,
        "canned_analysis_metadata": metadata_df.withColumnRenamed(
            "canned_analysis_fk", "id"
        ),
    }
    combined_df = union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in checked_tables.items()
    )
    report_df = combined_df.where(~is_valid).select(
        "table_name", "id", "fault.*", "term_fk", "value"
    )
    if not report_df.isEmpty():
        catalog.commit(*run_concurrently(catalog.spark, writes))
    return report_df


def find_unreferenced_rows(catalog: Catalog) -> DataFrame:
    """Return the `id` of each repository, dataset, tool and term that no foreign key references."""

    def find_unreferenced(table: str, foreign_key: str, parent_table: str) -> DataFrame:
        referenced_ids_df = distinct_keys(catalog.read(table), foreign_key).toDF("id")
        unreferenced_df = catalog.read(parent_table).join(
            referenced_ids_df, "id", "left_anti"
        )
        return unreferenced_df.select(F.lit(parent_table).alias("table_name"), "id")

    return union_by_name(
        find_unreferenced(*constraint)
        for constraint in FOREIGN_KEYS
        if constraint[-1] != "canned_analysis"
    )


def merge_duplicate_terms(catalog: Catalog) -> DataFrame:
    """Deduplicate terms case-insensitively, keeping the lowest id and remapping their metadata.

    Both tables change in one commit, so no row ever references a deleted term. Returns the new
    metadata, with the number of source rows for each row in `merged_rows`.
    """
    terms_df = catalog.read("term")
    normalized_df = terms_df.withColumn("term_name", F.lower("term_name"))
    duplicates_df = lookup(
        normalized_df, build_term_lookup(terms_df), "term_name"
    ).where(F.col("id") != F.col("term_fk"))
    canonical_id = F.col("term_fk").alias("survivor")
    merged_df = materialize(
        join_foreign_key(
            catalog.read("canned_analysis_metadata"),
            "term_fk",
            duplicates_df,
            canonical_id,
        )
        .groupBy(
            "canned_analysis_fk",
            F.coalesce("survivor", "term_fk").alias("term_fk"),
            "value",
        )
        .agg(F.count("*").alias("merged_rows"))
    )
    metadata_df = merged_df.drop("merged_rows")
    canonical_terms_df = anti_join(terms_df, duplicates_df, "id")
    catalog.reload_together(
        {"canned_analysis_metadata": metadata_df, "term": canonical_terms_df}
    )
    return merged_df


def find_duplicate_analyses(
    analyses_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Return the analyses whose columns and metadata duplicate one with a lower id (`kept_id`).

    Only hashes are shuffled, and metadata is compared only for analyses whose columns match.
    """
    row_hash = row_digest(*[name for name in analyses_df.columns if name != "id"])
    hashed_df = materialize(analyses_df.select("id", row_hash.alias("columns")))
    duplicate_hashes_df = hashed_df.groupBy("columns").count().where(F.col("count") > 1)
    candidates = materialize_and_measure(
        semi_join(hashed_df, duplicate_hashes_df, "columns")
    )
    metadata_hashes_df = (
        semi_join(
            metadata_df.withColumnRenamed("canned_analysis_fk", "id"),
            candidates.join_side,
            "id",
        )
        .groupBy("id", row_digest("term_fk", "value").alias("pair"))
        .count()
        .groupBy("id")
        .agg(
            set_digest(F.col("pair")).alias("pairs"),
            F.sum("count").alias("metadata_rows"),
        )
    )
    content_hashes_df = materialize(
        candidates.rows.join(metadata_hashes_df, "id", "left").select(
            "id", F.struct("columns", "pairs").alias("content"), "metadata_rows"
        )
    )
    return (
        lookup(
            content_hashes_df,
            min_id_per_key(content_hashes_df, F.col("content"), "kept_id"),
            "content",
        )
        .where(F.col("id") != F.col("kept_id"))
        .select(
            "id",
            "kept_id",
            F.coalesce("metadata_rows", F.lit(0)).alias("metadata_rows"),
        )
    )


def remove_reloaded_analyses(catalog: Catalog) -> DataFrame:
    """Delete and return the results of `find_duplicate_analyses`, deleting their metadata too."""
    analyses_df = catalog.read("canned_analysis")
    metadata_df = catalog.read("canned_analysis_metadata")
    duplicates = materialize_and_measure(
        find_duplicate_analyses(analyses_df, metadata_df)
    )
    if duplicates.row_count:
        duplicate_keys_df = duplicates.join_side.select(
            F.col("id").alias("canned_analysis_fk")
        )
        deduplicated_tables = {
            "canned_analysis": anti_join(analyses_df, duplicates.join_side, "id"),
            "canned_analysis_metadata": anti_join(
                metadata_df, duplicate_keys_df, "canned_analysis_fk"
            ),
        }
        catalog.reload_together(deduplicated_tables)
    return duplicates.rows


def find_duplicate_datasets(
    datasets_df: DataFrame, analyses_df: DataFrame
) -> DataFrame:
    """Assign each dataset to a group transitively linked by shared accessions or landing URLs."""
    analysis_counts_df = analyses_df.groupBy(F.col("dataset_fk").alias("id")).agg(
        F.count("*").alias("analyses")
    )
    members_df = materialize(
        datasets_df.select("id")
        .join(_find_canonical_ids(datasets_df), "id", "left")
        .join(analysis_counts_df, "id", "left")
        .withColumn("canonical_id", F.coalesce("canonical_id", "id"))
        .fillna({"analyses": 0})
    )
    group_stats_df = members_df.groupBy("canonical_id").agg(
        F.count("*").alias("group_size"), F.sum("analyses").alias("group_analyses")
    )
    return lookup(members_df.drop("analyses"), group_stats_df, "canonical_id")


def merge_duplicate_datasets(catalog: Catalog) -> DataFrame:
    """Deduplicate datasets, and remap analyses and calendars to each group's canonical dataset.

    The lowest id is canonical. Its missing accession or text fields are filled with the first
    non-placeholder value in the group. The duplicates' accessions are stored in `dataset_alias` so
    that later ingests do not recreate them. All tables change in one commit.
    Returns each removed `id` with its `canonical_id`.
    """
    datasets_df = catalog.read("dataset")
    text_columns = ["dataset_accession", *DATASET_TEXT_COLUMNS]
    duplicates = materialize_and_measure(_find_canonical_ids(datasets_df))
    first_valid_values = [
        F.min_by(name, F.when(~F.col(name).isin(*PLACEHOLDERS), F.col("id"))).alias(
            name
        )
        for name in text_columns
    ]
    fill_values_df = (
        datasets_df.join(duplicates.join_side, "id")
        .groupBy("canonical_id")
        .agg(F.struct(*first_valid_values))
        .toDF("id", "offered")
    )
    filled_columns = {
        name: F.coalesce(
            null_if_in(F.col(name), PLACEHOLDERS), F.col("offered")[name], name
        )
        for name in text_columns
    }
    canonical_df = anti_join(datasets_df, duplicates.join_side, "id").join(
        fill_values_df, "id", "left"
    )
    merged_df = materialize(canonical_df.withColumns(filled_columns).drop("offered"))
    removed_accessions_df = datasets_df.join(duplicates.join_side, "id").select(
        "dataset_accession", "canonical_id"
    )
    tables = {
        "dataset": merged_df,
        "dataset_alias": _resolve_aliases(catalog, removed_accessions_df, merged_df),
    }
    for table in ("canned_analysis", "featured_dataset"):
        joined_df = join_foreign_key(
            catalog.read(table), "dataset_fk", duplicates.join_side, "canonical_id"
        )
        remapped_df = joined_df.withColumn(
            "dataset_fk", F.coalesce("canonical_id", "dataset_fk")
        )
        tables[table] = remapped_df.drop("canonical_id")
    catalog.reload_together(tables)
    return duplicates.rows


def _resolve_aliases(
    catalog: Catalog, removed_df: DataFrame, canonical_df: DataFrame
) -> DataFrame:
    """Upsert aliases for removed datasets, resolving each directly to its canonical accession."""
    accession = F.col("dataset_accession")
    target = F.col("merged_into")
    mapped_df = join_foreign_key(
        removed_df, "canonical_id", canonical_df, accession.alias("merged_into")
    )
    superseded_df = mapped_df.where(
        ~accession.isin(*PLACEHOLDERS) & (accession != target)
    )
    new_aliases_df = superseded_df.select(accession, target).distinct()
    existing_aliases_df = anti_join(
        catalog.read("dataset_alias"), new_aliases_df, "dataset_accession"
    )
    chained_df = lookup(
        existing_aliases_df,
        new_aliases_df.toDF("merged_into", "further"),
        "merged_into",
    )
    return new_aliases_df.union(
        chained_df.select(accession, F.coalesce("further", target))
    )


def _find_canonical_ids(datasets_df: DataFrame) -> DataFrame:
    """Return the `id` and `canonical_id` of each dataset connected to one with a lower id."""
    memberships_df = (
        datasets_df.withColumn("dataset_accession", F.lower("dataset_accession"))
        .unpivot("id", ["dataset_accession", "dataset_landing_url"], "kind", "key")
        .where(~F.col("key").isin(*PLACEHOLDERS))
        .select(
            F.col("id").alias("node"), F.concat_ws(":", "kind", "key").alias("group")
        )
    )
    return connected_components(memberships_df).toDF("id", "canonical_id")
