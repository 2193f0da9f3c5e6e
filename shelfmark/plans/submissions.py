"""Data quality reports on submitted analyses, used to find issues before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once
from shelfmark.functions.strict_json import (
    is_object,
    object_entries,
    object_keys,
    value_text,
    value_type,
)
from shelfmark.functions.text import NON_ASCII, strip_non_ascii
from shelfmark.operators.joins import join_foreign_key, lookup
from shelfmark.operators.numbering import assign_sequential_ids
from shelfmark.operators.selection import (
    filter_not_null,
    union_by_name,
    top_n_per_group,
)
from shelfmark.operators.validation import MAX_NAMES_IN_ERROR
from shelfmark.plans.natural_keys import (
    build_dataset_lookup,
    build_term_lookup,
    term_name,
    build_tool_lookup,
)
from shelfmark.runtime import materialize, materialize_and_measure


def explode_metadata_entries(submissions: DataFrame) -> DataFrame:
    """Return one row per top-level metadata entry, as submitted, with its JSON type."""
    entries = submissions.select("row_id", F.inline(object_entries("metadata")))
    return entries.select(
        "row_id",
        F.col("key").alias("metadata_key"),
        value_type(F.col("tagged")).alias("value_type"),
        value_text(F.col("tagged")).alias("value"),
    )


def find_invalid_metadata(submissions: DataFrame) -> DataFrame:
    """Return the rows whose metadata is missing or is not a JSON object."""
    flagged = submissions.withColumn("readable", evaluate_once(is_object("metadata")))
    return flagged.where(~F.col("readable")).select("row_id", "source_file", "metadata")


def find_lossy_ascii_conversions(submissions: DataFrame) -> DataFrame:
    """Find metadata strings that would lose non-ASCII characters, with the values to be stored."""
    candidates = submissions.where(F.col("metadata").rlike(rf"{NON_ASCII}|\\u"))
    tagged_value = F.col("tagged")
    submitted_value = F.col("submitted_value")
    stored_value = strip_non_ascii(submitted_value)
    return (
        candidates.select(F.inline(object_entries("metadata", term_name)))
        .where((value_type(tagged_value) == "string") & tagged_value.rlike(NON_ASCII))
        .groupBy(
            F.col("key").alias("term_name"),
            value_text(tagged_value).alias("submitted_value"),
        )
        .agg(F.count("*").alias("row_count"))
        .select(
            "term_name",
            submitted_value,
            stored_value.alias("stored_value"),
            (F.length(submitted_value) - F.length(stored_value)).alias(
                "lost_characters"
            ),
            "row_count",
        )
    )


def find_all_matches(
    submissions: DataFrame, tools: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Return all tool and dataset matches for each row, flagged `ambiguous` if not unique."""
    tool_name = F.lower("tool_name").alias("tool_name")

    def build_candidates(df: DataFrame, key: str, foreign_key: str) -> DataFrame:
        duplicate_flags = df.groupBy(key).agg(
            (F.count("*") > 1).alias(f"{key}_repeats")
        )
        return materialize_and_measure(
            lookup(df.withColumnRenamed("id", foreign_key), duplicate_flags, key)
        ).join_side

    tool_candidates = build_candidates(
        tools.select("id", tool_name), "tool_name", "tool_fk"
    )
    accessions = datasets.select("id", "dataset_accession")
    dataset_candidates = build_candidates(accessions, "dataset_accession", "dataset_fk")
    submitted_keys = submissions.select("row_id", tool_name, "dataset_accession")
    is_ambiguous = F.col("tool_name_repeats") | F.col("dataset_accession_repeats")
    return lookup(
        lookup(submitted_keys, dataset_candidates, "dataset_accession"),
        tool_candidates,
        "tool_name",
    ).select(
        "row_id",
        "tool_fk",
        "dataset_fk",
        F.coalesce(is_ambiguous, F.lit(False)).alias("ambiguous"),
    )


def get_first_seen_accessions(submissions: DataFrame) -> DataFrame:
    """Return the distinct accessions, with a `position` assigned in order of first appearance."""
    first_occurrences = (
        filter_not_null(submissions, "dataset_accession")
        .groupBy("dataset_accession")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min_by("source_file", "row_id").alias("first_file"),
            F.count("*").alias("uses"),
        )
    )
    numbered = assign_sequential_ids(first_occurrences, ["first_row_id"], "position")
    return numbered.select(
        "dataset_accession", "position", "first_row_id", "first_file", "uses"
    )


def compute_coverage_counts(
    submissions: DataFrame, tools: DataFrame, datasets: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count the tools, datasets and terms in complete rows, and how many the catalog is missing."""
    lookups = {
        "tool": build_tool_lookup(tools),
        "dataset": build_dataset_lookup(datasets),
        "term": build_term_lookup(terms),
    }
    is_missing = F.col("missing")
    counts = (
        _count_key_uses(submissions, lookups)
        .groupBy("kind")
        .agg(
            F.sum("uses").alias("uses"),
            F.count("*").alias("distinct_keys"),
            F.sum(F.when(is_missing, F.col("uses"))).alias("unresolved_uses"),
            F.count_if(is_missing).alias("unresolved_keys"),
        )
    )
    kinds = submissions.sparkSession.tvf.explode(F.lit(list(lookups))).toDF("kind")
    return kinds.join(counts, "kind", "left").fillna(0)


def build_missing_key_report(
    submissions: DataFrame,
    datasets: DataFrame,
    terms: DataFrame,
    max_names: int = MAX_NAMES_IN_ERROR,
) -> DataFrame:
    """Count each file's datasets and terms missing from the catalog, listing up to `max_names`."""
    group_cols = ["source_file", "kind"]
    lookups = {
        "dataset": build_dataset_lookup(datasets),
        "term": build_term_lookup(terms),
    }
    key_usage = materialize(_count_key_uses(submissions, lookups, "source_file"))
    counts = key_usage.groupBy(*group_cols).agg(
        F.count("*").alias("distinct_keys"), F.count_if("missing").alias("missing_keys")
    )
    missing_names = (
        top_n_per_group(key_usage.where("missing"), group_cols, ["key"], max_names)
        .groupBy(*group_cols)
        .agg(F.array_join(F.sort_array(F.collect_list("key")), ", ").alias("names"))
    )
    return counts.join(missing_names, group_cols)


def _count_key_uses(
    submissions: DataFrame, lookups: dict[str, DataFrame], *group_cols: str
) -> DataFrame:
    """Count `uses` per `kind` and `key` in complete rows, flagging unmatched keys as `missing`."""
    key_exprs = {
        "tool": F.array(F.lower("tool_name")),
        "dataset": F.array("dataset_accession"),
        "term": object_keys("metadata", term_name),
    }
    keys_by_kind = F.map_from_arrays(
        F.lit(list(lookups)), F.array(*[key_exprs[kind] for kind in lookups])
    )
    usage_counts = (
        submissions.dropna()
        .select(*group_cols, F.explode(keys_by_kind).alias("kind", "keys"))
        .select(*group_cols, "kind", F.explode("keys").alias("key"))
        .groupBy(*group_cols, "kind", "key")
        .agg(F.count("*").alias("uses"))
    )
    catalog_keys = union_by_name(
        df.toDF("key", "id").withColumn("kind", F.lit(kind))
        for kind, df in lookups.items()
    )
    return (
        lookup(usage_counts, catalog_keys, ["kind", "key"])
        .withColumn("missing", F.col("id").isNull())
        .drop("id")
    )


def classify_resubmissions(
    submissions: DataFrame, analyses: DataFrame, tools: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Classify each complete row as new, a duplicate of an earlier row, or already cataloged."""
    natural_key = ["dataset_accession", "tool_name", "canned_analysis_url"]
    with_tool = join_foreign_key(analyses, "tool_fk", tools, "tool_name")
    existing = join_foreign_key(with_tool, "dataset_fk", datasets, "dataset_accession")
    normalized_columns = {"tool_name": F.lower("tool_name")}
    submitted = (
        submissions.dropna()
        .select("row_id", *natural_key)
        .withColumns(normalized_columns)
    )
    first_occurrences = (
        union_by_name(
            [
                submitted,
                existing.select("id", *natural_key).withColumns(normalized_columns),
            ]
        )
        .groupBy(*natural_key)
        .agg(F.min("id").alias("existing_id"), F.min("row_id").alias("first_row_id"))
        .dropna(subset="first_row_id")
    )
    status = (
        F.when(F.col("existing_id").isNotNull(), "in_catalog")
        .when(F.col("row_id") == F.col("first_row_id"), "new")
        .otherwise("repeat")
    )
    return lookup(submitted, first_occurrences, natural_key).select(
        "row_id", status.alias("status"), "existing_id", "first_row_id"
    )
