"""Search queries and denormalized views for browsing the catalog."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import RejectedInput
from shelfmark.functions.text import any_of, has_word, normalize_value
from shelfmark.operators.joins import join_foreign_key, semi_join
from shelfmark.operators.selection import top_n_per_group
from shelfmark.plans.natural_keys import with_term_names
from shelfmark.runtime import materialize, materialize_and_measure
from shelfmark.storage.catalog import Catalog

TermValuePair = tuple[str, str]


def build_analysis_documents(catalog: Catalog) -> DataFrame:
    """Return one record per analysis with its tool, dataset, repository and `name=value` metadata."""
    entry = F.concat("term_name", F.lit("="), "value")
    entries = (
        _get_named_metadata(catalog)
        .groupBy("id")
        .agg(F.collect_set(entry).alias("entries"))
    )
    with_repository = join_foreign_key(
        catalog.read("dataset"),
        "repository_fk",
        catalog.read("repository"),
        "repository_name",
    )
    dataset_columns = ["dataset_accession", "dataset_title", "repository_name"]
    datasets = materialize_and_measure(
        with_repository.select("id", *dataset_columns)
    ).join_side
    analyses = join_foreign_key(
        catalog.read("canned_analysis"), "tool_fk", catalog.read("tool"), "tool_name"
    )
    return (
        join_foreign_key(analyses, "dataset_fk", datasets, *dataset_columns)
        .join(entries, "id", "left")
        .select(
            "id",
            "canned_analysis_url",
            "canned_analysis_title",
            "tool_name",
            *dataset_columns,
            F.sort_array(F.coalesce("entries", F.array())).alias("metadata"),
        )
    )


def pivot_metadata(catalog: Catalog, term_names: Sequence[str]) -> DataFrame:
    """Pivot to one row per analysis and one column per term, taking the max of multiple values."""
    term = F.col("term_name")
    pivot_columns = [
        F.max(F.when(term == name.lower(), F.col("value"))).alias(name)
        for name in term_names
    ]
    metadata = _get_named_metadata(catalog).where(
        term.isin([name.lower() for name in term_names])
    )
    ids = catalog.read("canned_analysis").select("id")
    return ids.join(metadata.groupBy("id").agg(*pivot_columns), "id", "left")


def search_by_metadata(
    catalog: Catalog,
    required: Sequence[TermValuePair],
    excluded: Sequence[TermValuePair] = (),
) -> DataFrame:
    """Return analyses that have all required (term, value) pairs and none of the excluded ones.

    Matching ignores case and leading or trailing spaces in values. All conditions are evaluated
    in a single scan of the metadata.
    """

    def matches_pair(pair: TermValuePair) -> Column:
        name = pair[0].lower()
        value = pair[1].strip(" ").lower()
        return (F.col("term_name") == name) & (normalize_value("value") == value)

    match_flags = (
        _get_named_metadata(catalog)
        .where(any_of(map(matches_pair, [*required, *excluded])))
        .groupBy("id")
        .agg(
            any_of(F.count_if(matches_pair(pair)) == 0 for pair in required).alias(
                "lacks_required"
            ),
            F.bool_or(any_of(map(matches_pair, excluded))).alias("has_excluded"),
        )
    )
    analyses = catalog.read("canned_analysis")
    if required:
        matching_ids = match_flags.where(
            ~F.col("lacks_required") & ~F.col("has_excluded")
        )
        matches = analyses.join(matching_ids, "id", "left_semi")
    else:
        matches = analyses.join(match_flags, "id", "left_anti")
    with_dataset = join_foreign_key(
        matches, "dataset_fk", catalog.read("dataset"), "dataset_accession"
    )
    return join_foreign_key(
        with_dataset, "tool_fk", catalog.read("tool"), "tool_name"
    ).select("id", "canned_analysis_url", "dataset_accession", "tool_name")


def search_by_keywords(catalog: Catalog, keywords: Sequence[str]) -> DataFrame:
    """Return analyses that match every keyword across their own text, dataset text and metadata.

    Matching is case-insensitive and on whole words. Text is searched before the joins, so only
    the matches are shuffled. The result counts the keywords matched in each of the three sources.
    """
    words = sorted({keyword.lower() for keyword in keywords})
    if not words or not all(re.fullmatch("[a-z0-9]+", word) for word in words):
        raise RejectedInput("Give one or more keywords of ASCII letters and digits.")

    def match_keywords(*columns: str) -> Column:
        text = F.concat_ws(" ", *columns)
        matches = [F.when(has_word(text, word), word).otherwise("") for word in words]
        return F.array_remove(F.array(matches), "")

    analyses = catalog.read("canned_analysis").withColumn(
        "in_analysis",
        match_keywords("canned_analysis_title", "canned_analysis_description"),
    )
    datasets = catalog.read("dataset").withColumn(
        "in_dataset", match_keywords("dataset_title", "dataset_description")
    )
    metadata = (
        catalog.read("canned_analysis_metadata")
        .withColumn("word", F.explode(match_keywords("value")))
        .groupBy(F.col("canned_analysis_fk").alias("id"))
        .agg(F.collect_set("word").alias("in_metadata"))
    )
    match_columns = {
        name: F.coalesce(name, F.array())
        for name in ("in_analysis", "in_dataset", "in_metadata")
    }
    return (
        join_foreign_key(analyses, "dataset_fk", datasets, "in_dataset")
        .join(metadata, "id", "left")
        .withColumns(match_columns)
        .where(F.size(F.array_distinct(F.concat(*match_columns))) == len(words))
        .select(
            "id",
            "canned_analysis_title",
            *[F.size(name).alias(name) for name in match_columns],
        )
    )


def compute_metadata_facets(catalog: Catalog, values_per_term: int = 10) -> DataFrame:
    """Return the top values for each term, ranked by distinct analysis count."""
    metadata = semi_join(
        _get_named_metadata(catalog), catalog.read("canned_analysis"), "id"
    )
    non_blank = metadata.where(F.trim("value") != "").withColumn(
        "value", normalize_value("value")
    )
    # Null values were filtered out above, so a null `value` identifies a term's subtotal row.
    counts = materialize(
        non_blank.groupingSets(
            [["term_name", "value"], ["term_name"]], "term_name", "value"
        ).agg(F.count_distinct("id").alias("analyses"))
    )
    totals = counts.where(F.col("value").isNull()).select(
        "term_name", F.col("analyses").alias("term_analyses")
    )
    order_by = [F.desc("analyses"), "value"]
    top_values = top_n_per_group(
        counts.dropna(), ["term_name"], order_by, values_per_term
    )
    return top_values.join(totals, "term_name").select(
        "term_name", "rank", "value", "analyses", "term_analyses"
    )


def _get_named_metadata(catalog: Catalog) -> DataFrame:
    """Return the metadata with `term_name` added and `canned_analysis_fk` renamed to `id`."""
    metadata = with_term_names(
        catalog.read("canned_analysis_metadata"), catalog.read("term")
    )
    return metadata.withColumnRenamed("canned_analysis_fk", "id")
