"""Queries for the tool and repository dimensions and for files with unknown schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import inference, input_quality, repositories, statistics, tools
from shelfmark.queries.snapshot import Snapshot
from shelfmark.runtime import repartition_small_input
from shelfmark.sources.files import REPOSITORY_WORKBOOKS, TOOL_WORKBOOKS
from shelfmark.sources.tsv import parse_tsv_files
from shelfmark.sources.workbooks import parse_workbooks


def scan_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row of the repository index pages, with a skip reason for invalid rows."""
    snapshot = Snapshot(spark, folder)
    return repositories.split_listing_rows(
        repartition_small_input(snapshot["repository_page"]), snapshot.output("listing")
    )


def build_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape the index pages into a numbered list of repositories and write it to Parquet."""
    snapshot = Snapshot(spark, folder)
    scraped_repositories = repositories.build_repositories(
        repartition_small_input(snapshot["repository_page"])
    )
    scraped_repositories.write.parquet(snapshot.output("repositories"))
    return scraped_repositories


def register_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new repositories from the workbooks, and return every listed name with its id."""
    snapshot = Snapshot(spark, folder)
    return repositories.register_repositories(
        snapshot.catalog(), snapshot.workbooks(REPOSITORY_WORKBOOKS)
    )


def tool_reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the tools that reloading the workbooks would add, remove or change."""
    snapshot = Snapshot(spark, folder)
    sheets = snapshot.workbooks(TOOL_WORKBOOKS)
    return tools.preview_reload_changes(
        sheets, snapshot["tool"], snapshot["canned_analysis"]
    )


def suggest_tool_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest catalog tool for each unknown submitted tool name."""
    snapshot = Snapshot(spark, folder)
    return tools.suggest_names(snapshot["submission"], snapshot["tool"])


def scan_with_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Load all TSV files and workbooks, one table per schema; return column types and counts."""
    snapshot = Snapshot(spark, folder)
    tsv_files = repartition_small_input(snapshot["tsv_file"])
    workbooks = repartition_small_input(snapshot["workbook"])
    catalog = snapshot.catalog()
    sheets = parse_tsv_files(tsv_files).unionByName(parse_workbooks(workbooks))
    tables = inference.load_with_inferred_types(catalog, "input", sheets)
    return statistics.compute_column_counts(catalog, [*tables, "input_misfit"])


def unreadable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keys, counts and dates in all TSV files that a load would silently cast to null."""
    return input_quality.find_unparseable_cells(
        parse_tsv_files(repartition_small_input(Snapshot(spark, folder)["tsv_file"]))
    )
