"""Reload the tool table from workbooks and suggest matches for unknown tool names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.fuzzy import edit_distance_join
from shelfmark.operators.selection import keep_first, keep_last, filter_not_null
from shelfmark.plans.loading import LOAD_DATE, reload_from_sheets
from shelfmark.plans.natural_keys import with_tool_keys
from shelfmark.runtime import materialize
from shelfmark.schemas import TOOL, TOOL_TEXT_COLUMNS, schema_of
from shelfmark.sources.sheets import (
    FILE_ORDER,
    has_headers,
    get_typed_rows,
    find_invalid_files,
)
from shelfmark.storage.catalog import Catalog

# Maps tool workbook headers, spelled exactly as in the source files, to table columns.
TOOL_HEADERS = {
    "id": "id",
    "name < 20 characters including spaces": "tool_name",
    "icon_url": "tool_icon_url",
    "url": "tool_homepage_url",
    "description < 80 charcaters including spaces": "tool_description",
    "tool_screenshot_url": "tool_screenshot_url",
}


def extract_tool_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows of workbooks that have all tool headers, using the table's column names."""
    schema = schema_of(
        **{header: TOOL[name].dataType for header, name in TOOL_HEADERS.items()}
    )
    rows = get_typed_rows(sheets.where(has_headers(schema.names)), schema)
    return rows.withColumnsRenamed(TOOL_HEADERS)


def load_tools(
    catalog: Catalog, sheets: DataFrame, load_date: date = LOAD_DATE
) -> None:
    """Reload `tool` from workbooks and record invalid files in `skipped_tool_file`."""
    parsed_sheets = materialize(sheets)
    skipped_files = find_invalid_files(parsed_sheets, list(TOOL_HEADERS))
    reload_from_sheets(
        catalog, "tool", extract_tool_rows(parsed_sheets), skipped_files, load_date
    )


def preview_reload_changes(
    sheets: DataFrame, tools: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Return the tools that a reload would add, remove or change, with their analysis counts."""
    incoming = keep_last(
        extract_tool_rows(sheets).dropna(subset="id"), ["id"], FILE_ORDER
    )
    joined = incoming.select("id", F.struct(*TOOL_TEXT_COLUMNS).alias("new")).join(
        tools.select("id", F.struct(*TOOL_TEXT_COLUMNS).alias("old")), "id", "full"
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in TOOL_TEXT_COLUMNS
    ]
    analysis_counts = analyses.groupBy(F.col("tool_fk").alias("id")).agg(
        F.count("*").alias("analyses")
    )
    return (
        joined.where(~old.eqNullSafe(new))
        .join(analysis_counts, "id", "left")
        .select(
            "id",
            change_type.alias("change"),
            F.when(change_type == "changed", F.concat_ws(", ", *changed_columns)).alias(
                "changed_columns"
            ),
            old["tool_name"].alias("old_name"),
            new["tool_name"].alias("new_name"),
            F.coalesce("analyses", F.lit(0)).alias("analyses"),
        )
    )


def suggest_names(
    submissions: DataFrame, tools: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unknown submitted tool name with its closest match within `max_edits`, if any."""
    unknown_tools = materialize(
        with_tool_keys(filter_not_null(submissions, "tool_name"), tools)
        .where(F.col("tool_fk").isNull())
        .groupBy(F.col("tool_name").alias("unknown_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("files"),
        )
    )
    normalized_tools = filter_not_null(tools, "tool_name").select(
        F.lower("tool_name").alias("known_name"),
        F.col("id").alias("tool_fk"),
        F.col("tool_name").alias("suggested_name"),
    )
    known_tools = keep_first(normalized_tools, ["known_name"], ["tool_fk"])
    unknown_names = unknown_tools.select("unknown_name")
    fuzzy_matches = edit_distance_join(
        unknown_names, "unknown_name", known_tools, "known_name", max_edits
    )
    best_matches = keep_first(
        fuzzy_matches.drop("known_name"), ["unknown_name"], ["distance", "tool_fk"]
    )
    return unknown_tools.join(best_matches, "unknown_name", "left")
