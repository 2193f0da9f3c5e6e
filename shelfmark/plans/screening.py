"""Validate submitted rows and files before they are ingested into the catalog."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once
from shelfmark.functions.paths import file_stem
from shelfmark.functions.strict_json import is_object
from shelfmark.operators.joins import anti_join
from shelfmark.operators.validation import raise_if_any, require_columns
from shelfmark.plans.natural_keys import with_tool_keys
from shelfmark.runtime import (
    materialize,
    materialize_and_measure_subset,
    repartition_small_input,
)
from shelfmark.schemas import ANALYSIS_COLUMNS, schema_of, text_columns
from shelfmark.sources.sheets import (
    is_data_row,
    missing_headers,
    null_headers,
    cast_cells,
)

SUBMISSION_COLUMNS = ("source_file", "row_id", *ANALYSIS_COLUMNS)


class ScreeningResult(NamedTuple):
    """The accepted rows with their `tool_fk`, their accessions, and the rejected files."""

    accepted: DataFrame
    accessions: DataFrame
    rejected_files: DataFrame


def screen_submissions(submissions: DataFrame, tools: DataFrame) -> ScreeningResult:
    """Drop incomplete rows, then reject files with an unknown tool or invalid metadata.

    Each file is accepted or rejected as a whole, so that it can be corrected and resubmitted.
    Tools are never created. Raises if a required submission column is missing.
    """

    def prepare_rows(df: DataFrame) -> DataFrame:
        return with_tool_keys(df.dropna().select(*SUBMISSION_COLUMNS), tools).drop(
            "tool_name"
        )

    require_columns(submissions, SUBMISSION_COLUMNS)
    is_unknown_tool = F.col("tool_fk").isNull()
    is_invalid = is_unknown_tool | ~F.col("readable")
    file_accessions, invalid = materialize_and_measure_subset(
        prepare_rows(repartition_small_input(submissions))
        .withColumn("readable", evaluate_once(is_object("metadata")))
        .groupBy("source_file", "dataset_accession")
        .agg(
            F.bool_or(is_unknown_tool).alias("unknown_tool"),
            F.min(F.when(is_invalid, F.col("row_id"))).alias("first_row_id"),
            F.count_if(is_invalid).alias("bad_rows"),
        ),
        F.col("bad_rows") > 0,
    )
    rejected_files = invalid.rows.groupBy("source_file").agg(
        F.when(F.bool_or("unknown_tool"), "unknown_tool")
        .otherwise("bad_metadata")
        .alias("reason"),
        F.min("first_row_id").alias("first_row_id"),
        F.sum("bad_rows").alias("bad_rows"),
    )
    accepted, accepted_accessions = (
        anti_join(df, invalid.join_side, "source_file")
        for df in (prepare_rows(submissions), file_accessions)
    )
    return ScreeningResult(
        accepted, accepted_accessions.select("dataset_accession"), rejected_files
    )


def check_tools(
    submissions: DataFrame, tools: DataFrame, raise_on_unknown: bool = False
) -> DataFrame:
    """Report, per file, whether every tool named in its complete rows exists in the catalog."""
    tool_counts = (
        submissions.dropna()
        .groupBy("source_file", F.lower("tool_name").alias("tool_name"))
        .agg(F.count("*").alias("rows"), F.min("row_id").alias("first_row_id"))
    )
    resolved = with_tool_keys(tool_counts, tools)
    is_unknown = F.col("tool_fk").isNull()
    if raise_on_unknown:
        resolved = materialize(resolved)
        raise_if_any(
            resolved.where(is_unknown), "tool_name", "Tools not in the catalog"
        )
    sorted_unknown_tools = F.sort_array(
        F.collect_list(F.when(is_unknown, F.struct("first_row_id", "tool_name")))
    )
    return resolved.groupBy("source_file").agg(
        F.sum("rows").alias("analyses"),
        F.count("*").alias("tools"),
        F.count_if(is_unknown).alias("unknown_tools"),
        F.array_join(sorted_unknown_tools["tool_name"], ", ").alias("unknown_names"),
        (F.count_if(is_unknown) == 0).alias("passed"),
    )


def extract_analysis_rows(sheets: DataFrame) -> DataFrame:
    """Return unvalidated analysis rows with their source location and optional `remark`."""
    data_columns = cast_cells(schema_of(**text_columns(*ANALYSIS_COLUMNS, "remark")))
    stem = file_stem("path").alias("file_stem")
    return sheets.where(is_data_row()).select("path", "row_no", stem, *data_columns)


def sheets_to_submissions(sheets: DataFrame) -> DataFrame:
    """Convert analysis file rows to the submission schema; `row_id` is numbered per file."""
    column_mapping = {"path": "source_file", "row_no": "row_id"}
    return (
        extract_analysis_rows(sheets)
        .withColumnsRenamed(column_mapping)
        .select(*SUBMISSION_COLUMNS)
    )


def validate_files(sheets: DataFrame, raise_on_invalid: bool = False) -> DataFrame:
    """Report each analysis file's missing columns and how many rows ingestion would drop."""
    null_columns = F.col("nulls")
    is_incomplete = is_data_row() & (F.size(null_columns) > 0)
    has_null_required_column = F.arrays_overlap(
        null_columns, F.lit(list(ANALYSIS_COLUMNS))
    )
    missing_columns = missing_headers(ANALYSIS_COLUMNS)
    count_exprs = {
        "data_rows": F.count_if(is_data_row()),
        "incomplete_rows": F.count_if(is_incomplete),
        "extra_only_rows": F.count_if(is_incomplete & ~has_null_required_column),
    }
    report = (
        sheets.withColumn("nulls", null_headers())
        .groupBy("path", "header")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .select(
            "path",
            (F.size(missing_columns) == 0).alias("valid"),
            F.array_join(missing_columns, ", ").alias("missing_columns"),
            F.array_join("header", ", ").alias("actual_columns"),
            *count_exprs,
        )
    )
    if raise_on_invalid:
        report = materialize(report)
        raise_if_any(
            report.where(~F.col("valid")),
            F.format_string("%s has [%s]", "path", "actual_columns"),
            f"Analysis files need the columns [{', '.join(ANALYSIS_COLUMNS)}]",
        )
    return report
