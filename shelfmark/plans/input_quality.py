"""Pre-load data quality checks for problems that the permissive readers silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.casts import parse_as
from shelfmark.functions.evaluation import evaluate_once
from shelfmark.functions.text import any_of
from shelfmark.operators.selection import union_by_name
from shelfmark.plans.calendar_files import KEY_MARK
from shelfmark.schemas import DATASET_FILE, DATE, LONG, PROCESSED_DATASET, TEXT
from shelfmark.sources import archive, files
from shelfmark.sources.sheets import FILE_ORDER, is_data_row

_DECLARED_SCHEMAS = {
    files.SOURCE_DATASET_FILES: DATASET_FILE,
    files.APPROVED_DATASET_FILES: DATASET_FILE,
    files.PROCESSED_FILES: PROCESSED_DATASET,
}


def find_unparseable_cells(sheets: DataFrame) -> DataFrame:
    """Return the non-null cells that their folder's loader would cast to null."""
    path = F.col("path")
    column_name = F.col("column_name")
    text = F.col("text")
    in_calendar = files.CALENDAR_FILES.contains(path)
    is_key = column_name.contains(KEY_MARK)
    cast_rules = [(in_calendar & is_key, LONG), (in_calendar & ~is_key, DATE)] + [
        (file_set.contains(path) & (column_name == field.name), field.dataType)
        for file_set, schema in _DECLARED_SCHEMAS.items()
        for field in schema
        if field.dataType != TEXT
    ]
    is_unparseable = any_of(
        condition & parse_as(text, data_type).isNull()
        for condition, data_type in cast_rules
    )
    exploded_cells = F.inline(F.arrays_zip("header", "cells")).alias(
        "column_name", "text"
    )
    return (
        sheets.where(is_data_row())
        .select(*FILE_ORDER, exploded_cells)
        .dropna()
        .where(is_unparseable)
    )


def summarize_archive_health(replies: DataFrame) -> DataFrame:
    """Count total responses, missing bodies and unusable bodies per day and endpoint."""
    parsers = {"search": archive.record_id, "summary": archive.named_items}
    validated_df = union_by_name(
        replies.where(F.col("endpoint") == endpoint).withColumn(
            "usable", evaluate_once(parse("body").isNotNull())
        )
        for endpoint, parse in parsers.items()
    )
    is_body_missing = F.col("body").isNull()
    return validated_df.groupBy(F.to_date("fetched_at").alias("day"), "endpoint").agg(
        F.count("*").alias("replies"),
        F.count_if(is_body_missing).alias("without_body"),
        F.count_if(~is_body_missing & ~F.col("usable")).alias("unusable"),
    )
