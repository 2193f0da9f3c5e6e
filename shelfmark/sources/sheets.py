"""Sheets: a common representation of TSV files and workbooks whose headers may vary by file.

A sheets DataFrame has the columns `path`, `header`, `row_no`, `cells` and `error`. Each file has
one header row with `row_no` 0, so that files without data can still be reported, followed by data
rows numbered from 1. `cells` aligns with `header` by position; `error` holds any read failure.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfmark.functions.casts import CASTS, is_lossless_cast, parse_as
from shelfmark.operators.validation import collect_at_most

# Sort key that orders data rows across all files.
FILE_ORDER = ("path", "row_no")

# Column names are collected to the driver, so by default a load raises above this limit.
MAX_COLUMNS = 2_000


def is_data_row() -> Column:
    """Check whether the row is a data row rather than a file's header row."""
    return F.col("row_no") > 0


def get_cell(name: str) -> Column:
    """Return the cell value for the given header, or null if the file or row lacks it."""
    return F.get("cells", (F.array_position("header", name) - 1).cast("int"))


def cast_cells(schema: StructType) -> list[Column]:
    """Return one typed column per schema field, matched by header. Invalid values become null."""
    return [
        parse_as(get_cell(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def get_typed_rows(sheets_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the data rows with `path`, `row_no` and the schema's columns."""
    return sheets_df.where(is_data_row()).select(*FILE_ORDER, *cast_cells(schema))


def missing_headers(required: Sequence[str]) -> Column:
    """Return the required columns missing from the file's header, in the order given."""
    return F.array_except(F.lit(list(required)), "header")


def has_headers(required: Sequence[str]) -> Column:
    """Check whether the file's header contains all required columns."""
    return F.size(missing_headers(required)) == 0


def null_headers() -> Column:
    """Return the headers of the columns that are null in this row."""
    return F.filter("header", lambda _, index: F.get("cells", index).isNull())


def is_complete_row() -> Column:
    """Check whether the row is a data row with a value in every column of its file."""
    return is_data_row() & (F.size(null_headers()) == 0)


def find_invalid_files(sheets_df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return `path` and `problem` for each file that is unreadable or lacks a required column."""
    problem = F.concat(F.lit("unreadable: "), "error")
    if required:
        missing_names = F.array_join(missing_headers(required), ", ")
        header_error = F.when(
            ~has_headers(required), F.concat(F.lit("missing columns: "), missing_names)
        )
        problem = F.coalesce(problem, header_error)
    return (
        sheets_df.where(~is_data_row())
        .select("path", problem.alias("problem"))
        .dropna()
    )


def with_unique_headers(sheets_df: DataFrame) -> DataFrame:
    """Rename blank and duplicate headers using their position, e.g. `column #3` and `day #4`."""

    def make_unique(name: Column, index: Column) -> Column:
        is_first = (name != "") & (F.array_position("header", name) == index + 1)
        prefix = F.when(name != "", name).otherwise("column")
        return F.when(is_first, name).otherwise(F.concat_ws(" #", prefix, index + 1))

    return sheets_df.withColumn("header", F.transform("header", make_unique))


def column_names(headers: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """Normalize headers to unique lowercase identifiers that do not collide with `taken`."""
    names = list(taken)
    for header in headers:
        name = re.sub(r"\W+", "_", header.lower()).strip("_") or "column"
        while name in names:
            name += "_"
        names.append(name)
    return names[len(taken) :]


def infer_schema(sheets_df: DataFrame, max_columns: int = MAX_COLUMNS) -> StructType:
    """Infer one schema across all files, using the narrowest lossless type per named column."""
    return infer_schemas(sheets_df.withColumn("layout", F.lit("")), 1.0, max_columns)[
        ""
    ]


def infer_schemas(
    sheets_df: DataFrame, min_match_ratio: float, max_columns: int
) -> dict[str, StructType]:
    """Infer a schema for each `layout`.

    Each column gets the narrowest type that fits at least `min_match_ratio` of its non-null cells.
    """
    cells_df = sheets_df.withColumn(
        "cells", F.when(is_data_row(), F.col("cells")).otherwise(F.array())
    )
    exploded_cells = F.posexplode(F.arrays_zip("header", "cells")).alias(
        "place", "pair"
    )
    value = F.col("pair.cells")
    type_checks = [
        F.count_if(is_lossless_cast(value, dtype)) >= min_match_ratio * F.count(value)
        for dtype in CASTS
    ]
    column_stats_df = (
        cells_df.select("layout", exploded_cells)
        .where(F.col("pair.header") != "")
        .groupBy("layout", F.col("pair.header").alias("name"))
        .agg(
            F.min("place").alias("place"),
            F.when(
                F.count(value) > 0, F.array_position(F.array(*type_checks), True)
            ).alias("cast"),
        )
    )
    dtypes = [StringType(), *CASTS]
    schemas = defaultdict(StructType)
    column_stats = collect_at_most(column_stats_df, max_columns, "different columns")
    for column in sorted(column_stats, key=lambda column: (column.place, column.name)):
        schemas[column.layout].add(column.name, dtypes[column.cast or 0])
    return schemas
