"""Shared file loading helpers, and pass-through loaders that apply no transformations."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfmark.functions.casts import parse_as
from shelfmark.functions.dates import date_literal
from shelfmark.operators.joins import anti_join
from shelfmark.operators.numbering import assign_sequential_ids
from shelfmark.operators.validation import collect_at_most
from shelfmark.runtime import run_concurrently, materialize
from shelfmark.schemas import SCRIPT, TEXT, drop_fields
from shelfmark.sources.sheets import (
    FILE_ORDER,
    MAX_COLUMNS,
    get_cell,
    infer_schema,
    is_data_row,
    get_typed_rows,
    find_invalid_files,
    with_unique_headers,
)
from shelfmark.storage.catalog import Catalog

# Default value of the `date` column on reloaded rows.
LOAD_DATE = date(2017, 5, 22)


def reload_from_sheets(
    catalog: Catalog,
    table: str,
    df: DataFrame,
    skipped_files_df: DataFrame,
    load_date: date,
) -> None:
    """Reload a table with a load date, and record skipped files in `skipped_<table>_file`."""
    dated_df = df.drop(*FILE_ORDER).withColumn("date", date_literal(load_date))
    writes = [
        partial(catalog.reloading, table, dated_df),
        partial(catalog.replacing, f"skipped_{table}_file", skipped_files_df),
    ]
    catalog.commit(*run_concurrently(catalog.spark, writes))


def filter_unloaded_sheets(catalog: Catalog, sheets: DataFrame) -> DataFrame:
    """Return the sheets of files that `append_from_sheets` has not yet recorded as loaded."""
    return materialize(anti_join(sheets, catalog.read("loaded_file"), "path"))


def append_from_sheets(
    catalog: Catalog, sheets: DataFrame, rows_by_table: Mapping[str, DataFrame]
) -> None:
    """Append rows and mark their files as loaded in one commit, so no file is loaded twice.

    Unreadable files are recorded in `skipped_file` and retried on the next run.
    """
    loaded_files_df = sheets.where(~is_data_row() & F.col("error").isNull()).select(
        "path"
    )
    appends = {
        **rows_by_table,
        "loaded_file": loaded_files_df,
        "skipped_file": find_invalid_files(sheets),
    }
    catalog.commit(*catalog.appending_all(appends))


def load_processed_datasets(
    catalog: Catalog, sheets: DataFrame, max_columns: int = MAX_COLUMNS
) -> None:
    """Incrementally append the rows of new files to `processed_dataset`, unchanged.

    The schema evolves: each new header is added as a string column. Case-insensitive name
    collisions are resolved by appending underscores, and the original header is stored as the
    column comment. Raises if there are more than `max_columns` distinct headers.
    """
    table = "processed_dataset"
    pending_df = filter_unloaded_sheets(catalog, with_unique_headers(sheets))
    headers_df = pending_df.where(~is_data_row()).select(F.explode("header")).distinct()
    headers = {
        header
        for (header,) in collect_at_most(headers_df, max_columns, "different columns")
    }
    table_schema = catalog.schema(table)
    new_fields = StructType()
    for header in sorted(headers - set(map(_get_source_header, table_schema))):
        name = header
        while name.lower() in {
            existing.lower() for existing in table_schema.names + new_fields.names
        }:
            name += "_"
        new_fields.add(name, TEXT, metadata={"comment": header})
    catalog.add_columns(table, new_fields)
    columns = [
        parse_as(get_cell(_get_source_header(f)), f.dataType).alias(f.name)
        for f in [*table_schema, *new_fields]
    ]
    append_from_sheets(
        catalog, pending_df, {table: pending_df.where(is_data_row()).select(columns)}
    )


def _get_source_header(field: StructField) -> str:
    return field.metadata.get("comment", field.name)


def load_scripts(
    catalog: Catalog, sheets: DataFrame, schema: StructType | None = SCRIPT
) -> None:
    """Overwrite the data and schema of `script` from workbooks, assigning ids in file order.

    If `schema` is None, all workbook columns are kept and their types are inferred.
    """
    sheets_df = materialize(sheets)
    source_schema = drop_fields(schema or infer_schema(sheets_df), "id")
    scripts_df = assign_sequential_ids(
        get_typed_rows(sheets_df, source_schema), FILE_ORDER
    )
    writes = [
        partial(
            catalog.replacing, "script", scripts_df.select("id", *source_schema.names)
        ),
        partial(
            catalog.replacing, "skipped_script_file", find_invalid_files(sheets_df)
        ),
    ]
    catalog.commit(*run_concurrently(catalog.spark, writes))
