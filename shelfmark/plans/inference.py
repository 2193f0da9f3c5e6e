"""Load files with unknown schemas into one table per header layout, inferring column types."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.casts import CASTS, is_lossless_cast, parse_as
from shelfmark.operators.validation import collect_at_most
from shelfmark.runtime import run_concurrently, materialize, materialize_as_table
from shelfmark.sources.sheets import (
    FILE_ORDER,
    MAX_COLUMNS,
    get_cell,
    column_names,
    infer_schemas,
    is_data_row,
    find_invalid_files,
    with_unique_headers,
)
from shelfmark.storage.catalog import Catalog


def load_with_inferred_types(
    catalog: Catalog,
    prefix: str,
    sheets: DataFrame,
    min_match_ratio: float = 0.9,
    max_layouts: int = 200,
    max_columns: int = MAX_COLUMNS,
) -> list[str]:
    """Load the files into tables `<prefix>_1`, `<prefix>_2`, ... and return the table names.

    Files share a table if their headers match in any order or are a subset of its headers. Each
    column gets the narrowest type to which at least `min_match_ratio` of its cells cast
    losslessly, so `007` and ids too long for a numeric type remain strings. Cells that fail the
    cast or have no header go to `<prefix>_misfit`, and unreadable files are listed in
    `<prefix>_skipped`. Headers are preserved as column comments. Raises if `max_layouts` or
    `max_columns` is exceeded.
    """
    parsed = materialize(with_unique_headers(sheets))
    layouts = _find_maximal_layouts(parsed, max_layouts)
    tables = [f"{prefix}_{number}" for number in range(1, len(layouts) + 1)]
    layout_matches = [
        F.when(F.size(F.array_except("header", F.lit(layout))) == 0, table)
        for table, layout in zip(tables, layouts, strict=True)
    ]
    with_layout = parsed.withColumn("layout", F.coalesce(*layout_matches, F.lit("")))
    partitioned = materialize_as_table(
        with_layout.where(F.size("header") > 0), folder_per="layout"
    )
    schemas = infer_schemas(partitioned, min_match_ratio, max_columns)

    outputs = {f"{prefix}_misfit": _find_type_mismatches(partitioned, schemas)}
    outputs[f"{prefix}_skipped"] = find_invalid_files(parsed)
    for table in tables:
        rows = partitioned.where((F.col("layout") == table) & is_data_row())
        outputs[table] = rows.select(
            *FILE_ORDER, *_cast_cells_losslessly(schemas[table])
        )
    writes = [
        partial(catalog.replacing, table, rows) for table, rows in outputs.items()
    ]
    catalog.commit(*run_concurrently(catalog.spark, writes))
    return tables


def _find_maximal_layouts(sheets: DataFrame, limit: int) -> list[Sequence[str]]:
    """Return the distinct header sets that are not a proper subset of another."""
    headers = sheets.where(~is_data_row() & (F.size("header") > 0)).select(
        F.sort_array("header")
    )
    layouts = sorted(
        header for (header,) in collect_at_most(headers.distinct(), limit, "layouts")
    )
    return [
        layout
        for layout in layouts
        if not any(set(layout) < set(other) for other in layouts)
    ]


def _cast_cells_losslessly(schema: StructType) -> list[Column]:
    names = column_names(schema.names, taken=FILE_ORDER)
    return [
        F.when(
            is_lossless_cast(get_cell(field.name), field.dataType),
            parse_as(get_cell(field.name), field.dataType),
        ).alias(name, metadata={"comment": field.name})
        for name, field in zip(names, schema, strict=True)
    ]


def _find_type_mismatches(
    sheets: DataFrame, schemas: dict[str, StructType]
) -> DataFrame:
    qualified_name = F.concat_ws(":", "layout", "header")
    text = F.col("text")
    is_mismatch = F.col("header").isNull()
    for data_type in CASTS:
        typed_columns = [
            f"{t}:{f.name}"
            for t in schemas
            for f in schemas[t]
            if f.dataType == data_type
        ]
        is_mismatch |= qualified_name.isin(typed_columns) & ~is_lossless_cast(
            text, data_type
        )
    header_cell_pairs = F.inline(F.arrays_zip("header", "cells")).alias(
        "header", "text"
    )
    cells = sheets.where(is_data_row()).select("layout", *FILE_ORDER, header_cell_pairs)
    return cells.where(text.isNotNull() & is_mismatch).withColumnRenamed(
        "layout", "table_name"
    )
