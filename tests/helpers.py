"""Helpers for building small test inputs and comparing results."""

import csv
import io
import zipfile
from collections import Counter
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.schemas import CONTENT_TABLES
from shelfmark.sources.tsv import parse_tsv_files
from shelfmark.sources.workbooks import parse_workbooks

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema, rows):
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_tsv_sheets(spark, files):
    return parse_tsv_files(make_df(spark, "path string, content string", files.items()))


def make_workbook_sheets(spark, files):
    return parse_workbooks(make_df(spark, "path string, content binary", files.items()))


def to_multiset(rows):
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(result_df, folder, sql):
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def assert_inventory_matches(inventory_df, base_tables):
    """Assert that the inventory counts match `base_tables` and the derived featured calendars."""
    titled_dataset_ids = {
        row[0] for row in base_tables["dataset"] if row[2] is not None
    }
    analysis_ids, dataset_ids, tool_ids = (
        {row[i] for row in base_tables["canned_analysis"]} for i in range(3)
    )
    tables = base_tables | {
        "featured_analysis": [(key, "day") for key in sorted(analysis_ids)[:1_500]],
        "featured_dataset": [
            (key, "day") for key in sorted(dataset_ids & titled_dataset_ids)[:1_500]
        ],
        "featured_tool": [(key, "start", "end") for key in tool_ids] * 50,
    }
    expected = []
    for table, rows in tables.items():
        for index, column in enumerate(CONTENT_TABLES[table].names):
            non_null = [row[index] for row in rows if row[index] is not None]
            distinct_count = (
                len(set(non_null)) if column == "id" or column.endswith("_fk") else None
            )
            parent_ids = (
                {row[0] for row in tables[column[:-3]]}
                if column.endswith("_fk")
                else None
            )
            orphan_count = (
                None
                if parent_ids is None
                else sum(key not in parent_ids for key in non_null)
            )
            expected.append(
                (table, column, len(rows), len(non_null), distinct_count, orphan_count)
            )
    assert_same_rows(inventory_df, expected)


def to_local_path(path):
    return Path(str(path).removeprefix("file:"))


def write_files(root, files):
    for name, content in files.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def read_exported_lines(folder):
    """Return the headers and rows of a TSV export, parsed as an external consumer would."""
    headers, rows = set(), []
    for part_path in to_local_path(folder).glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file, delimiter="\t")
        headers.add(tuple(header))
        rows += part_rows
    return headers, rows


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def tsv(*rows, ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator=ending).writerows(rows)
    return buffer.getvalue()


def make_workbook(*rows):
    """Build an XLSX file with these rows on its first sheet, omitting cells that are None."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number, row):
        cells = [
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(row)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return make_raw_workbook(
        "".join(render_row(row_number, row) for row_number, row in enumerate(rows, 1))
    )


def make_raw_workbook(sheet_data, shared_strings=""):
    """Build an XLSX file whose first sheet is stored as sheet2.xml, after a dummy sheet1.xml."""
    dummy_sheet_data = (
        '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>2</v></c></row>'
    )
    sheet_template = f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>%s</sheetData></worksheet>'
    relationships = [
        ("first", "worksheet", "/xl/worksheets/sheet2.xml"),
        ("second", "worksheet", "worksheets/sheet1.xml"),
        ("strings", "sharedStrings", "sharedStrings.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="B" sheetId="2" r:id="first"/><sheet name="A" sheetId="1" r:id="second"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/worksheets/sheet1.xml": sheet_template % dummy_sheet_data,
        "xl/worksheets/sheet2.xml": sheet_template % sheet_data,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_search_reply(*ids):
    return f"<Result><IdList>{''.join(f'<Id>{i}</Id>' for i in ids)}</IdList></Result>"


def make_summary_reply(extra_xml="", **items):
    items_xml = "".join(
        f'<Item Name="{name}">{text}</Item>' for name, text in items.items()
    )
    return f"<Result><DocSum><Id>0</Id>{items_xml}{extra_xml}</DocSum></Result>"
