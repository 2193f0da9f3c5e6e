"""Read the first worksheet of XLSX workbooks into sheets.

Spark has no built-in XLSX source, so workbooks are unzipped and parsed on the executors.
"""

import io
import posixpath
import re
import zipfile
import zlib
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmark.functions.evaluation import evaluate_once, apply_parser_udf
from shelfmark.schemas import TEXT, schema_of
from shelfmark.sources.files import FileSet, Listing, list_files

Cells = list[str | None]

_MAX_COLUMN_NUMBER = 16_384
_ESCAPE_PATTERN = "_x([0-9A-Fa-f]{4})_"
_WORKSHEET_SCHEMA = schema_of(rows=ArrayType(ArrayType(TEXT)), error=TEXT)
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_workbooks(spark: SparkSession, root: str, file_set: FileSet) -> DataFrame:
    """Read a set of workbooks under `root` into a sheets DataFrame."""
    return listed_workbooks(list_files(spark, root, file_set))


def listed_workbooks(listing: Listing) -> DataFrame:
    """Read the workbooks in a listing into a sheets DataFrame."""
    return parse_workbooks(listing.contents())


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse workbooks, given as `path`, `content` and an optional read `error`, into sheets.

    Row 1 is the header. Empty cells become null, and empty rows are dropped. A corrupt or
    unreadable workbook yields only its header row, with `error` set.
    """
    read_error = F.col("error") if "error" in files_df.columns else F.lit("no content")
    fallback = F.struct(F.array(F.array()), read_error).cast(_WORKSHEET_SCHEMA)
    worksheet = F.coalesce(
        apply_parser_udf(_first_tab, _WORKSHEET_SCHEMA, "content"), fallback
    )
    worksheets_df = files_df.select("path", evaluate_once(worksheet).alias("tab"))
    return worksheets_df.select(
        "path", F.col("tab.rows")[0].alias("header"), "tab.*"
    ).select("path", "header", F.posexplode("rows").alias("row_no", "cells"), "error")


def _first_tab(content: bytes) -> tuple[list[Cells], str | None]:
    """Return the first worksheet's rows, header first, and an error message (None on success)."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_path, shared_strings = _read_sheet_path_and_shared_strings(archive)
            rows: list[Cells] = [[]]
            row_number = 0
            for _, element in ElementTree.iterparse(archive.open(sheet_path)):
                if element.tag.rpartition("}")[2] == "row":
                    row_number = int(element.get("r", row_number + 1))
                    cells = _parse_row_cells(element, shared_strings)
                    if row_number == 1:
                        rows[0] = cells
                    elif any(cells):
                        rows.append(cells)
                    element.clear()
            return rows, None
    except _CORRUPT_FILE_ERRORS as error:
        return [[]], f"{type(error).__name__}: {error}"


def _read_sheet_path_and_shared_strings(
    archive: zipfile.ZipFile,
) -> tuple[str, list[str]]:
    """Return the archive path of the first worksheet and the workbook's shared strings."""
    paths_by_id, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths_by_id[relationship.attrib["Id"]] = member_path
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(archive.read(member_path))
            ]
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {
        name.rpartition("}")[2]: value for name, value in first_sheet.attrib.items()
    }
    return paths_by_id[attributes["id"]], shared_strings


def _parse_row_cells(row: Element, shared_strings: list[str]) -> Cells:
    values: dict[int, str] = {}
    column = 0
    for cell in row.iterfind("{*}c"):
        column = (
            _parse_column_number(cell.attrib["r"]) if "r" in cell.attrib else column + 1
        )
        value = cell.findtext("{*}v") or "".join(
            map(_extract_text, cell.iterfind("{*}is"))
        )
        if value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        elif value and cell.get("t") == "str":
            value = _unescape(value)
        elif value and cell.get("t") == "b":
            value = "true" if value == "1" else "false"
        if value and cell.get("t") != "e":
            values[column] = value
    return [values.get(number) for number in range(1, max(values, default=0) + 1)]


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 1 for `A7` and 27 for `AA7`."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMN_NUMBER:
        raise ValueError(f"no such cell: {address}")
    return number


def _extract_text(rich_text: Element) -> str:
    """Concatenate plain text and formatted runs, excluding phonetic hints."""
    text_elements = [*rich_text.iterfind("{*}t"), *rich_text.iterfind("{*}r/{*}t")]
    return "".join(_unescape(element.text or "") for element in text_elements)


def _unescape(text: str) -> str:
    """Decode `_xHHHH_` escapes.

    XLSX uses them for UTF-16 code units that XML cannot preserve, such as a carriage return.
    """
    if "_x" not in text:
        return text
    code_units = re.sub(_ESCAPE_PATTERN, lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
