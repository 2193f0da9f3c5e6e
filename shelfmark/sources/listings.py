"""Extract rows from the first HTML table of saved index pages."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmark.functions.evaluation import evaluate_once, apply_parser_udf
from shelfmark.schemas import TEXT, schema_of
from shelfmark.sources.files import FileSet, list_files

_ROWS_TYPE = ArrayType(schema_of(name=TEXT, icon_src=TEXT, description=TEXT))
_TABLE_SCHEMA = schema_of(rows=_ROWS_TYPE, error=TEXT)
# Maps each tracked tag to the open elements that its start tag implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "table": (),
    "tr": ("a", "td", "th", "tr"),
    "td": ("a", "td", "th"),
    "th": ("a", "td", "th"),
    "a": ("a",),
}


def read_pages(spark: SparkSession, root: str, file_set: FileSet) -> DataFrame:
    """Read saved UTF-8 pages under `root` as `page_id` (the file path) and `html` or `error`."""
    pages_df = list_files(spark, root, file_set).contents()
    html = F.make_valid_utf8(F.col("content").cast("string"))
    return pages_df.select(F.col("path").alias("page_id"), html.alias("html"), "error")


def find_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return `page_id` and `error` for pages that yield no rows due to a read or parse failure."""
    read_error = F.col("error") if "error" in pages_df.columns else F.lit(None)
    error = F.coalesce(
        read_error, apply_parser_udf(_first_table, _TABLE_SCHEMA, "html")["error"]
    )
    return pages_df.select("page_id", evaluate_once(error).alias("error")).dropna(
        subset="error"
    )


def extract_listing_rows(pages_df: DataFrame) -> DataFrame:
    """Return one row per `tr`, at any depth, in each page's first table, with a 1-based `position`.

    `name` is the text of the row's first link, `icon_src` the source of its first image and
    `description` the text of its last cell. `reject_reason` identifies the first missing one.
    """
    reject_reason = (
        F.when(F.col("name").isNull(), "no_link")
        .when(F.col("icon_src").isNull(), "no_icon")
        .when(F.col("description").isNull(), "no_cell")
    )
    exploded_rows = F.posexplode(
        apply_parser_udf(_first_table, _TABLE_SCHEMA, "html")["rows"]
    ).alias("index", "row")
    return (
        pages_df.select("page_id", exploded_rows)
        .select("page_id", (F.col("index") + 1).alias("position"), "row.*")
        .withColumn("reject_reason", reject_reason)
    )


def _first_table(html: str) -> tuple[list[tuple[str | None, ...]], str | None]:
    """Return the first table's rows and an error message, which is None on success."""
    parser = _FirstTableParser()
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError) as error:
        return [], f"{type(error).__name__}: {error}"
    rows = [
        (
            parser.text_of(row.first_link),
            next(iter(row.icons), None),
            parser.text_of(row.last_cell),
        )
        for row in parser.rows
    ]
    return rows, None


@dataclass
class _Element:
    """An HTML element, stored as a range of the table's text fragments.

    Row elements also track their first link, last cell and image sources.
    """

    tag: str
    start: int
    end: int | None = None
    first_link: "_Element | None" = None
    last_cell: "_Element | None" = None
    icons: list[str | None] = field(default_factory=list)


class _FirstTableParser(HTMLParser):
    """HTML parser that collects the rows of the first table and ignores the rest of the page."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[_Element] = []
        self._pieces: list[str] = []
        self._open: list[_Element] = []
        self._found = False

    def text_of(self, element: _Element | None) -> str | None:
        return element and "".join(self._pieces[element.start : element.end])

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat an unknown `<![...>` as a comment, as browsers do; the base class would raise."""
        try:
            return super().parse_marked_section(start, report)
        except AssertionError:
            return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._open and (self._found or tag != "table"):
            return
        self._found = True
        while self._open and self._open[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._open.pop().end = len(self._pieces)
        element = _Element(tag, len(self._pieces))
        for row in (ancestor for ancestor in self._open if ancestor.tag == "tr"):
            if tag == "a":
                row.first_link = row.first_link or element
            elif tag == "td":
                row.last_cell = element
            elif tag == "img":
                row.icons.append(
                    next((src or "" for name, src in attrs if name == "src"), None)
                )
        if tag in _IMPLICITLY_CLOSED_TAGS:
            self._open.append(element)
        if tag == "tr":
            self.rows.append(element)

    def handle_endtag(self, tag: str) -> None:
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._open.pop().end = len(self._pieces)
                return
            if self._open[depth].tag == "table":
                return

    def handle_data(self, data: str) -> None:
        if self._open:
            self._pieces.append(data)
