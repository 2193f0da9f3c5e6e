"""Column expressions for parsing tab-separated text (TSV).

Lines end in LF or CRLF, and empty lines are skipped. A double-quoted cell may contain tabs, line
breaks and doubled quotes. A quote starts a quoted cell only as the cell's first character;
elsewhere it is a literal. Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import bind_once

# Cell values that represent null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Atomic groups never backtrack, and scan twice as fast as possessive character classes.
_QUOTED_BODY = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_CELL = rf'(?:"{_QUOTED_BODY}"?)?+[^\t]*'
_RECORD = rf'(?:(?>[^"\r\n]+)|(?<![^\t\n])"{_QUOTED_BODY}"?|"|\r(?!\n))++'


def strip_bom(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors add at the start of a file."""
    return F.ltrim(text, F.lit("\N{BYTE ORDER MARK}"))


def split_records(text: Column) -> Column:
    """Split text into records without line endings. The text must start at a record boundary."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells, using a regex if a plain tab split breaks quoting."""
    regex_cells = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(rf"\t({_CELL})"), 1
    )
    return bind_once(
        F.transform(F.split(record, "\t"), _unquote_if_closed),
        lambda cells: F.when(F.forall(cells, F.isnotnull), cells).otherwise(
            F.transform(regex_cells, _unquote)
        ),
    )


def _unquote_if_closed(piece: Column) -> Column:
    """Unquote `piece`, returning null if its opening quote is not closed by its last character."""
    content = F.substr(piece, F.lit(2), F.length(piece) - 2)
    is_closed = (
        piece.endswith('"')
        & (piece != '"')
        & ~F.replace(content, F.lit('""')).contains('"')
    )
    return F.when(~piece.startswith('"'), piece).when(
        is_closed, _unescape_quotes(content)
    )


def _unquote(cell: Column) -> Column:
    content, suffix = (
        F.regexp_extract(cell, f'(?s)^"({_QUOTED_BODY})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'), F.concat(_unescape_quotes(content), suffix)
    ).otherwise(cell)


def _unescape_quotes(content: Column) -> Column:
    return F.replace(content, F.lit('""'), F.lit('"'))
