"""Reference readers for the input formats, using independent parsers to cross-check the library."""

import csv
import html
import io
import json
import re
import zipfile
from datetime import date
from decimal import Decimal, InvalidOperation
from xml.dom import minidom
from xml.parsers.expat import ExpatError

NULL_TOKENS = {"", "NA", "N/A", "NULL", "NaN"}

csv.field_size_limit(2**30)


def strip_non_ascii(text):
    return text and text.encode("ascii", "ignore").decode()


def whole(text):
    try:
        number = Decimal(text)
    except (InvalidOperation, TypeError):
        return None
    return int(number) if number == int(number) else None


def day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def read_tsv(text):
    """Return the header and the rows, each as a dict with a key for every column."""
    lines = [
        line
        for line in csv.reader(io.StringIO(text, newline=""), delimiter="\t")
        if line
    ]
    header = lines[0] if lines else []
    padded_lines = [line + [""] * len(header) for line in lines[1:]]
    return header, [
        {
            name: None if line[i] in NULL_TOKENS else line[i]
            for i, name in enumerate(header)
        }
        for line in padded_lines
    ]


class JsonNumber(str):
    """A JSON number, preserved as its source text."""


class JsonMembers(list):
    """The key-value pairs of a JSON object, including duplicate keys."""


def parse_json_members(text):
    """Return the key-value pairs of a strict JSON object, or None for any other input."""
    try:
        parsed = json.loads(
            text,
            object_pairs_hook=JsonMembers,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=int,
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, JsonMembers) else None


def get_json_type(value):
    type_names = {
        JsonNumber: "number",
        str: "string",
        JsonMembers: "object",
        list: "array",
        bool: "boolean",
    }
    return type_names.get(type(value), "null")


def to_json_text(value):
    """Serialize nested values as compact JSON, escaping control characters in upper-case hex."""

    def serialize(node):
        if isinstance(node, JsonMembers):
            return (
                "{" + ",".join(f"{serialize(k)}:{serialize(v)}" for k, v in node) + "}"
            )
        if isinstance(node, list):
            return "[" + ",".join(map(serialize, node)) + "]"
        text = (
            node
            if isinstance(node, JsonNumber)
            else json.dumps(node, ensure_ascii=False)
        )
        return re.sub(
            r"(\\u)(....)|\\.", lambda m: m[1] + m[2].upper() if m[1] else m[0], text
        )

    return value if value is None or isinstance(value, str) else serialize(value)


def _get_child_elements(node, tag=None):
    elements = [
        child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
    ]
    return [child for child in elements if tag in (None, child.tagName)]


def _get_leading_text(node):
    text = ""
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            break
        text += "" if child.nodeType == child.COMMENT_NODE else child.data
    return text or None


def _parse_top_level_elements(body, tag):
    try:
        return _get_child_elements(minidom.parseString(body or "").documentElement, tag)
    except ExpatError:
        return []


def first_id(body):
    id_lists = _parse_top_level_elements(body, "IdList")
    ids = _get_child_elements(id_lists[0], "Id") if id_lists else []
    return _get_leading_text(ids[0]) if ids else None


def named_items(body):
    records = _parse_top_level_elements(body, "DocSum")
    if not records:
        return None
    items = [
        item for item in _get_child_elements(records[0]) if item.hasAttribute("Name")
    ]
    return [(item.getAttribute("Name"), _get_leading_text(item)) for item in items]


def read_workbook(content):
    """Return the first sheet's header and rows like `read_tsv`, or empty lists if corrupt."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return [], []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        if member not in archive.namelist():
            return []
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(node, tag):
        raw_text = "".join(
            _get_leading_text(element) or ""
            for element in node.getElementsByTagName(tag)
        )
        return json.loads(re.sub("_x([0-9A-F]{4})_", r"\\u\1", json.dumps(raw_text)))

    def get_cell_value(cell):
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))] or None
        return get_text(cell, "v") or get_text(cell, "t") or None

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    sheet_path = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    header, *rows = [
        {
            cell.getAttribute("r").rstrip("0123456789"): get_cell_value(cell)
            for cell in _get_child_elements(row)
        }
        for row in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "row")
    ]
    non_empty_rows = [row for row in rows if any(row.values())]
    return list(header.values()), [
        {name: row.get(col) for col, name in header.items()} for row in non_empty_rows
    ]


def parse_listing_rows(page):
    """Yield (name, icon, description) for each row of the first table. Requires all end tags."""
    without_comments = re.sub(r"(?s)<!--.*?-->", "", page or "")
    tokens = re.split(r"""(<(?:[^>"']|"[^"]*"|'[^']*')*>)""", without_comments)

    def iter_elements(parent_tokens, tag):
        for start, token in enumerate(parent_tokens):
            if re.match(rf"(?i)<{tag}\b", token):
                depth = 0
                for end in range(start, len(parent_tokens)):
                    if tag_match := re.match(rf"(?i)<(/?){tag}\b", parent_tokens[end]):
                        depth += -1 if tag_match[1] else 1
                    if depth == 0:
                        break
                yield parent_tokens[start:end]

    def get_first_text(elements):
        return (
            html.unescape("".join(t for t in elements[0] if t[:1] != "<"))
            if elements
            else None
        )

    for row in iter_elements(next(iter_elements(tokens, "table"), []), "tr"):
        img_tag = next((token for token in row if token.lower().startswith("<img")), "")
        src_match = re.search(r"""(?i)\ssrc=("[^"]*"|'[^']*'|[^\s>]*)""", img_tag)
        icon = src_match and html.unescape(src_match[1].strip("\"'"))
        yield get_first_text(list(iter_elements(row, "a"))), icon, get_first_text(
            list(iter_elements(row, "td"))[-1:]
        )
