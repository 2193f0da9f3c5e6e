"""Endpoints and response parsers for the Gene Expression Omnibus (GEO) archive's XML API.

A lookup takes two requests: `search` resolves an accession to a record id, and `summary` returns
that record's named items. Responses are parsed in Python because, on malformed input, Spark's XML
functions either fail the job or accept the parseable prefix of the document.
"""

from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmark.functions.evaluation import apply_parser_udf
from shelfmark.functions.text import any_of
from shelfmark.operators.selection import keep_last
from shelfmark.schemas import TEXT, schema_of

# The archive's name in the repository table, its accession prefixes and its public URLs.
ARCHIVE_NAME = "gene expression omnibus"
ARCHIVE_PREFIXES = ("GDS", "GSE")
LANDING_URL = "https://www.ncbi.nlm.nih.gov/geo/query/acc.cgi?acc={}"
SERVICE_URL = "https://eutils.ncbi.nlm.nih.gov/entrez/eutils/"
REQUEST_URLS = {
    "search": SERVICE_URL + "esearch.fcgi?db=gds&term={}%5BAccession%20ID%5D",
    "summary": SERVICE_URL + "esummary.fcgi?db=gds&id={}",
}

REPLY_ORDER = ("fetched_at", "reply_id")

_ITEMS_TYPE = ArrayType(schema_of(name=TEXT, value=TEXT))


def is_archive_accession(accession: Column) -> Column:
    """Check whether the accession starts with one of the archive's prefixes (case-sensitive)."""
    return any_of(accession.startswith(prefix) for prefix in ARCHIVE_PREFIXES)


def get_latest_replies(replies: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest response from `endpoint` per `request_key`, even if it is malformed."""
    endpoint_replies_df = replies.where(F.col("endpoint") == endpoint).select(
        "request_key", "body", *REPLY_ORDER
    )
    return keep_last(endpoint_replies_df, ["request_key"], REPLY_ORDER)


def get_latest_bodies(replies: DataFrame, endpoint: str, key_column: str) -> DataFrame:
    """Return the latest response `body` per request, with `request_key` aliased to `key_column`."""
    return get_latest_replies(replies, endpoint).select(
        F.col("request_key").alias(key_column), "body"
    )


def record_id(search_body: Column | str) -> Column:
    """Extract the first `Id` of the first `IdList`; null if missing or the XML is malformed."""
    return apply_parser_udf(_record_id, TEXT, search_body)


def named_items(summary_body: Column | str) -> Column:
    """Extract `name` and `value` from the first `DocSum`'s direct children with a `Name`, in order.

    Returns null if there is no `DocSum` or the XML is malformed. An empty item has a null value.
    """
    return apply_parser_udf(_named_items, _ITEMS_TYPE, summary_body)


def get_item_value(items: Column | str, name: str) -> Column:
    """Return the value of the last item with the given name, or null if it is missing or empty."""
    return F.try_element_at(
        F.filter(items, lambda item: item["name"] == name), F.lit(-1)
    )["value"]


def explode_summary_items(replies: DataFrame) -> DataFrame:
    """Explode all summary responses, including superseded ones, into one row per named item."""
    return (
        replies.where(F.col("endpoint") == "summary")
        .select(
            "reply_id",
            "request_key",
            F.posexplode(named_items("body")).alias("index", "item"),
        )
        .select(
            "reply_id",
            (F.col("index") + 1).alias("position"),
            F.col("request_key").alias("record_id"),
            "item.*",
        )
    )


def _find_first_child(body: str, tag: str) -> Element | None:
    try:
        return ElementTree.fromstring(body).find(tag)
    except ElementTree.ParseError:
        return None


def _record_id(body: str) -> str | None:
    id_list = _find_first_child(body, "IdList")
    return None if id_list is None else id_list.findtext("Id") or None


def _named_items(body: str) -> list[tuple[str, str | None]] | None:
    doc_summary = _find_first_child(body, "DocSum")
    if doc_summary is None:
        return None
    return [
        (item.attrib["Name"], item.text or None)
        for item in doc_summary
        if "Name" in item.attrib
    ]
