"""Fetch responses from the archive and the data portal."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import format_url
from shelfmark.operators.joins import distinct_keys, lookup, missing_keys
from shelfmark.operators.numbering import get_max_value
from shelfmark.operators.selection import keep_last
from shelfmark.plans.natural_keys import get_datasets_with_aliases
from shelfmark.runtime import materialize
from shelfmark.sources import archive
from shelfmark.sources.remote import Request, Service
from shelfmark.storage.catalog import Catalog

# Source of archive responses: an existing response log, or a service queried on demand.
ReplySource = DataFrame | Service


@dataclass(frozen=True, kw_only=True)
class ArchiveReplayStub(Service):
    """Offline archive stub that replays responses from an existing log."""

    log: DataFrame
    call: Callable[[Request], str | None] = itemgetter("body")

    def answer_in_waves(self, requests: DataFrame, key: str) -> Iterator[DataFrame]:
        """Join each request to its latest logged response body; requests without one fail."""
        join_keys = ["endpoint", "request_key"]
        latest = keep_last(self.log, join_keys, archive.REPLY_ORDER).select(
            *join_keys, "body"
        )
        delegate = Service(
            self.call, self.max_in_flight, requests_per_wave=self.requests_per_wave
        )
        return delegate.answer_in_waves(requests.join(latest, join_keys, "left"), key)


def resolve_reply_log(
    catalog: Catalog, rows: DataFrame, replies: ReplySource
) -> DataFrame:
    """Return a response log for the accessions in `rows`, fetching if `replies` is a service."""
    if isinstance(replies, DataFrame):
        return replies
    fetch_accessions(catalog, rows, replies)
    return catalog.read("fetched_reply")


def fetch_missing_accessions(
    catalog: Catalog, rows: DataFrame, service: Service, retry_failed: bool = False
) -> DataFrame:
    """Run `fetch_accessions` for the accessions in `rows` that are not yet in the catalog."""
    missing_accessions = missing_keys(
        rows, get_datasets_with_aliases(catalog), "dataset_accession"
    )
    return fetch_accessions(catalog, missing_accessions, service, retry_failed)


def fetch_accessions(
    catalog: Catalog,
    rows: DataFrame,
    service: Service,
    retry_failed: bool = False,
    after: int = 0,
) -> DataFrame:
    """Fetch the search and summary responses for the distinct archive accessions in `rows`.

    The service receives rows of `endpoint`, `request_key` and `url`. Every result is appended to
    `fetched_reply`, the response log used for annotation. Keys already logged with a `reply_id`
    greater than `after` are skipped, unless the request failed and `retry_failed` is set.
    Returns each accession's `status`.
    """
    is_cached = (F.col("reply_id") > after) & (
        F.col("body").isNotNull() | (not retry_failed)
    )
    fetch_bodies = partial(_fetch_and_join_body, catalog, service, is_cached)
    accession = F.col("dataset_accession")
    archive_rows = rows.where(archive.is_archive_accession(accession))
    distinct_accessions = materialize(distinct_keys(archive_rows, "dataset_accession"))
    search_results = materialize(
        fetch_bodies(distinct_accessions, "dataset_accession", "search").select(
            accession,
            F.col("body").isNull().alias("search_failed"),
            archive.record_id("body").alias("record_id"),
        )
    )
    status = (
        F.when(F.col("search_failed"), "search_failed")
        .when(F.col("record_id").isNull(), "no_id")
        .when(F.col("body").isNull(), "summary_failed")
        .otherwise("fetched")
    )
    return fetch_bodies(search_results, "record_id", "summary").select(
        accession,
        format_url(archive.REQUEST_URLS["search"], accession).alias("search_url"),
        "record_id",
        format_url(archive.REQUEST_URLS["summary"], "record_id").alias("summary_url"),
        F.col("body").alias("summary_body"),
        status.alias("status"),
    )


def fetch_portal_replies(pages: DataFrame, service: Service) -> DataFrame:
    """POST to each distinct portal search `url` and return the response log."""
    requests = distinct_keys(pages, "url").withColumn("payload", F.lit(""))
    return materialize(
        _add_reply_id_and_timestamp(service.answer(requests, "url"), first_id=1)
    )


def _fetch_and_join_body(
    catalog: Catalog,
    service: Service,
    settled: Column,
    keys: DataFrame,
    key: str,
    endpoint: str,
) -> DataFrame:
    """Fetch distinct keys with no logged response matching `settled`, then join each key's `body`."""
    cached_replies = catalog.read("fetched_reply").where(
        (F.col("endpoint") == endpoint) & settled
    )
    uncached_keys = missing_keys(
        keys.select(key).toDF("request_key"), cached_replies, "request_key"
    )
    url = format_url(archive.REQUEST_URLS[endpoint], "request_key")
    requests = uncached_keys.withColumns({"endpoint": F.lit(endpoint), "url": url})
    for replies in service.answer_in_waves(requests, "request_key"):
        log_entries = _add_reply_id_and_timestamp(
            replies, get_max_value(catalog.read("fetched_reply"), "reply_id") + 1
        )
        catalog.append(
            "fetched_reply", log_entries.withColumn("endpoint", F.lit(endpoint))
        )
    bodies = archive.get_latest_bodies(catalog.read("fetched_reply"), endpoint, key)
    return lookup(keys, bodies, key)


def _add_reply_id_and_timestamp(replies: DataFrame, first_id: int) -> DataFrame:
    reply_id = F.monotonically_increasing_id() + first_id
    return replies.withColumns({"reply_id": reply_id, "fetched_at": F.localtimestamp()})
