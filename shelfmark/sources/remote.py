"""Call a remote service once per row from the executors."""

import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfmark.operators.waves import split_into_batches
from shelfmark.runtime import limit_arrow_batches
from shelfmark.schemas import TEXT

Request = Mapping[str, Any]


@dataclass(frozen=True)
class Service:
    """A callable from request row to response body, with concurrency, retry and batch settings.

    A retried Spark task repeats its calls, so requests should include an idempotency key. Callers
    persist the responses before using them.
    """

    call: Callable[[Request], str | None]
    max_in_flight: int = 8
    attempts: int = 1
    retry_seconds: float = 1.0
    requests_per_wave: int = 1_000_000

    def answer_in_waves(
        self, requests_df: DataFrame, key_col: str
    ) -> Iterator[DataFrame]:
        """Yield responses in batches to be persisted one at a time. Empty input yields no batches.

        An interrupted job then only has to repeat the calls of one batch.
        """
        for batch_df in split_into_batches(
            requests_df, key_col, self.requests_per_wave
        ):
            yield self.answer(batch_df, key_col)

    def answer(self, requests_df: DataFrame, key_col: str) -> DataFrame:
        """Return the key, `body` and `error` for each request. A failed call never fails the job.

        Each task holds only one small batch of requests at a time; see `limit_arrow_batches`.
        """
        limit_arrow_batches(requests_df.sparkSession)

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [self._attempt(request) for request in batch.to_pylist()]
                bodies = pa.array([body for body, _ in results], pa.string())
                errors = pa.array([error for _, error in results], pa.string())
                yield pa.record_batch(
                    {key_col: batch[key_col], "body": bodies, "error": errors}
                )

        schema = StructType().add(key_col, requests_df.schema[key_col].dataType)
        # Each task makes one call at a time, so the partition count caps concurrent requests.
        partitioned_df = requests_df.repartition(self.max_in_flight, key_col)
        return partitioned_df.mapInArrow(
            send_requests, schema.add("body", TEXT).add("error", TEXT)
        )

    def _attempt(self, request: Request) -> tuple[str | None, str | None]:
        last_error = "no reply"
        for attempt in range(self.attempts):
            time.sleep(self.retry_seconds * (2**attempt - 1))
            try:
                if (body := self.call(request)) is not None:
                    return body, None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, last_error


def http_call(
    request: Request, url: str | None = None, timeout_seconds: float = 60
) -> str:
    """Send a GET, or a POST if the request has a JSON `payload`, and return the response body.

    The `url` argument, if given, overrides the request's own `url`.
    """
    http_request = urllib.request.Request(url or request["url"])
    if "payload" in request:
        http_request.data = request["payload"].encode()
        http_request.add_header("Content-Type", "application/json")
        if "request_key" in request:
            http_request.add_header("Idempotency-Key", request["request_key"])
    with urllib.request.urlopen(http_request, timeout=timeout_seconds) as response:
        return response.read().decode()
