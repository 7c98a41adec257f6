"""HTTP feed with offset pagination, fetched in parallel on the executors."""

import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from http.client import HTTPException
from itertools import count
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.sources.feeds import PageRequest
from civiclake.sources.scratch import materialized

TOKEN_ENV_VAR = "CIVICLAKE_FEED_TOKEN"

# Feed API contract: auth header, pagination sort order and retryable status codes.
TOKEN_HEADER = "X-App-Token"
PAGE_ORDER = "created_date ASC, unique_key ASC"
TRANSIENT_STATUSES = frozenset({429, 500, 502, 503, 504})

MAX_ATTEMPTS = 3
TIMEOUT_SECONDS = 60

_FETCHED_SCHEMA = "page int, records array<string>, error string"
_FETCHED_ARROW_SCHEMA = pa.schema(
    {"page": pa.int32(), "records": pa.list_(pa.utf8()), "error": pa.utf8()}
)

Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]


class FeedError(Exception):
    """Raised when the feed cannot be read."""


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int, str]:
    """Send a GET request and return its status and body. Headers are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, ""


@dataclass(frozen=True)
class HttpFeed:
    """A feed served from the `source` URL.

    The page count is unknown up front, so pages are fetched in batches until a page is short or
    empty. `parallel_pages` sets the batch size, which caps the number of concurrent requests.
    """

    source: str
    token: str | None = field(
        default_factory=lambda: os.environ.get(TOKEN_ENV_VAR), repr=False
    )
    parallel_pages: int = 8
    first_wait_seconds: float = 1.0
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.token:
            raise FeedError(f"the feed needs an access token: set {TOKEN_ENV_VAR}")

    def pages(self, spark: SparkSession, request: PageRequest) -> Iterator[DataFrame]:
        """Yield batches of pages, each valid only until the next batch is requested.

        Pages preceding a failed page are yielded before its error is raised. If there are none,
        nothing is yielded, so an ingest that fetches nothing keeps the previous run's pages intact.
        """
        fetch = partial(self._fetch_pages, request.cutoff, request.page_size)
        is_last_page = F.col("error").isNotNull() | (
            F.size("records") < request.page_size
        )
        for first_page in count(1, self.parallel_pages):
            page_numbers_df = spark.range(
                first_page, first_page + self.parallel_pages, 1, self.parallel_pages
            )
            pending_df = request.wanted(
                page_numbers_df.select(F.col("id").cast("int").alias("page"))
            )
            with materialized(
                pending_df.mapInArrow(fetch, _FETCHED_SCHEMA)
            ) as batch_df:
                last_row = (
                    batch_df.filter(is_last_page)
                    .select("page", "error")
                    .orderBy("page")
                    .first()
                )
                # A live feed may grow mid-batch; keeping pages after a short one would leave a gap.
                valid_df = (
                    batch_df
                    if last_row is None
                    else batch_df.filter(F.col("page") <= last_row.page)
                )
                records_df = valid_df.select(
                    "page", F.posexplode("records").alias("position", "record")
                )
                if not (last_row and last_row.error and last_row.page == first_page):
                    yield records_df.withColumn("position", F.col("position") + 1)
            if last_row is not None:
                if last_row.error:
                    raise FeedError(last_row.error)
                return

    def fetch_page(self, cutoff: datetime, page_size: int, page: int) -> list[str]:
        """Fetch one page as JSON strings, retrying transient failures with exponential backoff."""
        query = {
            "$where": f"created_date >= '{cutoff.isoformat()}'",
            "$order": PAGE_ORDER,
            "$limit": page_size,
            "$offset": (page - 1) * page_size,
        }
        url = f"{self.source}?{urlencode(query)}"
        for attempt in range(MAX_ATTEMPTS):
            if attempt:
                sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, {TOKEN_HEADER: self.token})
            except (OSError, HTTPException) as error:
                last_error = repr(error)
                continue
            if status == 200:
                return _split_records(body, page)
            last_error = f"status {status}"
            if status not in TRANSIENT_STATUSES:
                break
        raise FeedError(
            f"page {page} failed on attempt {attempt + 1} with {last_error}"
        )

    def _fetch_pages(
        self, cutoff: datetime, page_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch pages, returning errors as data so Spark task retries don't repeat all attempts."""
        for batch in batches:
            for page in batch["page"].to_pylist():
                try:
                    result = {"records": self.fetch_page(cutoff, page_size, page)}
                except FeedError as error:
                    result = {"error": str(error)}
                yield pa.RecordBatch.from_pylist(
                    [{"page": page, **result}], _FETCHED_ARROW_SCHEMA
                )


def _split_records(body: str, page: int) -> list[str]:
    """Split a JSON array into the raw text of each object, collapsed to a single line."""
    try:
        parsed = json.loads(body)
    except ValueError:
        parsed = None
    if not isinstance(parsed, list) or not all(
        isinstance(record, dict) for record in parsed
    ):
        raise FeedError(f"page {page} is not a JSON array of records")
    decoder, records, end = json.JSONDecoder(), [], 0
    for _ in parsed:
        start = body.index("{", end)
        end = decoder.raw_decode(body, start)[1]
        records.append(re.sub(r"[\r\n][ \t]*", "", body[start:end]))
    return records
