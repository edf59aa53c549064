"""Transports that fetch responses from the weather service or replay recorded ones."""

import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftleft, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from hourvane.functions.clock import DAY
from hourvane.functions.numbers import floor_div
from hourvane.operators.catalogs import request_url
from hourvane.operators.ordering import deduplicate_by_id
from hourvane.schemas import RESPONSE, struct_of
from hourvane.sources.datasets import is_committed, publish, read_dataset

# Takes requests (run_id, lat, lon, dt, url) and returns exactly one `RESPONSE` row per request.
Transport = Callable[[DataFrame], DataFrame]

REQUEST_KEY = ("run_id", "req_lat", "req_lon", "req_dt")

# The query parameter for the API key.
_KEY_PARAMETER = "appid"

_RESPONSES_PER_BATCH = 256


def fetch_once(requests: DataFrame, transport: Transport, path: str) -> DataFrame:
    """Send the requests, write the raw responses to `path` and read them back.

    Fetching has side effects and consumes API quota, so downstream actions must not trigger it
    again. If `path` already holds committed responses, no requests are sent.
    """
    spark = requests.sparkSession
    if is_committed(spark, path):
        return read_dataset(spark, path, struct_of(RESPONSE))
    return publish(transport(requests).select(*RESPONSE), path)


def retry_failed_requests(
    answers: DataFrame, endpoint: str, transport: Transport, path: str
) -> DataFrame:
    """Retry the failed requests among the responses at `path` and write back the merged result."""
    is_success = request_outcome() == "ok"
    failed_df = (
        answers.where(~is_success)
        .select(*REQUEST_KEY)
        .toDF("run_id", "lat", "lon", "dt")
    )
    retried_df = transport(failed_df.withColumn("url", request_url(endpoint))).select(
        *RESPONSE
    )
    return publish(answers.where(is_success).unionByName(retried_df), path)


def request_outcome() -> Column:
    """Classify a response as 'ok', 'http_error' or 'no_answer' by its `http_status`."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_answer")
        .when(status == HTTPStatus.OK.value, "ok")
        .otherwise("http_error")
    )


@dataclass(frozen=True)
class ReplayTransport:
    """Joins each request to its latest recorded response."""

    recorded: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        # Match requests to response ids first, so the large bodies are shuffled only once.
        latest_ids_df = self.recorded.groupBy(*REQUEST_KEY).agg(
            F.max("response_id").alias("response_id")
        )
        requests_with_ids_df = _select_request_columns(requests).join(
            latest_ids_df, list(REQUEST_KEY), "left"
        )
        responses_df = deduplicate_by_id(
            self.recorded.drop(*REQUEST_KEY), "response_id"
        )
        unmatched_df = requests_with_ids_df.where(col("response_id").isNull())
        # Force a sort-merge join: the planner underestimates compressed bodies and may broadcast.
        matched_df = requests_with_ids_df.join(
            responses_df.hint("merge"), "response_id"
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses do not raise."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpTransport:
    """Calls the weather service from the executors, at most `concurrency` requests at a time.

    Each task reads the API key from the environment variable named by `key_variable`, so it never
    appears in a plan, table or log. Timeouts, throttling and server errors are retried with
    exponential backoff. A request that still fails produces a row and does not affect the others.
    """

    key_variable: str | None = None
    concurrency: int = 8
    attempts: int = 3
    timeout_seconds: float = 10.0
    pause_seconds: float = 1.0
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        requests_with_ids_df = _select_request_columns(requests).withColumn(
            "response_id", _response_id()
        )
        repartitioned_df = requests_with_ids_df.repartition(
            self.concurrency, "response_id"
        )
        return repartitioned_df.mapInArrow(self._answer_batches, struct_of(RESPONSE))

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        api_key_param = ""
        if self.key_variable:
            api_key_param = "&" + urlencode(
                {_KEY_PARAMETER: os.environ[self.key_variable]}
            )
        schema = to_arrow_schema(struct_of(RESPONSE))
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                requests = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                responses = [
                    request | self._answer(request["url"] + api_key_param)
                    for request in requests
                ]
                yield pa.RecordBatch.from_pylist(responses, schema)

    def _answer(self, url: str) -> dict:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            start_time = time.monotonic()
            try:
                status, body = self.get(url, self.timeout_seconds)
            except (OSError, HTTPException, ValueError):
                # Discard the error message: it may contain the URL, which includes the API key.
                status, body = None, None
            if not _is_retryable(status):
                break
        return {
            "received_at": datetime.now(UTC).replace(tzinfo=None),
            "latency_ms": int((time.monotonic() - start_time) * 1000),
            "http_status": status,
            "body": body,
        }


def _response_id() -> Column:
    """Build a deterministic id from the request, so task retries produce the same ids.

    The high bits are a hash of the site. Landing keeps the smallest id per key, so the same site
    represents its zone every day. Three bits distinguish lookback days; the rest distinguish runs.
    """
    site_bits = shiftleft(xxhash64("req_lat", "req_lon"), 24)
    day_bits = shiftleft(pmod(floor_div("req_dt", DAY), 8), 21)
    return site_bits.bitwiseOR(day_bits).bitwiseOR(
        pmod(xxhash64(*REQUEST_KEY), 1 << 21)
    )


def _is_retryable(status: int | None) -> bool:
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def _select_request_columns(requests: DataFrame) -> DataFrame:
    renamed_df = requests.withColumnsRenamed(
        {"lat": "req_lat", "lon": "req_lon", "dt": "req_dt"}
    )
    return renamed_df.select(*REQUEST_KEY, "url")
