"""Series API source: takes a DataFrame of requests and returns classified responses or raw records."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from serieslake.functions.naming import request_url
from serieslake.functions.payloads import count_records, parse_payload_verbatim
from serieslake.operators.frames import evaluate_once
from serieslake.operators.latest import latest
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize
from serieslake.session import get_setting
from serieslake.sources.client import OK, Client, HttpClient

REQUEST_KEY = ["id_serie", "ano"]
CALL_ORDER = ["requested_at", "response_id"]
RESPONSE_COLUMNS = [*REQUEST_KEY, "requested_at", "status_code", "body"]
CALL_RESULT_SCHEMA = pa.schema(
    {
        "id_serie": pa.string(),
        "ano": pa.int32(),
        "requested_at": pa.timestamp("us"),
        "status_code": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)

# Possible request outcomes.
UNANSWERED = "sem_resposta"
FAILED = "erro"
CORRUPT = "corrompido"
EMPTY = "vazio"
GOOD = "gravado"


class Transport(Protocol):
    """Interface for fetching responses from the service."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return at most one row of `RESPONSE_COLUMNS` for each (id_serie, ano) in `requests`."""


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the latest logged response for each request."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        """Select the latest calls using only the key and ordering columns, then look up their bodies in the log."""
        calls = filter_by_requests(
            self.responses.select(*REQUEST_KEY, *CALL_ORDER), requests
        )
        latest_ids = materialize(
            latest(calls, REQUEST_KEY, CALL_ORDER).select("response_id")
        )
        return (
            lookup_join(self.responses, latest_ids, "response_id", "left_semi")
            .select(*RESPONSE_COLUMNS)
            .distinct()
        )


@dataclass(frozen=True)
class LiveTransport:
    """Sends the requests from the executors, at most `connections` at a time.

    If `call_log` is set, every call is appended to that Parquet directory, which the monitoring and repair jobs read.
    """

    base_url: str
    client: Client = HttpClient()
    connections: int = 16
    call_log: str | None = None

    @classmethod
    def configured(
        cls, spark: SparkSession, call_log: str | None = None
    ) -> "LiveTransport":
        """Create a transport from the `service.url` and `service.connections` settings."""
        base_url = get_setting(spark, "service.url")
        if not base_url:
            raise RuntimeError(
                "set SERIESLAKE_SERVICE_URL to the part of the service's address before the series code"
            )
        connections = int(get_setting(spark, "service.connections") or cls.connections)
        return cls(base_url, connections=connections, call_log=call_log)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch and materialize the responses, so a downstream failure cannot repeat a call or change its result."""
        calls = materialize(
            requests.select(*REQUEST_KEY)
            .distinct()
            .repartition(self.connections, *REQUEST_KEY)
            .withColumn("url", request_url(self.base_url, col("id_serie"), col("ano")))
            .mapInArrow(
                partial(_send_requests, self.client),
                from_arrow_schema(CALL_RESULT_SCHEMA, prefer_timestamp_ntz=True),
            )
            .withColumn("response_id", xxhash64(*REQUEST_KEY, "requested_at"))
        )
        if self.call_log:
            calls.write.mode("append").parquet(self.call_log)
        return calls.select(*RESPONSE_COLUMNS)


@dataclass(frozen=True)
class SeriesService:
    """Reads from the service through a transport. Series with the same `id_serie` share one call."""

    transport: Transport

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return each request with its response: `requested_at`, `status_code`, `body`, `record_count`, `outcome`."""
        responses = classify_responses(self.transport.answer(requests))
        return requests.join(responses, REQUEST_KEY, "left").fillna(
            {"outcome": UNANSWERED}
        )

    def records(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and response record, with position `pos` and raw strings `data` and `valor`."""
        responses = (
            self.transport.answer(requests).where(succeeded()).drop("status_code")
        )
        return (
            requests.join(responses, REQUEST_KEY)
            .select(
                *requests.columns,
                posexplode(parse_payload_verbatim(col("body"))).alias("pos", "record")
            )
            .select(*requests.columns, "pos", "record.*")
        )


def succeeded() -> Column:
    """Return whether the response has HTTP status 200; never null."""
    return col("status_code").eqNullSafe(OK)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `outcome` to each response, and `record_count` to successful responses with a valid payload."""
    with_counts = evaluate_once(
        responses, record_count=when(succeeded(), count_records(col("body")))
    )
    outcome = (
        when(~succeeded(), FAILED)
        .when(col("record_count").isNull(), CORRUPT)
        .when(col("record_count") == 0, EMPTY)
        .otherwise(GOOD)
    )
    return with_counts.withColumn("outcome", outcome)


def filter_by_requests(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the logged responses that match `requests`. Heavily polled series stay distributed to avoid skew."""
    return lookup_join(
        responses,
        materialize(requests.select(*REQUEST_KEY).distinct()),
        REQUEST_KEY,
        "left_semi",
    )


def get_valid_responses(responses: DataFrame, min_records: int = 1) -> DataFrame:
    """Return successful responses with a valid payload of at least `min_records`, with `record_count` and `body`."""
    valid_responses = classify_responses(responses.where(succeeded())).where(
        col("record_count") >= min_records
    )
    return valid_responses.select(*REQUEST_KEY, *CALL_ORDER, "record_count", "body")


def get_latest_valid_responses(
    responses: DataFrame, requests: DataFrame, min_records: int = 1
) -> DataFrame:
    """Return the latest valid response for each request, if any. Only bodies that match `requests` are parsed."""
    return latest(
        get_valid_responses(filter_by_requests(responses, requests), min_records),
        REQUEST_KEY,
        CALL_ORDER,
    )


def _send_requests(
    client: Client, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send requests sequentially, yielding each result immediately to avoid buffering response bodies."""
    for batch in batches:
        for request in batch.to_pylist():
            started_at = datetime.now(UTC)
            status, body = client(request["url"])
            elapsed_ms = (
                None
                if status is None
                else (datetime.now(UTC) - started_at) // timedelta(milliseconds=1)
            )
            row = {
                **request,
                "requested_at": started_at,
                "status_code": status,
                "elapsed_ms": elapsed_ms,
                "body": body,
            }
            yield pa.RecordBatch.from_pylist([row], CALL_RESULT_SCHEMA)
