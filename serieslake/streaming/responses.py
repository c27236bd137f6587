"""Streaming jobs that consume API responses."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, struct, when, window

from serieslake.functions.times import seconds_between
from serieslake.lake import Lake
from serieslake.operators.latest import get_earliest_per_key, latest
from serieslake.operators.ordered import as_of_join_forward
from serieslake.operators.skew import deduplicate_stream
from serieslake.period import Period
from serieslake.plans.requests import series_years
from serieslake.scratch import materialize
from serieslake.sources.service import (
    CALL_ORDER,
    CORRUPT,
    FAILED,
    GOOD,
    REQUEST_KEY,
    filter_by_requests,
    succeeded,
    classify_responses,
)
from serieslake.sources.tables import RESPONSE_SCHEMA
from serieslake.streaming.job import StreamJob

CALL_SCHEMA = "response_id bigint, id_serie string, ano int, requested_at timestamp_ntz"
RECOVERY_WINDOW = timedelta(hours=24)


class BronzeLanding(StreamJob):
    """Keeps the latest valid payload per series and year in bronze, and logs failed and corrupt responses.

    A metadata-only ledger tracks the current response for each series and year, so a batch writes only updated files.
    """

    name = "bronze_landing"
    input_schema = RESPONSE_SCHEMA

    def __init__(self, lake: Lake, registry: DataFrame, period: Period):
        super().__init__(lake)
        self.years = series_years(registry, period)
        ledger_schema = (
            f"chave string, file_name string, {CALL_SCHEMA}, record_count bigint"
        )
        keys = ["file_name", "chave"]
        self.ledger = lake.merged(
            "landing_ledger",
            ledger_schema,
            keys,
            partial(latest, keys=keys, order=CALL_ORDER),
        )
        self.problems = lake.log(
            "reports/bad_answers", f"{CALL_SCHEMA}, status_code int, outcome string"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = materialize(classify_responses(batch_df), self.spark)
        self.problems.append(
            responses.filter(col("outcome").isin(FAILED, CORRUPT))
            .drop("body")
            .distinct(),
            batch_id,
        )
        latest_valid = latest(
            responses.filter(col("outcome") == GOOD), REQUEST_KEY, CALL_ORDER
        )
        updates = materialize(latest_valid.join(self.years, REQUEST_KEY))
        self.ledger.merge(updates)
        file_owners = get_earliest_per_key(
            self.ledger.read().join(updates, "file_name", "left_semi"),
            ["file_name"],
            ["chave"],
        )
        self.lake.bronze.land(
            updates.join(file_owners, ["chave", "response_id"], "left_semi")
        )

    def result(self) -> DataFrame:
        return self.ledger.read().select(
            "chave", "ano", "response_id", "requested_at", "record_count"
        )


class FetchHealth(StreamJob):
    """Computes call counts, error counts and latency over a one-hour sliding window."""

    name = "fetch_health"
    input_schema = RESPONSE_SCHEMA
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.windows = lake.log(
            "fetch_health",
            "window_start timestamp_ntz, call_count bigint, error_count bigint, unanswered_count bigint, "
            "mean_elapsed_ms double, max_elapsed_ms int",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(
                stream.select(
                    "response_id", "requested_at", "status_code", "elapsed_ms"
                ),
                ["response_id"],
            )
            .groupBy(window("requested_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("call_count"),
                count_if(~succeeded()).alias("error_count"),
                count_if(col("status_code").isNull()).alias("unanswered_count"),
                avg("elapsed_ms").alias("mean_elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.current(["window_start"])


class FailureRecovery(StreamJob):
    """Maintains a table of failed calls, each with its first successful retry within 24 hours, if any.

    A failure and its retry can arrive out of order, so every call is logged. Each batch reprocesses the logged calls
    for its request keys on the same and adjacent days. A late call adds only three days to the scan, not the whole
    date range in between.
    """

    name = "failure_recovery"
    input_schema = RESPONSE_SCHEMA

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.calls = lake.daily(
            "calls", f"{CALL_SCHEMA}, succeeded boolean", "response_id", "requested_on"
        )
        failure_schema = (
            f"{CALL_SCHEMA}, recovered_at timestamp_ntz, recovery_id bigint"
        )
        self.failures = lake.merged(
            "failures", failure_schema, CALL_ORDER, _first_recoveries
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        call_date = col("requested_at").cast("date")
        return stream.select(
            *REQUEST_KEY,
            *CALL_ORDER,
            succeeded().alias("succeeded"),
            call_date.alias("requested_on"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_calls = materialize(batch_df, self.spark)
        self.calls.add(new_calls)
        self.failures.merge(
            match_recoveries(
                filter_by_requests(
                    self.calls.around(new_calls, RECOVERY_WINDOW.days), new_calls
                )
            )
        )

    def result(self) -> DataFrame:
        wait_seconds = floor(
            seconds_between(col("requested_at"), col("recovered_at"))
        ).cast("long")
        return (
            self.failures.read()
            .withColumn("wait_seconds", wait_seconds)
            .drop("recovered_at")
        )


def match_recoveries(calls: DataFrame) -> DataFrame:
    """Return failed calls with `recovered_at` and `recovery_id` of the first successful retry in `RECOVERY_WINDOW`."""
    retry = struct(
        col("requested_at").alias("recovered_at"),
        col("response_id").alias("recovery_id"),
    )
    successes = calls.filter("succeeded").withColumn("retry", retry)
    matched = as_of_join_forward(
        calls.filter(~col("succeeded")), successes, REQUEST_KEY, "requested_at", "retry"
    )
    in_window = col("retry.recovered_at") <= col("requested_at") + RECOVERY_WINDOW
    return matched.withColumn("retry", when(in_window, col("retry"))).select(
        *REQUEST_KEY, *CALL_ORDER, "retry.*"
    )


def _first_recoveries(failures: DataFrame) -> DataFrame:
    retry = when(col("recovery_id").isNotNull(), struct("recovered_at", "recovery_id"))
    group_keys = [*CALL_ORDER, *REQUEST_KEY]
    return (
        failures.groupBy(*group_keys)
        .agg(F.min(retry).alias("retry"))
        .select(*group_keys, "retry.*")
    )
