"""Analyze the service response log for schema drift, outages and redundant requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    octet_length,
    session_window,
    sha2,
    struct,
    unhex,
    when,
)

from serieslake.functions.payloads import RECORD_SCHEMA, field_types
from serieslake.functions.times import hour_start
from serieslake.sources.client import MIN_SERVER_ERROR_STATUS, TOO_MANY_REQUESTS
from serieslake.sources.service import REQUEST_KEY, get_valid_responses, succeeded

FIELD_KEY = ["field_name", "json_type"]


def field_inventory(responses: DataFrame) -> DataFrame:
    """List every field and JSON type in valid responses, marking those that match the declared schema as `expected`.

    Counts are divided by each response's number of copies, which avoids shuffling the bodies to deduplicate them.
    """
    copy_counts = responses.groupBy("response_id").agg(count("*").alias("copies"))
    response_columns = ["response_id", "id_serie", "requested_at"]
    fields = get_valid_responses(responses).select(
        *response_columns, inline(field_types(col("body")))
    )
    field_counts = fields.groupBy(*response_columns, *FIELD_KEY).count()
    expected = col("field_name").isin(RECORD_SCHEMA.names) & col("json_type").isin(
        "string", "null"
    )
    return (
        field_counts.join(copy_counts, "response_id")
        .groupBy(*FIELD_KEY)
        .agg(
            F.sum(expr("count DIV copies")).alias("record_count"),
            count_distinct("id_serie").alias("series_count"),
            F.min("requested_at").alias("first_seen_at"),
            F.max("requested_at").alias("last_seen_at"),
        )
        .withColumn("expected", expected)
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find periods of consecutive clock hours in which most calls got no response, a rate limit or a server error."""
    status = col("status_code")
    failed = (
        status.isNull()
        | (status == TOO_MANY_REQUESTS)
        | (status >= MIN_SERVER_ERROR_STATUS)
    )
    hour = hour_start(col("requested_at"))
    calls = responses.select(
        "response_id", *REQUEST_KEY, hour.alias("hour"), failed.alias("failed")
    ).distinct()
    outage_hours = (
        calls.groupBy("hour")
        .agg((2 * count_if("failed") > count("*")).alias("down"))
        .filter("down")
    )
    # The session window processes at most one row per clock hour, regardless of call volume.
    outage_by_hour = (
        outage_hours.groupBy(session_window("hour", "1 hour").alias("run"))
        .agg(collect_list("hour").alias("hours"))
        .select("run.start", "run.end", explode("hours"))
        .toDF("started_at", "ended_at", "hour")
    )
    return (
        calls.join(outage_by_hour, "hour")
        .groupBy("started_at", "ended_at")
        .agg(
            count("*").alias("call_count"),
            count_if("failed").alias("failure_count"),
            count_distinct(when(col("failed"), struct(*REQUEST_KEY))).alias(
                "requests_hit"
            ),
        )
    )


def find_duplicate_responses(responses: DataFrame) -> DataFrame:
    """Find requests that returned the same body more than once, and total the redundant calls and bytes.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    digests = responses.filter(succeeded() & col("body").isNotNull()).select(
        "response_id",
        *REQUEST_KEY,
        unhex(sha2("body", 256)).alias("digest"),
        octet_length("body").alias("bytes")
    )
    duplicate_count = col("count") - 1
    return (
        digests.distinct()
        .groupBy(*REQUEST_KEY, "digest", "bytes")
        .count()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.sum("count").alias("answered_calls"),
            F.sum(duplicate_count).alias("redundant_calls"),
            F.sum(duplicate_count * col("bytes")).alias("redundant_bytes"),
        )
        .filter(col("redundant_calls") > 0)
    )
