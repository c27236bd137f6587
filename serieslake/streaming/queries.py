"""Entry points that run the streaming jobs on a directory of input tables.

Each replays its full input table into a new lake. The input is split at the dates in `pauses`, where the job stops and
restarts from its checkpoint.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from serieslake.lake import Lake
from serieslake.operators.frames import split_by_time
from serieslake.period import LOAD_PERIOD
from serieslake.scratch import materialize
from serieslake.sources.tables import Tables
from serieslake.streaming.documents import FilesToSilver
from serieslake.streaming.responses import BronzeLanding, FailureRecovery, FetchHealth

PAUSES = (date(2026, 1, 1),)


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, pauses: Sequence[date] = PAUSES
) -> DataFrame:
    """Ingest responses as they arrive, keeping the latest valid payload per series and year in bronze."""
    tables = Tables(spark, data_dir)
    job = BronzeLanding(Lake.fresh(spark), tables.registry, LOAD_PERIOD)
    return job.replay(split_by_time(tables.responses, "requested_at", pauses))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, pauses: Sequence[date] = PAUSES
) -> DataFrame:
    """Compute API call counts, error counts and latency over a one-hour sliding window."""
    responses = Tables(spark, data_dir).responses.drop("body")
    return FetchHealth(Lake.fresh(spark)).replay(
        split_by_time(responses, "requested_at", pauses)
    )


def stream_failure_recovery(
    spark: SparkSession, data_dir: str, pauses: Sequence[date] = PAUSES
) -> DataFrame:
    """Match each failed call to its first successful retry, leaving unmatched failures unresolved."""
    responses = Tables(spark, data_dir).responses.drop("body")
    return FailureRecovery(Lake.fresh(spark)).replay(
        split_by_time(responses, "requested_at", pauses)
    )


def stream_files_to_silver(
    spark: SparkSession, data_dir: str, pauses: Sequence[date] = PAUSES
) -> DataFrame:
    """Update silver incrementally as bronze files arrive, reading each file only once."""
    tables = Tables(spark, data_dir)
    return FilesToSilver(Lake.fresh(spark), tables.registry).replay(
        split_by_time(tables.files, "modified_at", pauses)
    )
