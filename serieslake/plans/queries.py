"""Batch job entry points that run on a directory of input tables.

Jobs that write data use a fresh lake with bronze seeded from the `bronze_files` table, and replay logged responses
instead of calling the service. Serving jobs use the configured database, falling back to an embedded one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from serieslake.functions.fields import finite_or_null
from serieslake.functions.naming import DOCUMENT_SUFFIX
from serieslake.functions.payloads import count_records
from serieslake.lake import Lake
from serieslake.operators.frames import split_by_time
from serieslake.period import LOAD_PERIOD, Period
from serieslake.plans import (
    corrections,
    export,
    history,
    incremental,
    requests,
    rules,
    upkeep,
)
from serieslake.plans.documents import (
    explode_document_records,
    parse_series_entries,
    filter_valid_entries,
)
from serieslake.plans.records import (
    OBSERVATION_KEY,
    filter_accepted,
    filter_rejected,
    parse_records,
)
from serieslake.scratch import materialize, new_scratch_path
from serieslake.sinks.files import write_files
from serieslake.sources.folder import read_folder
from serieslake.sources.registry import (
    HEADLINE_PRICES,
    MONTH_END,
    PASS_THROUGH,
    has_known_rule,
)
from serieslake.sources.service import (
    LiveTransport,
    RecordedTransport,
    SeriesService,
    classify_responses,
)
from serieslake.sources.tables import Tables

EXAMPLE_BASE_URL = "https://series.example/serie/"
DRILL_STOP_YEAR = 2021


def request_windows(
    spark: SparkSession,
    data_dir: str,
    base_url: str = EXAMPLE_BASE_URL,
    period: Period = LOAD_PERIOD,
) -> DataFrame:
    """List the date range, URL and target file of every request in a full load."""
    return requests.request_plan(Tables(spark, data_dir).registry, period, base_url)


def load_gap(
    spark: SparkSession,
    data_dir: str,
    reopen_from: int = LOAD_PERIOD.last_year,
    period: Period = LOAD_PERIOD,
) -> DataFrame:
    """List the missing and reopened years that the next run must fetch."""
    tables = Tables(spark, data_dir)
    years = requests.year_status(tables.registry, tables.files, period, reopen_from)
    return years.dropna(subset="reason").select(
        "chave", "ano", "id_serie", "reason", "landed_at"
    )


def series_source_scan(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Read raw records from the service for all registered series and years."""
    tables = Tables(spark, data_dir)
    records = _recorded_service(tables).records(
        requests.series_years(tables.registry, period)
    )
    return records.select("chave", "ano", "pos", "data", "valor")


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response and count its records, so failed fetches do not go unnoticed."""
    responses = classify_responses(Tables(spark, data_dir).responses)
    return responses.select(
        "response_id", "id_serie", "ano", "status_code", "outcome", "record_count"
    ).distinct()


def open_year_refresh(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Refresh the bronze files that were landed before their year ended."""
    tables = Tables(spark, data_dir)
    return upkeep.refresh_open_years(
        tables.registry,
        tables.responses,
        Lake.fresh(spark, tables.files).bronze,
        period,
    )


def bronze_repair(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Quarantine and re-ingest truncated or corrupt yearly files."""
    tables = Tables(spark, data_dir)
    return upkeep.repair_year_files(
        tables.registry,
        tables.responses,
        Lake.fresh(spark, tables.files).bronze,
        period,
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the yearly documents into a few large files per year and return file and record counts."""
    return upkeep.compact_documents(Lake.fresh(spark, Tables(spark, data_dir).files))


def bronze_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze files to a scratch directory and read their records, keeping each file name and position."""
    scratch_dir = new_scratch_path(spark, "documents")
    write_files(Tables(spark, data_dir).files, scratch_dir)
    return (
        explode_document_records(
            read_folder(spark, scratch_dir, suffix=DOCUMENT_SUFFIX), verbatim=True
        )
        .filter(col("corrupt") & (col("content") != "") | col("pos").isNotNull())
        .fillna({"pos": -1})
        .select("file_name", "pos", "data", "valor", "corrupt")
    )


def bronze_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw deliveries as JSON Lines, partitioned by arrival year, and read them back."""
    lake = Lake.fresh(spark)
    upkeep.export_lines(Tables(spark, data_dir).records, lake)
    return lake.bronze_lines.read()


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivery into typed columns, setting malformed fields to null."""
    return parse_records(Tables(spark, data_dir).records).select(
        "record_id",
        "chave",
        "data",
        year("data").alias("ano"),
        month("data").alias("mes"),
        "valor",
        col("reason").isNull().alias("is_valid"),
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route deliveries to the accepted and rejected tables and return the quarantined records."""
    lake = Lake.fresh(spark)
    incremental.route_deliveries(Tables(spark, data_dir).records, lake)
    return lake.rejected_records.read().drop("received_on")


def quarantine_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected deliveries that have fixable formatting errors, with their corrected date and value."""
    rejected = filter_rejected(
        parse_records(Tables(spark, data_dir).records)
    ).distinct()
    return filter_accepted(
        parse_records(corrections.apply_corrections(rejected))
    ).select("record_id", "chave", "delivered_data", "delivered_valor", "data", "valor")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix formatting errors in quarantined records, replay them into silver, and return the changed rows."""
    tables = Tables(spark, data_dir)
    lake = Lake.fresh(spark)
    incremental.quarantine_rejects(tables.records, lake)
    incremental.merge_into_silver(tables.registry, tables.records, lake)
    return corrections.replay_quarantine(tables.registry, lake)


def document_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrupt files and invalid records a silver load would skip, with their series, file and position."""
    tables = Tables(spark, data_dir)
    rejected = filter_rejected(parse_series_entries(tables.registry, tables.files))
    return rejected.select("chave", "file_name", "pos", "data", "valor", "reason")


def silver_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first `count` silver rows of each series for manual inspection."""
    tables = Tables(spark, data_dir)
    return rules.preview(
        rules.build_silver_rows(tables.registry, tables.records), count
    )


def observation_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, ...] = (date(2025, 1, 1), date(2026, 1, 1)),
) -> DataFrame:
    """Upsert the deliveries into the current observations table in batches and return the table."""
    lake = Lake.fresh(spark)
    for batch in split_by_time(Tables(spark, data_dir).records, "received_at", cutoffs):
        incremental.upsert_observations(batch, lake)
    return lake.observations.read()


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 7, 1)
) -> DataFrame:
    """Load silver as of `cutoff`, merge the later deliveries, and label each row with its `change_type`."""
    tables = Tables(spark, data_dir)
    lake = Lake.fresh(spark)
    initial_batch, incremental_batch = split_by_time(
        tables.records, "received_at", [cutoff]
    )
    incremental.merge_into_silver(tables.registry, initial_batch, lake)
    affected_rows = materialize(
        incremental.merge_into_silver(tables.registry, incremental_batch, lake).drop(
            "valor_mensal"
        )
    )
    silver = lake.traced_silver.read().select(*OBSERVATION_KEY, "valor_mensal")
    return silver.join(affected_rows, OBSERVATION_KEY, "left").fillna(
        {"change_type": incremental.UNCHANGED}
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every observation version and its validity interval to the revisions table and return the table."""
    table = Lake.fresh(spark).revisions
    table.overwrite(history.observation_versions(Tables(spark, data_dir).records))
    return table.read()


def silver_vintages(
    spark: SparkSession, data_dir: str, vintages: Period = Period(2016, 2026)
) -> DataFrame:
    """Reconstruct the month-end rates as of the start of each year, for audits and backtests."""
    tables = Tables(spark, data_dir)
    return history.month_end_vintages(tables.registry, tables.records, vintages)


def revision_summary(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Summarize the frequency and magnitude of revisions to each series' first published values."""
    return history.revision_statistics(Tables(spark, data_dir).records, period)


def _recorded_service(tables: Tables) -> SeriesService:
    return SeriesService(RecordedTransport(tables.responses))
