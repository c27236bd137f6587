"""CLI command implementations. Each command's docstring is also its help text."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from serieslake.catalog import QUERIES
from serieslake.lake import Lake
from serieslake.period import Period
from serieslake.plans import corrections, incremental, upkeep
from serieslake.plans.export import export_silver
from serieslake.plans.gates import not_written, readiness, require_group, require_none
from serieslake.plans.landing import land_missing_years
from serieslake.plans.load import (
    BY_GROUP,
    BY_SERIES,
    LoadReport,
    reload_series,
    run_increment,
    run_load,
    serve_released,
)
from serieslake.plans.rules import RULE_COLUMNS
from serieslake.plans.serving import ServingTarget
from serieslake.plans.silver import (
    last_outcomes,
    rebuild_from_documents,
    update_from_documents,
)
from serieslake.scratch import scratch_scope
from serieslake.sinks.database import Database
from serieslake.sinks.versions import VersionLog
from serieslake.sources.folder import DOCUMENT_SCHEMA
from serieslake.sources.registry import has_known_rule, read_registry
from serieslake.sources.service import LiveTransport, RecordedTransport, SeriesService
from serieslake.sources.tables import DELIVERY_SCHEMA, RESPONSE_SCHEMA
from serieslake.streaming.documents import FilesToSilver
from serieslake.streaming.job import StreamJob
from serieslake.streaming.records import MonthEndServing, RecordIntake, RevisionAlerts
from serieslake.streaming.responses import BronzeLanding, FailureRecovery, FetchHealth

GATES = {"group": BY_GROUP, "series": BY_SERIES}


@dataclass(frozen=True)
class Run:
    """Resources built from the options and settings of one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.options.registry)

    @property
    def period(self) -> Period:
        return Period(self.options.first_year, self.options.last_year)

    @property
    def lake(self) -> Lake:
        archive_df = self.options.archive and self.spark.read.schema(
            DOCUMENT_SCHEMA
        ).parquet(self.options.archive)
        return Lake(self.spark, self.options.lake, archive_df, self.options.bronze)

    @property
    def responses(self) -> DataFrame:
        if not self.options.responses:
            return self.spark.createDataFrame([], RESPONSE_SCHEMA)
        return self.spark.read.schema(RESPONSE_SCHEMA).parquet(self.options.responses)

    @property
    def service(self) -> SeriesService:
        if self.options.responses:
            return SeriesService(RecordedTransport(self.responses))
        return SeriesService(
            LiveTransport.configured(self.spark, call_log=self.lake.path("call_log"))
        )

    @property
    def database(self) -> Database:
        if database := Database.configured(self.spark):
            return database
        raise RuntimeError("set SERIESLAKE_JDBC_URL to the database to serve from")

    @property
    def target(self) -> ServingTarget:
        return ServingTarget(self.database, by_name=self.options.views)

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.options.every}
            if self.options.every
            else {"availableNow": True}
        )


STREAM_JOBS: dict[str, Callable[[Run], StreamJob]] = {
    BronzeLanding.name: lambda run: BronzeLanding(run.lake, run.registry, run.period),
    FetchHealth.name: lambda run: FetchHealth(run.lake),
    FailureRecovery.name: lambda run: FailureRecovery(run.lake),
    FilesToSilver.name: lambda run: FilesToSilver(run.lake, run.registry),
    RecordIntake.name: lambda run: RecordIntake(run.lake, run.registry),
    MonthEndServing.name: lambda run: MonthEndServing(
        run.lake, run.registry, run.database
    ),
    RevisionAlerts.name: lambda run: RevisionAlerts(run.lake, run.period),
}


def load(run: Run) -> None:
    """Run the bronze, silver and serving stages in order."""
    kwargs = {
        "gate": GATES[run.options.gate],
        "strict": run.options.strict,
        "reopen_from": run.options.reopen_from,
    }
    _finalize_report(
        run_load(run.registry, run.service, run.lake, run.target, run.period, **kwargs)
    )


def update(run: Run) -> None:
    """Fetch missing years and the open year, then rebuild and serve only the series whose files changed."""
    kwargs = {
        "gate": GATES[run.options.gate],
        "reopen_from": run.options.reopen_from or run.period.last_year,
    }
    _finalize_report(
        run_increment(
            run.registry, run.service, run.lake, run.target, run.period, **kwargs
        )
    )


def bronze(run: Run) -> None:
    """Fetch and ingest the years missing from bronze."""
    outcomes = land_missing_years(
        run.registry, run.service, run.lake.bronze, run.period, run.options.reopen_from
    )
    _show_counts(run.lake.keep("reports/bronze", outcomes), "outcome")


def silver(run: Run) -> None:
    """Rebuild silver from bronze, and fail unless every series was written."""
    report = rebuild_from_documents(run.registry, run.lake, run.options.strict)
    _show_counts(report, "outcome")
    require_none(not_written(report), "serving")


def serve(run: Run) -> None:
    """Load silver data that passes the quality gate into the database, and fail if any series was blocked."""
    registry = run.registry
    gate = GATES[run.options.gate]
    _, failures = serve_released(
        registry, last_outcomes(registry, run.lake), run.lake, run.target, gate
    )
    require_none(failures, "serving")


def export(run: Run) -> None:
    """Export all current silver data as plain Parquet to export/silver in the lake."""
    export_silver(run.lake)


def check(run: Run) -> None:
    """Check that every series in a group has input and a known rule; otherwise save the failing series and fail."""
    readiness_df = readiness(
        run.registry, run.lake.bronze.documents(), run.responses, run.period
    )
    require_group(
        readiness_df, run.options.group, run.lake, strict=bool(run.options.responses)
    )


def show(run: Run) -> None:
    """Show one series' silver rows with the columns for its rule, or write them to a separate Parquet directory."""
    entry = run.registry.filter(
        (col("chave") == run.options.key) & has_known_rule()
    ).first()
    if entry is None:
        raise SystemExit(f"{run.options.key} is unregistered or follows no known rule")
    series_df = run.lake.silver.lookup(entry.chave).orderBy("ano", "mes", "data")
    _write_or_show(series_df.select(*RULE_COLUMNS[entry.regra]), run.options.output)


def reload(run: Run) -> None:
    """Reload one series from bronze into the database without affecting other series."""
    if not reload_series(run.registry, run.options.key, run.lake, run.target):
        raise SystemExit(
            f"{run.options.key} is unregistered, has no files or follows no known rule"
        )


def merge(run: Run) -> None:
    """Ingest a batch of deliveries: quarantine invalid ones and upsert the rest into observations and traced silver."""
    deliveries = run.spark.read.schema(DELIVERY_SCHEMA).parquet(run.options.deliveries)
    incremental.route_deliveries(deliveries, run.lake)
    incremental.upsert_observations(deliveries, run.lake)
    _show_counts(
        incremental.merge_into_silver(run.registry, deliveries, run.lake), "change_type"
    )


def replay(run: Run) -> None:
    """Correct misformatted deliveries in quarantine and merge them into traced silver."""
    _show_counts(
        run.lake.keep(
            "reports/replay", corrections.replay_quarantine(run.registry, run.lake)
        ),
        "change_type",
    )


def refresh(run: Run) -> None:
    """Replace files ingested before their year ended with newer logged responses."""
    if not run.options.responses:
        raise SystemExit(
            "refresh needs --responses; to ask the service itself, use bronze with --reopen-from"
        )
    report = upkeep.refresh_open_years(
        run.registry, run.responses, run.lake.bronze, run.period
    )
    _show_counts(
        run.lake.keep("reports/refresh", report).dropna(subset="response_id"), "ano"
    )


def repair(run: Run) -> None:
    """Quarantine corrupt yearly files and restore them from logged responses; the next load fetches the rest."""
    report = upkeep.repair_year_files(
        run.registry, run.responses, run.lake.bronze, run.period
    )
    _show_counts(run.lake.keep("reports/repair", report), "damage", "repaired")


def compact(run: Run) -> None:
    """Copy the records of the yearly documents into a few large files per year."""
    run.lake.keep("reports/compaction", upkeep.compact_documents(run.lake)).orderBy(
        "ano"
    ).show()


def archive(run: Run) -> None:
    """Archive all of bronze to a new Parquet table, so later runs can start from it with an empty directory."""
    run.lake.bronze.documents().hint("rebalance").write.parquet(run.options.destination)


def superseded(run: Run) -> None:
    """List the table directories that can be deleted once no reader is using an older version."""
    for folder in VersionLog(run.spark, run.options.table).superseded_folders():
        print(folder)


def stream(run: Run) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    job = STREAM_JOBS[run.options.job](run)
    job.start(job.read_inbox(run.options.inbox), **run.trigger).awaitTermination()


def watch(run: Run) -> None:
    """Rebuild silver for series whose bronze files were added, modified or deleted."""

    def update_silver(*_: object) -> None:
        with scratch_scope():
            _show_counts(update_from_documents(run.registry, run.lake), "outcome")

    update_silver()
    if run.options.every:
        rate_stream = run.spark.readStream.format("rate").load()
        rate_stream.writeStream.foreachBatch(update_silver).trigger(
            **run.trigger
        ).start().awaitTermination()


def query(run: Run) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(
        QUERIES[run.options.name](run.spark, run.options.data_dir), run.options.output
    )


def _finalize_report(report: LoadReport) -> None:
    _show_counts(report.requests, "outcome")
    _show_counts(report.series, "outcome", "released")
    report.require_all_served()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.printSchema()
        df.show(truncate=False)


def _show_counts(report: DataFrame, *columns: str) -> None:
    report.groupBy(*columns).count().orderBy(*columns).show()
