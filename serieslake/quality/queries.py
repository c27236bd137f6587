"""Entry points for running the data quality reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from serieslake.period import LOAD_PERIOD, Period
from serieslake.plans.records import observations
from serieslake.quality import bronze, coverage, registry, service, values
from serieslake.sources.tables import Tables


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry entries with an unknown rule, a duplicate ID or target table, or an overlapping file prefix."""
    return registry.find_registry_problems(Tables(spark, data_dir).registry)


def rule_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose rule does not match their publication frequency."""
    tables = Tables(spark, data_dir)
    return registry.find_mismatched_rules(tables.registry, tables.records)


def unregistered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered keys missing from the registry, each with its likely registered match."""
    tables = Tables(spark, data_dir)
    return registry.find_unknown_keys(tables.registry, tables.records)


def bronze_folder_audit(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Classify every bronze file as ignored, orphaned, shared, stray or regular, and validate its content."""
    tables = Tables(spark, data_dir)
    return bronze.audit_files(tables.registry, tables.files, period)


def source_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """List the dates on which a yearly bronze file differs from the latest valid service response."""
    tables = Tables(spark, data_dir)
    return bronze.reconcile(tables.registry, tables.files, tables.responses, period)


def channel_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' yearly files with its individual deliveries, before either is treated as authoritative."""
    tables = Tables(spark, data_dir)
    return bronze.compare_files_to_deliveries(
        tables.registry, tables.files, tables.records
    )


def month_end_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-end rates that depend on whether records are processed in date order or file order."""
    tables = Tables(spark, data_dir)
    return bronze.find_order_sensitive_months(tables.registry, tables.files)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in service payloads, including those the declared schema drops."""
    return service.field_inventory(Tables(spark, data_dir).responses)


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service outages and count the requests affected by each."""
    return service.find_outages(Tables(spark, data_dir).responses)


def redundant_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series and years that were fetched repeatedly with identical responses."""
    return service.find_duplicate_responses(Tables(spark, data_dir).responses)


def series_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' deliveries: volume, duplicates, malformed fields, coverage and value range."""
    tables = Tables(spark, data_dir)
    return values.profile_deliveries(tables.registry, tables.records)


def value_outliers(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Flag outliers within each series, such as values with a misplaced decimal point."""
    return values.find_outliers(observations(Tables(spark, data_dir).records, period))


def calendar_gaps(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Find consecutive business days or months for which a series has no valid value."""
    tables = Tables(spark, data_dir)
    return coverage.find_gaps(tables.registry, tables.records, tables.holidays, period)


def month_completeness(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Report each month's coverage and whether its month-end rate comes from the last business day."""
    tables = Tables(spark, data_dir)
    return coverage.month_coverage(
        tables.registry, tables.records, tables.holidays, period
    )


def series_freshness(
    spark: SparkSession, data_dir: str, report_day: date = date(2026, 8, 19)
) -> DataFrame:
    """Report which registered series are up to date, overdue, retired or were never delivered."""
    tables = Tables(spark, data_dir)
    return coverage.check_freshness(
        tables.registry, tables.records, tables.links, report_day
    )


def release_calendar(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Estimate the next monthly release of each price series, to avoid polling too early."""
    tables = Tables(spark, data_dir)
    return coverage.estimate_next_releases(tables.registry, tables.records, period)
