"""Monthly resampling rules: take the last value of each month, or pass every record through."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_date,
    max_by,
    month,
    row_number,
    trunc,
    when,
    year,
    zeroifnull,
)

from serieslake.functions.naming import indicator_tag
from serieslake.functions.times import month_index, year_and_month
from serieslake.operators.latest import latest
from serieslake.operators.skew import fits_broadcast
from serieslake.plans.documents import DOCUMENT_ORDER, rank_in_file
from serieslake.plans.records import (
    DELIVERY_ORDER,
    OBSERVATION_KEY,
    filter_accepted,
    parse_records,
)
from serieslake.sources.registry import (
    MONTH_END,
    PASS_THROUGH,
    has_known_rule,
    filter_by_rule,
)

MONTH_KEY = ["chave", "ano", "mes"]
MONTH_END_COLUMNS = ["ano", "mes", "valor_mensal", "indicador"]
PASS_THROUGH_COLUMNS = ["data", "valor_mensal", "indicador"]
RULE_COLUMNS = {MONTH_END: MONTH_END_COLUMNS, PASS_THROUGH: PASS_THROUGH_COLUMNS}


def get_month_end_records(
    records: DataFrame, tie_break_columns: Sequence[str]
) -> DataFrame:
    """Return the last record per series and month, with its date as `source_date`.

    `tie_break_columns` orders records with the same date. A null value is kept rather than forward-filled.
    """
    month_ends = latest(
        records.withColumn("month", month_index(col("data"))),
        ["chave", "month"],
        ["data", *tie_break_columns],
    )
    return month_ends.select(
        "chave",
        *year_and_month(),
        col("valor").alias("valor_mensal"),
        indicator_tag(),
        col("data").alias("source_date"),
        *tie_break_columns,
    )


def pass_through(records: DataFrame) -> DataFrame:
    """Convert each record to a silver row without aggregating or deduplicating."""
    return records.withColumnRenamed("valor", "valor_mensal").select(
        "*", indicator_tag()
    )


def get_document_month_ends(records: DataFrame) -> DataFrame:
    """Apply `get_month_end_records` to valid document records, after a per-file aggregation that needs no sort."""
    month_end_aggs = (
        max_by(name, rank_in_file()).alias(name) for name in ("data", "pos", "valor")
    )
    per_file = records.groupBy(
        "chave", "file_name", month_index(col("data")).alias("month")
    ).agg(*month_end_aggs)
    return get_month_end_records(per_file, DOCUMENT_ORDER)


def drop_superseded(entries: DataFrame) -> DataFrame:
    """Drop valid `parse_series_entries` records that are superseded by a later one in the same file and month.

    About 5% of a daily series remains. Invalid entries, empty files and pass-through records are all kept.
    """
    record_columns = ("data", "pos", "valor")
    should_deduplicate = col("reason").isNull() & ~col("regra").eqNullSafe(PASS_THROUGH)
    dedup_key = (
        when(should_deduplicate, month_index(col("data")))
        .otherwise(col("pos"))
        .alias("contest")
    )
    latest_aggs = (
        max_by(name, zeroifnull(rank_in_file())).alias(name) for name in record_columns
    )
    return (
        entries.groupBy(*entries.drop(*record_columns).columns, dedup_key)
        .agg(*latest_aggs)
        .select(*entries.columns)
    )


def apply_rules(records: DataFrame) -> DataFrame:
    """Build silver rows from valid document records, applying each series' rule from the `regra` column."""
    rule = col("regra")
    month_end_rows = get_document_month_ends(records.filter(rule == MONTH_END)).select(
        "chave", *MONTH_END_COLUMNS
    )
    pass_through_rows = pass_through(records.filter(rule == PASS_THROUGH)).select(
        "chave", *PASS_THROUGH_COLUMNS
    )
    return month_end_rows.unionByName(pass_through_rows, allowMissingColumns=True)


def delivered_month_ends(deliveries: DataFrame) -> DataFrame:
    """Parse raw deliveries and apply `get_month_end_records` to the valid ones."""
    return get_month_end_records(
        filter_accepted(parse_records(deliveries)), DELIVERY_ORDER
    )


def month_end_rates(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return `delivered_month_ends` for the series that use the month-end rule."""
    return filter_by_rule(deliveries, registry, MONTH_END, step=delivered_month_ends)


def silver_date() -> Column:
    """Return a record's long-form date: the first of the month for month-end series, otherwise its own date."""
    return when(col("regra") == MONTH_END, trunc("data", "month")).otherwise(
        col("data")
    )


def build_silver_rows(registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build long-form silver from the latest revisions: one row per series and `silver_date`, with source lineage."""
    records = filter_accepted(parse_records(deliveries))
    rules = registry.filter(has_known_rule()).select("chave", "regra")
    if not fits_broadcast(rules):
        # The join will shuffle by key, so deduplicate to one row per day first to avoid skew from polled series.
        records = latest(records, OBSERVATION_KEY, DELIVERY_ORDER)
    candidates = records.join(rules, "chave").withColumns(
        {"source_date": col("data"), "data": silver_date()}
    )
    return deduplicate_silver_rows(
        candidates.withColumnRenamed("valor", "valor_mensal")
    )


def deduplicate_silver_rows(rows: DataFrame) -> DataFrame:
    """Keep the long-form row with the latest `source_date` per series and date, breaking ties by latest delivery."""
    return latest(rows, OBSERVATION_KEY, ["source_date", *DELIVERY_ORDER])


def to_long_form(silver: DataFrame) -> DataFrame:
    """Convert silver to long form, with a single date column that aligns series across both rules."""
    long_form_date = coalesce("data", make_date("ano", "mes", lit(1)))
    return silver.select(
        "chave", "indicador", long_form_date.alias("data"), "valor_mensal"
    )


def from_long_form(rows: DataFrame) -> DataFrame:
    """Convert long-form rows with a `regra` column to the silver storage schema."""
    is_month_end_rule = col("regra") == MONTH_END
    return rows.select(
        "chave",
        when(is_month_end_rule, year("data")).alias("ano"),
        when(is_month_end_rule, month("data")).alias("mes"),
        when(~is_month_end_rule, col("data")).alias("data"),
        "valor_mensal",
        indicator_tag(),
    )


def preview(rows: DataFrame, count: int = 20) -> DataFrame:
    """Return the first `count` long-form rows of each series, numbered in date order."""
    row_no = row_number().over(Window.partitionBy("chave").orderBy("data"))
    return rows.select("chave", row_no.alias("row_no"), "data", "valor_mensal").filter(
        col("row_no") <= count
    )
