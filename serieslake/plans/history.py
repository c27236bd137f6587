"""Point-in-time history: observation versions, historical silver snapshots, and revision statistics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    make_date,
    nullifzero,
    sequence,
    struct,
    year,
)

from serieslake.functions.times import month_index, day_start, year_and_month
from serieslake.operators.latest import aggregate_in_order
from serieslake.operators.ordered import run_length_encode
from serieslake.period import Period
from serieslake.plans.records import (
    DELIVERY_ORDER,
    OBSERVATION_KEY,
    filter_accepted,
    get_measurements,
    parse_records,
)
from serieslake.sources.registry import MONTH_END, filter_by_rule


def observation_versions(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each observation, with a validity interval and delivery count per version.

    A new version starts whenever the value differs from the previous delivery, even if it reverts to an earlier value.
    """
    # Adding zero normalizes -0.0 to 0.0.
    records = filter_accepted(parse_records(deliveries)).withColumn(
        "valor", col("valor") + 0.0
    )
    versions = run_length_encode(
        records, OBSERVATION_KEY, DELIVERY_ORDER, "valor", distinct=True
    )
    return versions.withColumnsRenamed(
        {
            "run_no": "version_no",
            "run_start": "valid_from",
            "next_start": "valid_to",
            "row_count": "deliveries",
        }
    )


def month_end_vintages(
    registry: DataFrame, deliveries: DataFrame, vintages: Period
) -> DataFrame:
    """Return snapshots of the month-end rates as of the start of each year in `vintages`.

    Records are pre-aggregated to one per series, month and first vintage that includes them, then forward-filled.
    """

    def aggregate_by_first_vintage(raw: DataFrame) -> DataFrame:
        first_vintage = greatest(year("received_at") + 1, lit(vintages.first_year))
        records = filter_accepted(parse_records(raw)).withColumns(
            {"month": month_index(col("data")), "since": first_vintage}
        )
        month_end_record = F.max(struct("data", *DELIVERY_ORDER, "valor")).alias(
            "closing"
        )
        return aggregate_in_order(
            records, ["since", "chave", "month"], month_end_record
        )

    before_cutoff = deliveries.filter(
        col("received_at") < day_start(date(vintages.last_year, 1, 1))
    )
    vintage_window = Window.partitionBy("chave", "month").orderBy("since")
    last_vintage = (
        lead("since", default=vintages.last_year + 1).over(vintage_window) - 1
    )
    return (
        filter_by_rule(
            before_cutoff, registry, MONTH_END, step=aggregate_by_first_vintage
        )
        .withColumns(
            {"closing": F.max("closing").over(vintage_window), "until": last_vintage}
        )
        .withColumn("year", explode(sequence("since", "until")))
        .select(
            make_date("year", lit(1), lit(1)).alias("vintage"),
            "chave",
            *year_and_month(),
            col("closing.valor").alias("valor_mensal"),
            col("closing.data").alias("source_date"),
        )
    )


def revision_statistics(deliveries: DataFrame, period: Period) -> DataFrame:
    """Summarize, per series, how often and by how much a date's latest value differs from its first published value."""
    delivery = struct(*DELIVERY_ORDER, "valor")
    revision = nullifzero(F.max(delivery)["valor"] - F.min(delivery)["valor"]).alias(
        "revision"
    )
    revisions = aggregate_in_order(
        get_measurements(deliveries, period), OBSERVATION_KEY, revision
    )
    return revisions.groupBy("chave").agg(
        count("*").alias("date_count"),
        count("revision").alias("revised_count"),
        avg("revision").alias("mean_revision"),
        avg(F.abs("revision")).alias("mean_abs_revision"),
        F.max(F.abs("revision")).alias("max_abs_revision"),
    )
