"""Incremental table updates from new deliveries. Updates are idempotent and tolerate out-of-order batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from serieslake.lake import Lake
from serieslake.operators.diff import INSERT, UPDATE, compare
from serieslake.plans.records import (
    OBSERVATION_KEY,
    filter_accepted,
    filter_rejected,
    parse_records,
    with_arrival_date,
)
from serieslake.plans.rules import deduplicate_silver_rows, build_silver_rows

# Values of `change_type` for a silver merge.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def route_deliveries(deliveries: DataFrame, lake: Lake) -> None:
    """Idempotently add valid deliveries to the accepted records and quarantine the rest as raw text with a reason."""
    lake.accepted_records.add(
        filter_accepted(parse_records(with_arrival_date(deliveries)))
    )
    quarantine_rejects(deliveries, lake)


def quarantine_rejects(deliveries: DataFrame, lake: Lake) -> None:
    """Quarantine invalid deliveries, skipping any that are already quarantined."""
    lake.rejected_records.add(
        filter_rejected(parse_records(with_arrival_date(deliveries)))
    )


def upsert_observations(deliveries: DataFrame, lake: Lake) -> None:
    """Upsert valid deliveries into the current observations. An older record never overwrites a newer one."""
    received_at = col("received_at")
    lake.observations.merge(
        filter_accepted(parse_records(deliveries)).withColumns(
            {"first_seen_at": received_at, "updated_at": received_at}
        )
    )


def merge_into_silver(
    registry: DataFrame, deliveries: DataFrame, lake: Lake
) -> DataFrame:
    """Merge deliveries into `traced_silver` and return the affected rows with their `change_type`.

    The table always matches a full rebuild: a late-arriving record for an earlier date never overwrites a later one.
    """
    target = lake.traced_silver.read()
    increment = lake.traced_silver.merge(build_silver_rows(registry, deliveries))
    existing_rows = target.join(increment, OBSERVATION_KEY, "left_semi")
    operation = col("operation")
    change_type = (
        when(operation == INSERT, INSERTED)
        .when(operation == UPDATE, UPDATED)
        .otherwise(UNCHANGED)
    )
    return compare(
        existing_rows,
        deduplicate_silver_rows(existing_rows.unionByName(increment)),
        OBSERVATION_KEY,
        "valor_mensal",
    ).select(
        *OBSERVATION_KEY,
        col("new_value").alias("valor_mensal"),
        change_type.alias("change_type")
    )
