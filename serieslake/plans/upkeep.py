"""Bronze maintenance: refresh stale files, repair corrupt ones, compact documents, and export JSON Lines."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
    year,
    zeroifnull,
)

from serieslake.functions.naming import document_year
from serieslake.functions.payloads import count_records, parse_payload_verbatim
from serieslake.lake import Lake
from serieslake.operators.frames import evaluate_once
from serieslake.period import Period
from serieslake.plans.documents import explode_document_records
from serieslake.plans.requests import landed_years
from serieslake.scratch import materialize
from serieslake.sinks.bronze import BronzeStore
from serieslake.sources.service import REQUEST_KEY, get_latest_valid_responses

log = logging.getLogger(__name__)


def refresh_open_years(
    registry: DataFrame, responses: DataFrame, bronze: BronzeStore, period: Period
) -> DataFrame:
    """Overwrite each file landed before its year ended with the latest valid response, and report the changes.

    Loads skip years that already have a file, so these would stay stale. Files with no newer valid response are kept.
    """
    partial_year_files = bronze.documents().filter(
        year("modified_at") <= document_year(col("file_name"))
    )
    stale = landed_years(registry, partial_year_files, period)
    is_newer = col("requested_at") > col("modified_at")
    candidates = stale.join(
        get_latest_valid_responses(responses, stale), REQUEST_KEY, "left"
    ).withColumns({name: when(is_newer, col(name)) for name in ("response_id", "body")})
    versions = evaluate_once(
        candidates,
        before=parse_payload_verbatim(col("content")),
        after=parse_payload_verbatim(coalesce("body", "content")),
    )
    changes = materialize(
        versions.select(
            "chave",
            "ano",
            "response_id",
            _array_length(col("before")).alias("records_before"),
            _array_length(col("after")).alias("records_after"),
            _array_length(
                array_except(_date_texts("after"), _date_texts("before"))
            ).alias("new_dates"),
            "file_name",
            "body",
        )
    )
    log.info(
        "refreshed %d bronze files",
        bronze.land(changes.filter(col("body").isNotNull())),
    )
    return changes.drop("file_name", "body")


def repair_year_files(
    registry: DataFrame, responses: DataFrame, bronze: BronzeStore, period: Period
) -> DataFrame:
    """Quarantine each corrupt yearly file and replace it with the latest valid response.

    Loads skip existing files even if they are corrupt. A file that cannot be repaired counts as missing afterwards.
    """
    content = col("content")
    corruption_type = (
        when(content == "", "blank")
        .when(content.startswith("["), "cut_off")
        .otherwise("not_an_array")
    )
    corrupt_documents = (
        bronze.documents()
        .filter(count_records(content).isNull())
        .withColumn("damage", corruption_type)
    )
    corrupt_year_files = materialize(landed_years(registry, corrupt_documents, period))
    repairs = materialize(
        corrupt_year_files.drop("content").join(
            get_latest_valid_responses(responses, corrupt_year_files),
            REQUEST_KEY,
            "left",
        )
    )
    is_repaired = col("response_id").isNotNull()
    bronze.condemn(corrupt_year_files)
    log.info("repaired %d bronze files", bronze.land(repairs.filter(is_repaired)))
    return repairs.select(
        "chave",
        "ano",
        "damage",
        is_repaired.alias("repaired"),
        "response_id",
        "record_count",
    )


def compact_documents(lake: Lake) -> DataFrame:
    """Compact the small yearly documents into a few large files per year and return file and record counts by year."""
    yearly_documents = (
        lake.bronze.documents()
        .withColumn("ano", document_year(col("file_name")))
        .dropna(subset="ano")
    )
    entries = materialize(
        explode_document_records(yearly_documents.drop("modified_at"), verbatim=True)
    )
    lake.keep(
        "quarantine/compaction",
        entries.filter("corrupt").select("file_name", "content"),
    )
    store = lake.bronze_compacted
    store.replace_years(
        entries.dropna(subset="pos").select("file_name", "pos", "data", "valor", "ano")
    )

    file_counts = (
        entries.filter(zeroifnull("pos") == 0)
        .groupBy("ano")
        .agg(count("*").alias("file_count"), count_if("corrupt").alias("corrupt_files"))
    )
    record_counts = (
        store.read()
        .groupBy("ano")
        .agg(
            count("*").alias("record_count"),
            count_if(col("valor").isNull()).alias("null_values"),
            count_distinct("data").alias("date_texts"),
        )
    )
    return file_counts.join(record_counts, "ano", "left").fillna(0)


def export_lines(deliveries: DataFrame, lake: Lake) -> None:
    """Write raw deliveries partitioned by arrival year, overwriting each partition present in `deliveries`."""
    lake.bronze_lines.replace_years(
        deliveries.withColumn("arrival_year", year("received_at"))
    )


def _array_length(array: Column) -> Column:
    return array_size(array).cast("long")


def _date_texts(records_column: str) -> Column:
    return coalesce(array_compact(col(records_column)["data"]), F.array())
