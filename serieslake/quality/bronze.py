"""Audit bronze files and reconcile them against the latest service responses and the deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    equal_null,
    max_by,
    month,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from serieslake.functions.fields import parse_date
from serieslake.functions.naming import document_year, is_document, year_file_name
from serieslake.functions.payloads import parse_payload
from serieslake.operators.diff import DELETE, INSERT, UPDATE, compare
from serieslake.operators.frames import evaluate_once
from serieslake.operators.latest import latest
from serieslake.period import Period
from serieslake.plans.documents import (
    DOCUMENT_ORDER,
    PREFIX_COLUMN,
    parse_series_entries,
    filter_valid_entries,
    with_candidate_prefixes,
)
from serieslake.plans.records import (
    DELIVERY_ORDER,
    OBSERVATION_KEY,
    filter_accepted,
    parse_records,
)
from serieslake.plans.requests import landed_years
from serieslake.sources.registry import MONTH_END
from serieslake.sources.service import REQUEST_KEY, get_latest_valid_responses


def audit_files(registry: DataFrame, files: DataFrame, period: Period) -> DataFrame:
    """Report each file's matching series count, file name `finding`, corrupt flag, and count of out-of-year records."""
    file_name, year = col("file_name"), col("ano")

    def has_year_mismatch(record: Column) -> Column:
        return F.year(parse_date(record["data"])) != year

    content_checks = evaluate_once(
        files, ano=document_year(file_name), records=parse_payload(col("content"))
    ).select(
        "file_name",
        col("records").isNull().alias("corrupt"),
        "ano",
        when(
            year.isNotNull(), array_size(F.filter("records", has_year_mismatch))
        ).alias("other_years"),
    )
    series_matches = (
        with_candidate_prefixes(files.select("file_name"), registry)
        .join(registry.groupBy(PREFIX_COLUMN).count(), PREFIX_COLUMN)
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("reader_count"),
            F.min(PREFIX_COLUMN).alias(PREFIX_COLUMN),
        )
    )
    is_year_file = year.between(period.first_year, period.last_year) & (
        file_name == year_file_name(col(PREFIX_COLUMN), year)
    )
    finding = (
        when(~is_document(file_name), "ignored")
        .when(col("reader_count").isNull(), "orphan")
        .when(col("reader_count") > 1, "shared")
        .when(is_year_file, "regular")
        .otherwise("stray")
    )
    return content_checks.join(series_matches, "file_name", "left").select(
        "file_name",
        zeroifnull("reader_count").alias("reader_count"),
        finding.alias("finding"),
        "corrupt",
        "ano",
        col("other_years").cast("long").alias("other_year_records"),
    )


def reconcile(
    registry: DataFrame, files: DataFrame, responses: DataFrame, period: Period
) -> DataFrame:
    """Return the dates where a yearly file differs from the latest valid service response, with both values.

    Files identical to the response body cannot have mismatches, so they are skipped before parsing.
    """
    landed = landed_years(registry, files, period)
    files_with_responses = landed.join(
        get_latest_valid_responses(responses, landed, min_records=0), REQUEST_KEY
    )
    payloads = array(parse_payload(col("content")), parse_payload(col("body")))
    raw = (
        evaluate_once(
            files_with_responses.filter(col("content") != col("body")), sides=payloads
        )
        .filter(col("sides")[0].isNotNull())
        .select("chave", "ano", posexplode("sides").alias("side", "records"))
        .select("chave", "ano", "side", posexplode("records").alias("pos", "record"))
        .select("chave", "ano", "side", "pos", "record.*")
    )
    bronze_pos, service_pos = (when(col("side") == side, col("pos")) for side in (0, 1))
    values_by_date = (
        filter_accepted(parse_records(raw))
        .groupBy("chave", "ano", "data")
        .agg(
            count(bronze_pos).alias("bronze_records"),
            count(service_pos).alias("service_records"),
            max_by("valor", bronze_pos).alias("bronze_value"),
            max_by("valor", service_pos).alias("service_value"),
        )
    )
    mismatch_type = (
        when(col("service_records") == 0, "only_bronze")
        .when(col("bronze_records") == 0, "only_service")
        .when(~equal_null("bronze_value", "service_value"), "changed")
    )
    diff = values_by_date.select(
        "chave",
        "ano",
        "data",
        mismatch_type.alias("difference"),
        "bronze_value",
        "service_value",
    )
    return diff.dropna(subset="difference")


def compare_files_to_deliveries(
    registry: DataFrame, files: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count, per series, the dates that match, differ, or appear only in the files or only in the deliveries.

    Each side uses the value of its last valid record for a date.
    """
    file_records = filter_valid_entries(parse_series_entries(registry, files)).drop(
        "regra"
    )
    diff = compare(
        latest(file_records, OBSERVATION_KEY, DOCUMENT_ORDER),
        latest(
            filter_accepted(parse_records(deliveries)), OBSERVATION_KEY, DELIVERY_ORDER
        ),
        OBSERVATION_KEY,
        "valor",
    )
    operation = col("operation")
    counts = diff.groupBy("chave").agg(
        count_if(operation.isNull()).alias("equal_dates"),
        count_if(operation == UPDATE).alias("differing_dates"),
        count_if(operation == DELETE).alias("only_filed"),
        count_if(operation == INSERT).alias("only_delivered"),
    )
    return registry.select("chave").join(counts, "chave", "left").fillna(0)


def find_order_sensitive_months(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Find the months where a daily rate's last value by date differs from its last value in file order.

    Silver orders by date, so a consumer that relies on file order will differ from silver in exactly these months.
    """
    records = filter_valid_entries(
        parse_series_entries(registry.filter(col("regra") == MONTH_END), files)
    )
    last_by_date = F.max(struct("data", *DOCUMENT_ORDER, "valor"))
    last_by_file_order = F.max(struct(*DOCUMENT_ORDER, "data", "valor"))
    return (
        records.groupBy(
            "chave", F.year("data").alias("ano"), month("data").alias("mes")
        )
        .agg(
            last_by_date["data"].alias("source_date"),
            last_by_date["valor"].alias("valor_mensal"),
            last_by_file_order["data"].alias("last_written_date"),
            last_by_file_order["valor"].alias("last_written_value"),
        )
        .filter(~equal_null("valor_mensal", "last_written_value"))
    )
