"""Load planning: enumerate the years of each series and determine which must be fetched."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from serieslake.functions.naming import (
    request_url,
    window_end,
    window_start,
    year_file_name,
)
from serieslake.period import Period


def series_years(registry: DataFrame, period: Period) -> DataFrame:
    """Return `chave`, `id_serie`, `ano` and `file_name` for every series and year."""
    years = registry.withColumn("ano", explode(period.years()))
    file_name = year_file_name(col("prefixo_arquivo"), col("ano"))
    return years.select("chave", "id_serie", "ano", file_name.alias("file_name"))


def request_plan(registry: DataFrame, period: Period, base_url: str) -> DataFrame:
    """Return the date range, URL and target file of every request in a full load."""
    year = col("ano")
    return series_years(registry, period).select(
        "chave",
        "ano",
        window_start(year).alias("data_inicial"),
        window_end(year).alias("data_final"),
        request_url(base_url, col("id_serie"), year).alias("url"),
        "file_name",
    )


def landed_years(registry: DataFrame, files: DataFrame, period: Period) -> DataFrame:
    """Return the `series_years` rows that have a matching file, joined with that file's columns."""
    return series_years(registry, period).join(files, "file_name")


def missing_years(registry: DataFrame, files: DataFrame, period: Period) -> DataFrame:
    """Return the `series_years` rows with no exact file name match in `files`."""
    return series_years(registry, period).join(
        files.select("file_name"), "file_name", "left_anti"
    )


def year_status(
    registry: DataFrame,
    files: DataFrame,
    period: Period,
    reopen_from: int | None = None,
) -> DataFrame:
    """Return all `series_years` rows with `landed_at` and a fetch `reason`: 'missing', 'reopened' or null.

    Years from `reopen_from` onward are fetched even if already landed, since a file written mid-year is incomplete.
    """
    reason = when(col("landed_at").isNull(), "missing")
    if reopen_from is not None:
        reason = reason.when(col("ano") >= reopen_from, "reopened")
    landed = files.select("file_name", col("modified_at").alias("landed_at"))
    return (
        series_years(registry, period)
        .join(landed, "file_name", "left")
        .withColumn("reason", reason)
    )
