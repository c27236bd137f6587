"""Naming conventions for request URLs, bronze files and silver tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    left,
    length,
    lit,
    regexp_extract,
    upper,
    when,
)

# The service's request format: a series code, then the first and last day of one year.
REQUEST_URL_TEMPLATE = "%s/dados?formato=json&dataInicial=%s&dataFinal=%s"
WINDOW_START_TEMPLATE = "01/01/%s"
WINDOW_END_TEMPLATE = "31/12/%s"

DOCUMENT_SUFFIX = ".json"


def window_start(year: Column) -> Column:
    return format_string(WINDOW_START_TEMPLATE, year)


def window_end(year: Column) -> Column:
    return format_string(WINDOW_END_TEMPLATE, year)


def request_url(base_url: str, series_id: Column, year: Column) -> Column:
    """Build the request URL for one series and year."""
    return concat(
        lit(base_url),
        format_string(
            REQUEST_URL_TEMPLATE, series_id, window_start(year), window_end(year)
        ),
    )


def year_file_name(prefix: Column, year: Column) -> Column:
    """Build the bronze file name for one series and year."""
    return concat(prefix, year.cast("string"), lit(DOCUMENT_SUFFIX))


def is_document(file_name: Column) -> Column:
    return file_name.endswith(DOCUMENT_SUFFIX)


def document_stem(file_name: Column) -> Column:
    """Return a document's file name without its suffix, or null for any other file."""
    return when(
        is_document(file_name),
        left(file_name, length(file_name) - len(DOCUMENT_SUFFIX)),
    )


def document_year(file_name: Column) -> Column:
    """Extract the trailing four-digit year from a document's stem, or return null."""
    return regexp_extract(document_stem(file_name), r"([0-9]{4})\z", 1).try_cast("int")


def indicator_tag() -> Column:
    """Return the upper-cased series key as the `indicador` column."""
    return upper("chave").alias("indicador")
