"""Match bronze documents to series and parse their records."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    exists,
    get,
    inline,
    isnotnull,
    posexplode_outer,
    shiftleft,
    struct,
    transform,
    unix_date,
    when,
)

from serieslake.functions.fields import parse_date, parse_value
from serieslake.functions.naming import document_stem
from serieslake.functions.payloads import parse_payload, parse_payload_verbatim
from serieslake.operators.frames import evaluate_once
from serieslake.operators.prefixes import explode_prefixes
from serieslake.operators.skew import fits_broadcast, spread
from serieslake.plans.records import RAW_TEXT_COLUMNS, filter_accepted, rejection_reason
from serieslake.scratch import materialize

PREFIX_COLUMN = "prefixo_arquivo"
DOCUMENT_ORDER = ["file_name", "pos"]
CORRUPT_FILE = "corrupt_file"
# A yearly file holds up to a few hundred records, so a task gets at most about a million entries.
CLAIMS_PER_TASK = 5_000


def with_candidate_prefixes(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per file and candidate `prefixo_arquivo`, matching file names as `<prefix>*.json`."""
    return explode_prefixes(
        files, document_stem(col("file_name")), registry, PREFIX_COLUMN
    )


def match_files_to_series(registry: DataFrame, documents: DataFrame) -> DataFrame:
    """Match files to series by prefix, adding `chave` and `regra` and dropping `content`. A file may match several."""
    series = registry.select(PREFIX_COLUMN, "chave", "regra")
    return (
        with_candidate_prefixes(documents.drop("content"), registry)
        .join(series, PREFIX_COLUMN)
        .drop(PREFIX_COLUMN)
    )


def explode_document_records(documents: DataFrame, verbatim: bool = False) -> DataFrame:
    """Explode each document into one row per record, with its position `pos` and the raw `data` and `valor`.

    An empty or `corrupt` document yields one row with a null `pos`; `content` is kept only for corrupt documents. With
    `verbatim`, JSON numbers keep their original formatting, which requires a second pass over the text.
    """
    parse = parse_payload_verbatim if verbatim else parse_payload
    is_corrupt = col("records").isNull()
    return (
        evaluate_once(documents, records=parse(col("content")))
        .withColumns(
            {"corrupt": is_corrupt, "content": when(is_corrupt, col("content"))}
        )
        .select("*", posexplode_outer("records").alias("pos", "record"))
        .select(*documents.columns, "corrupt", "pos", "record.*")
    )


def parse_series_entries(registry: DataFrame, documents: DataFrame) -> DataFrame:
    """Parse series files into typed entries: valid records, rejects with a `reason`, and empty-file placeholders."""
    file_contents = documents.select("file_name", "content")
    return parse_matched_entries(
        materialize(match_files_to_series(registry, file_contents)), file_contents
    )


def parse_matched_entries(matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Parse entries like `parse_series_entries`, given the materialized output of `match_files_to_series`.

    Each document is parsed once, in the task that reads it, and only its entries are joined to the series. Unmatched
    documents are skipped only if that requires no shuffle of their content. Entries compress so well that sizing by
    bytes would put millions in one task, so the partition count is based on the number of matches. A map task may
    buffer its entire shuffle output in memory, so each file's entries are packed into one row for the shuffle.
    """
    file_cols = [name for name in documents.columns if name != "content"]
    if fits_broadcast(matches):
        documents = documents.join(matches, file_cols, "left_semi")
    # Catalyst would drop a constant from the join keys but not from the partitioning, causing an extra shuffle.
    documents = documents.select(inline(array(struct(*file_cols))), "content").select(
        *documents.columns
    )
    packed = _pack_entries(documents)
    num_partitions = ceil(matches.count() / CLAIMS_PER_TASK)
    if num_partitions > 1:
        packed = spread(packed, file_cols, num_partitions)
        matches = spread(matches, file_cols, num_partitions)
    entries = _unpack_entries(packed.join(matches, file_cols))
    entry_cols = [
        "content",
        "pos",
        *RAW_TEXT_COLUMNS.values(),
        "data",
        "valor",
        "reason",
    ]
    return entries.select(*file_cols, *entry_cols, *matches.drop(*file_cols).columns)


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of `parse_series_entries`."""
    return filter_accepted(entries).filter(col("pos").isNotNull()).drop("content")


def rank_in_file() -> Column:
    """Return a numeric sort key that orders a file's typed records by date, then by position."""
    return shiftleft(unix_date("data").cast("long"), 32) + col("pos")


def _pack_entries(documents: DataFrame) -> DataFrame:
    """Parse each document's records into the typed arrays `data` and `valor`, which use 12 bytes per record.

    The `faults` array holds invalid records as raw text at their original positions, and is empty if there are none.
    `content` is kept only for `corrupt` documents.
    """

    def keep_if_invalid(record: Column, pos: Column) -> Column:
        return when(
            rejection_reason(
                get("data", pos), get("valor", pos), record["valor"]
            ).isNotNull(),
            record,
        )

    is_corrupt = col("records").isNull()
    invalid_records = transform("records", keep_if_invalid)
    parsed = evaluate_once(
        evaluate_once(documents, records=parse_payload(col("content"))),
        data=transform("records.data", parse_date),
        valor=transform("records.valor", parse_value),
    )
    return parsed.withColumns(
        {
            "corrupt": is_corrupt,
            "content": when(is_corrupt, col("content")),
            "faults": when(
                exists(invalid_records, isnotnull), invalid_records
            ).otherwise(array()),
        }
    ).drop("records")


def _unpack_entries(packed: DataFrame) -> DataFrame:
    """Explode packed arrays into one row per record, or one row with a null `pos` for an empty or corrupt file."""
    array_cols = ("data", "valor", "faults")
    passthrough_cols = packed.drop(*array_cols).columns
    raw_text_cols = (
        col(f"entry.faults.{name}").alias(alias)
        for name, alias in RAW_TEXT_COLUMNS.items()
    )
    record_error = rejection_reason(col("data"), col("valor"), col("valor_text"))
    return (
        packed.select(
            *passthrough_cols,
            posexplode_outer(arrays_zip(*array_cols)).alias("pos", "entry"),
        )
        .select(*passthrough_cols, "pos", *raw_text_cols, "entry.data", "entry.valor")
        .withColumn(
            "reason",
            when(col("corrupt"), CORRUPT_FILE).when(
                col("pos").isNotNull(), record_error
            ),
        )
        .drop("corrupt")
    )
