"""Streaming job that loads bronze files into silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from serieslake.functions.naming import indicator_tag
from serieslake.lake import DOCUMENT_FAULT_SCHEMA, Lake
from serieslake.operators.latest import latest
from serieslake.plans.documents import (
    DOCUMENT_ORDER,
    parse_series_entries,
    filter_valid_entries,
)
from serieslake.plans.records import filter_rejected
from serieslake.plans.rules import silver_date
from serieslake.scratch import materialize
from serieslake.sources.folder import DOCUMENT_SCHEMA
from serieslake.sources.registry import PASS_THROUGH, has_known_rule
from serieslake.streaming.job import StreamJob

SOURCED_SILVER_SCHEMA = "chave string, regra string, data date, valor_mensal double, source_date date, file_name string, pos int"


class FilesToSilver(StreamJob):
    """Upserts new bronze files into silver, reading each file once and recording the source file of every value."""

    name = "files_to_silver"
    input_schema = DOCUMENT_SCHEMA

    def __init__(self, lake: Lake, registry: DataFrame):
        super().__init__(lake)
        self.registry = registry
        self.silver = lake.merged(
            "streamed_silver",
            SOURCED_SILVER_SCHEMA,
            ["chave", "data"],
            _deduplicate_rows,
        )
        self.faults = lake.log("quarantine/streamed_documents", DOCUMENT_FAULT_SCHEMA)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = materialize(parse_series_entries(self.registry, batch_df), self.spark)
        self.faults.append(filter_rejected(entries), batch_id)
        records = filter_valid_entries(entries).filter(has_known_rule())
        silver_columns = {
            "source_date": col("data"),
            "data": silver_date(),
            "valor_mensal": col("valor"),
        }
        self.silver.merge(records.withColumns(silver_columns))

    def result(self) -> DataFrame:
        return self.silver.read().select(
            "chave", indicator_tag(), "data", "valor_mensal", "file_name"
        )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Keep the latest row per month for month-end series; for pass-through series, drop only replayed duplicates."""
    position = when(col("regra") == PASS_THROUGH, struct(*DOCUMENT_ORDER))
    deduped = latest(
        rows.withColumn("place", position),
        ["place", "chave", "data"],
        ["source_date", *DOCUMENT_ORDER],
    )
    return deduped.drop("place")
