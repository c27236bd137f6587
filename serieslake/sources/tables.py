"""The input tables, each stored as `<name>.parquet` (a file or a directory) and read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from serieslake.sources.folder import DOCUMENT_SCHEMA
from serieslake.sources.registry import REGISTRY_SCHEMA

RESPONSE_SCHEMA = (
    "response_id bigint, id_serie string, ano int, requested_at timestamp_ntz, "
    "status_code int, elapsed_ms int, body string"
)
DELIVERY_SCHEMA = "record_id bigint, chave string, received_at timestamp_ntz, data string, valor string"


@dataclass(frozen=True)
class Tables:
    """Reads the input tables from a directory."""

    spark: SparkSession
    folder: str

    @property
    def registry(self) -> DataFrame:
        """The series to load, one row per `chave`."""
        return self._read("series_registry", REGISTRY_SCHEMA)

    @property
    def responses(self) -> DataFrame:
        """The API call log. Rows with the same `response_id` are duplicates."""
        return self._read("api_responses", RESPONSE_SCHEMA)

    @property
    def files(self) -> DataFrame:
        """The bronze files written by previous loads, one row per file."""
        return self._read("bronze_files", DOCUMENT_SCHEMA)

    @property
    def records(self) -> DataFrame:
        """Record-level bronze data, one row per delivery of a record. Rows with the same `record_id` are duplicates."""
        return self._read("bronze_records", DELIVERY_SCHEMA)

    @property
    def links(self) -> DataFrame:
        """Retired series keys, each with its successor key, if any."""
        return self._read(
            "series_links", "chave string, sucessora string, retired_on date"
        )

    @property
    def holidays(self) -> DataFrame:
        """The holiday calendar."""
        return self._read("holidays", "dia date, nome string")

    @property
    def events(self) -> DataFrame:
        """Business events, each with an amount."""
        return self._read("events", "event_id bigint, ts timestamp_ntz, value double")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
