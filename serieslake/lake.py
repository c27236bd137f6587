"""Data lake layout: the datasets that the jobs store under one root directory, and their schemas."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from serieslake.operators.latest import aggregate_in_order, latest
from serieslake.scratch import new_scratch_path
from serieslake.sinks.batches import BatchLog
from serieslake.sinks.bronze import FILE_VERSION, BronzeStore
from serieslake.sinks.layered import DailyTable, KeyedTable, MergedTable
from serieslake.sinks.lines import YearlyLines
from serieslake.sources.folder import DOCUMENT_SCHEMA
from serieslake.sources.tables import DELIVERY_SCHEMA

# Month-end rows are dated by `ano` and `mes`, pass-through rows by `data`; the unused date columns are null.
SILVER_SCHEMA = (
    "chave string, ano int, mes int, data date, valor_mensal double, indicador string"
)
TYPED_DELIVERY_SCHEMA = (
    "record_id bigint, chave string, received_at timestamp_ntz, data date, valor double"
)
REJECTED_DELIVERY_SCHEMA = f"{DELIVERY_SCHEMA}, reason string"
DOCUMENT_FAULT_SCHEMA = "chave string, file_name string, pos int, data string, valor string, reason string, content string"


@dataclass(frozen=True)
class Lake:
    """The datasets under `root`. Bronze can be stored separately in `bronze_folder` and overlay a `bronze_archive`."""

    spark: SparkSession
    root: str
    bronze_archive: DataFrame | None = None
    bronze_folder: str | None = None

    @classmethod
    def fresh(
        cls, spark: SparkSession, bronze_archive: DataFrame | None = None
    ) -> "Lake":
        """Create a new lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"), bronze_archive)

    @property
    def bronze(self) -> BronzeStore:
        """Raw yearly documents."""
        schema = f"{DOCUMENT_SCHEMA}, damage string"
        deduplicate = partial(latest, keys=FILE_VERSION, order=["damage"])
        quarantine = self.merged(
            "quarantine/damaged_files", schema, FILE_VERSION, deduplicate
        )
        return BronzeStore(
            self.spark,
            self.bronze_folder or self.path("bronze"),
            quarantine,
            self.bronze_archive,
        )

    @property
    def bronze_lines(self) -> YearlyLines:
        """Raw deliveries, partitioned by arrival year."""
        schema = f"{DELIVERY_SCHEMA}, arrival_year int"
        return YearlyLines(
            self.spark, self.path("bronze_lines"), schema, "arrival_year"
        )

    @property
    def bronze_compacted(self) -> YearlyLines:
        """Records from the yearly documents, each with its source file and position."""
        schema = "file_name string, pos int, data string, valor string, ano int"
        return YearlyLines(self.spark, self.path("bronze_compacted"), schema, "ano")

    @property
    def silver(self) -> KeyedTable:
        """Sorted monthly rows per series. A month-end series has at most one row per month and stays in one file."""
        return self.per_series(
            "silver", SILVER_SCHEMA, "ano", "mes", "data", ranges=["chave", "data"]
        )

    @property
    def silver_state(self) -> KeyedTable:
        """The `outcome` of each series' last rebuild from documents, and a digest of its `sources` at that time."""
        return self.per_series(
            "silver_state", "chave string, outcome string, sources bigint"
        )

    @property
    def traced_silver(self) -> MergedTable:
        """Silver with each value's source record, which determines precedence in incremental merges."""
        schema = (
            "chave string, data date, valor_mensal double, "
            "source_date date, received_at timestamp_ntz, record_id bigint"
        )
        key_cols = ["chave", "data"]
        order_cols = ["source_date", "received_at", "record_id"]
        return self.merged(
            "traced_silver",
            schema,
            key_cols,
            partial(latest, keys=key_cols, order=order_cols),
        )

    @property
    def document_faults(self) -> KeyedTable:
        """Corrupt files and invalid records rejected by each series' last rebuild from documents."""
        return self.per_series(
            "quarantine/documents", DOCUMENT_FAULT_SCHEMA, "file_name", "pos"
        )

    @property
    def delivery_faults(self) -> KeyedTable:
        """Invalid deliveries rejected by each series' last rebuild from line-delimited records."""
        return self.per_series("quarantine/deliveries", REJECTED_DELIVERY_SCHEMA)

    @property
    def accepted_records(self) -> DailyTable:
        """All valid deliveries, typed and deduplicated."""
        return self.daily(
            "accepted_records", TYPED_DELIVERY_SCHEMA, "record_id", "received_on"
        )

    @property
    def rejected_records(self) -> DailyTable:
        """All invalid deliveries, unparsed and deduplicated."""
        return self.daily(
            "quarantine/records", REJECTED_DELIVERY_SCHEMA, "record_id", "received_on"
        )

    @property
    def observations(self) -> MergedTable:
        """The current value for each series and date."""
        schema = (
            "chave string, data date, valor double, record_id bigint, "
            "first_seen_at timestamp_ntz, updated_at timestamp_ntz"
        )
        return self.merged(
            "observations", schema, ["chave", "data"], _get_current_observations
        )

    @property
    def revisions(self) -> KeyedTable:
        """The full version history of each observation."""
        schema = (
            "chave string, data date, version_no int, valor double, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz, deliveries bigint"
        )
        return self.per_series(
            "revisions",
            schema,
            "data",
            "version_no",
            ranges=["chave", "data", "version_no"],
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def per_series(
        self, name: str, schema: str, *order: str, ranges: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(name), schema, ["chave"], ["chave", *order], ranges
        )

    def merged(
        self,
        name: str,
        schema: str,
        keys: list[str],
        reducer: Callable[[DataFrame], DataFrame],
    ) -> MergedTable:
        return MergedTable(self.spark, self.path(name), schema, keys, keys, reducer)

    def daily(self, name: str, schema: str, key: str, day: str) -> DailyTable:
        """Return a daily table with the columns in `schema` plus a date column named by `day`."""
        return DailyTable(
            self.spark, self.path(name), f"{schema}, {day} date", [key], [day]
        )

    def log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema)

    def run_path(self, name: str) -> str:
        """Return a new timestamped path under `name`, so a run never overwrites earlier output."""
        return self.path(f"{name}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a run's report or model under `name` and return a DataFrame that reads it back."""
        path = self.run_path(name)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def _get_current_observations(rows: DataFrame) -> DataFrame:
    current = F.max(struct("updated_at", "record_id", "valor")).alias("current")
    first_seen = F.min("first_seen_at").alias("first_seen_at")
    return (
        aggregate_in_order(rows, ["chave", "data"], current, first_seen)
        .select("*", "current.*")
        .drop("current")
    )
