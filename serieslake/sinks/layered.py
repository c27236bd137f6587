"""Log-structured Parquet tables whose write cost scales with the size of the change rather than of the table.

Each write adds a directory (a layer) and then commits the list of current layers, so an interrupted write leaves the
previous version readable. Older layers are compacted only once the newer ones reach half their size, which keeps both
the layer count and write amplification logarithmic. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from serieslake.operators.frames import empty_frame, build_date_filter
from serieslake.operators.ordered import range_partition
from serieslake.operators.skew import reduce_by_key
from serieslake.sinks.versions import Version, VersionLog

COMPACTION_GROWTH_THRESHOLD = 0.5


@dataclass(frozen=True)
class LayeredTable:
    """Base class for layered tables. `columns` is a DDL string, and every file is sorted by `order`."""

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]
    order: Sequence[str]

    fewest_to_compact: ClassVar[int] = 2
    full_layer_bytes: ClassVar[float] = float("inf")

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._resolve(list(self.versions.current().layers))

    def _resolve(self, layers: list[str]) -> DataFrame:
        return self._scan(layers)

    def _scan(self, layers: list[str]) -> DataFrame:
        if not layers:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.parquet(
            *(f"{self.path}/{layer}/rows" for layer in layers)
        )

    def _write(self, df: DataFrame, layer: str) -> None:
        df.to(self.schema).sortWithinPartitions(*self.order).write.parquet(
            f"{self.path}/{layer}/rows"
        )

    def _compact(self, layers: list[str], start: int, target: str) -> None:
        """Compact the layers from index `start` onward, excluding the newest, into `target`."""
        self._write(
            range_partition(self._resolve(layers[start:-1]), self.order), target
        )

    def _publish(self, previous: Version, new_layer: str) -> None:
        layers = [*previous.layers, new_layer]
        sizes = [*previous.layers.values(), self.versions.folder(new_layer).size()]
        older_sizes = list(enumerate(sizes[:-1]))
        first_eligible = max(
            (i + 1 for i, size in older_sizes if size >= self.full_layer_bytes),
            default=0,
        )
        candidates = [
            i
            for i, size in older_sizes[first_eligible:]
            if sum(sizes[i + 1 :]) >= COMPACTION_GROWTH_THRESHOLD * size
        ]
        if candidates and len(layers[candidates[0] : -1]) >= self.fewest_to_compact:
            compacted = previous.new_layer()
            self._compact(layers, candidates[0], compacted)
            layers[candidates[0] : -1], sizes[candidates[0] : -1] = [compacted], [
                self.versions.folder(compacted).size()
            ]
        self.versions.publish(
            Version(previous.number + 1, dict(zip(layers, sizes, strict=True)))
        )


@dataclass(frozen=True)
class KeyedTable(LayeredTable):
    """A table that is overwritten by key. Each layer lists its keys and supersedes all their rows in older layers.

    If `ranges` is set, each layer is range-partitioned on those columns. This keeps a key's rows clustered and sorted,
    so a filter on the key can skip all other files using their statistics.
    """

    ranges: Sequence[str] = ()

    fewest_to_compact: ClassVar[int] = 1

    def lookup(self, value: str | int) -> DataFrame:
        """Return the rows whose first key column equals `value`."""
        return self.read().filter(col(self.key[0]) == value)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        empty_version = Version(self.versions.current().number, {})
        layer = empty_version.new_layer()
        self._write(self._arrange(df), layer)
        self._publish(empty_version, layer)

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace all rows for `keys` with `df`. Every key in `df` must be present in `keys`."""
        previous = self.versions.current()
        layer = previous.new_layer()
        self._write(self._arrange(df), layer)
        if previous.layers:
            keys.select(*self.key).write.parquet(f"{self.path}/{layer}/keys")
        self._publish(previous, layer)

    def _arrange(self, df: DataFrame) -> DataFrame:
        conformed = df.to(self.schema)
        return (
            range_partition(conformed, self.ranges)
            if self.ranges
            else conformed.hint("rebalance")
        )

    def _keys(self, layers: list[str]) -> DataFrame:
        schema = StructType([self.schema[name] for name in self.key])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{layer}/keys" for layer in layers)
        )

    def _resolve(self, layers: list[str]) -> DataFrame:
        df = self._scan(layers[:1])
        for layer in layers[1:]:
            df = self._scan([layer]).unionByName(
                df.join(self._keys([layer]), list(self.key), "left_anti")
            )
        return df

    def _compact(self, layers: list[str], start: int, target: str) -> None:
        live_rows = self._resolve(layers[start:-1]).join(
            self._keys(layers[-1:]), list(self.key), "left_anti"
        )
        self._write(self._arrange(live_rows), target)
        if start > 0:
            self._keys(layers[start:-1]).distinct().write.parquet(
                f"{self.path}/{target}/keys"
            )


@dataclass(frozen=True)
class MergedTable(LayeredTable):
    """A merge-on-read table in which `reduce` resolves rows that share a `key`. Keys must not be null.

    If `reduce` selects rows by an ordering on their own columns, merges are idempotent and order-independent.
    """

    reduce: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert a batch without reading the table, and return the reduced batch as stored."""
        previous = self.versions.current()
        layer = previous.new_layer()
        self._write(self.reduce(df.to(self.schema)), layer)
        self._publish(previous, layer)
        return self._scan([layer])

    def _resolve(self, layers: list[str]) -> DataFrame:
        """Merge the layers. The oldest is the largest, so its rows are reduced only if a newer layer has their key."""
        if len(layers) < 2:
            return self._scan(layers)
        base = self._scan(layers[:1])
        updates = self._scan(layers[1:])
        matched, unmatched = (
            base.join(updates, list(self.key), how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self.reduce(updates.unionByName(matched))).select(
            *self.schema.names
        )


@dataclass(frozen=True)
class DailyTable(LayeredTable):
    """An append-only table; `add` deduplicates on `key`. The first `order` column is a date that duplicates share.

    Layers never supersede each other's rows, so compaction only combines small files and skips full layers.
    """

    full_layer_bytes: ClassVar[float] = 128 * 2**20

    def add(self, df: DataFrame) -> None:
        """Insert rows that are not already stored, comparing only against existing rows for the same dates.

        `df` is read several times. For a large batch, one shuffle deduplicates both within it and against the table.
        """
        previous = self.versions.current()
        layer = previous.new_layer()
        incoming = df.to(self.schema)
        existing = self.around(incoming) if previous.layers else self._scan([])

        def deduplicate(subset: DataFrame) -> DataFrame:
            return subset.distinct().join(existing, list(self.key), "left_anti")

        self._write(reduce_by_key(incoming, self.key, deduplicate), layer)
        self._publish(previous, layer)

    def append(self, df: DataFrame) -> DataFrame:
        """Append without deduplicating or shuffling, and return the rows as stored. Readers must tolerate duplicates."""
        previous = self.versions.current()
        layer = previous.new_layer()
        self._write(df, layer)
        self._publish(previous, layer)
        return self._scan([layer])

    def around(self, df: DataFrame, margin_days: int = 0) -> DataFrame:
        """Return stored rows within `margin_days` of any date in `df`, using Parquet statistics to skip the rest."""
        return self.read().filter(build_date_filter(df, self.order[0], margin_days))
