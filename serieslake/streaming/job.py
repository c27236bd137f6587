"""Base class for streaming jobs with a Parquet file source, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from serieslake.lake import Lake
from serieslake.scratch import scratch_scope
from serieslake.session import get_setting

# State is never evicted, so store it in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCH_BYTES_PER_CORE = 64 * 2**20
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job whose result depends only on its input rows, not on batch boundaries, order or restarts."""

    name: str
    input_schema: str
    output_mode = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark

    @property
    def max_batch_bytes(self) -> int:
        """The input size limit per micro-batch when processing a backlog of files."""
        return BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism

    @property
    def state_partitions(self) -> int:
        """The `stream.state_partitions` setting, falling back to shuffle partitions if set, then default parallelism.

        An existing checkpoint keeps the partition count it was created with.
        """
        value = get_setting(
            self.spark, "stream.state_partitions"
        ) or self.spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        return int(value or self.spark.sparkContext.defaultParallelism)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the incremental, possibly stateful, streaming transformations."""
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because the same batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any stream that matches `input_schema`, resuming from the checkpoint if one exists."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.write(batch_df, batch_id)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        defaults = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        with _temporary_settings(
            self.spark, defaults | {SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.lake.path(f"checkpoints/{self.name}")
            )

    def read_inbox(self, input_dir: str) -> DataFrame:
        """Read the Parquet files arriving in `input_dir` as a stream."""
        reader = self.spark.readStream.schema(self.input_schema)
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes).parquet(
            input_dir
        )

    def catch_up(self, input_dir: str) -> None:
        """Process all unprocessed files in `input_dir`, then stop."""
        self.start(self.read_inbox(input_dir), availableNow=True).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay recorded batches through the job's input directory, restarting after each, and return the result."""
        input_dir = self.lake.path(f"inbox/{self.name}")
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
            self.catch_up(input_dir)
        return self.result()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
