"""A Parquet streaming sink with exactly-once appends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from serieslake.filesystem import Folder
from serieslake.operators.frames import empty_frame
from serieslake.operators.latest import latest


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by micro-batch. Replays overwrite their partition; write cost depends only on batch size."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The signature matches the `foreachBatch` callback."""
        batch_df.to(StructType.fromDDL(self.schema)).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Return all rows, with the batch ID in the `batch` column."""
        schema = StructType.fromDDL(f"{self.schema}, batch bigint")
        if not Folder(self.spark, self.path).exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, treating the table as a changelog."""
        return latest(self.read(), keys, ["batch"]).drop("batch")
