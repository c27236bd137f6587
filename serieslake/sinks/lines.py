"""JSON Lines partitioned by year: raw text like the yearly documents, but compressed and in fewer files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Spark's default format has only millisecond precision.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Gzip is not splittable, so a large year needs several files to be read in parallel.
LINES_PER_FILE = 2_000_000


@dataclass(frozen=True)
class YearlyLines:
    """A JSON Lines store. `schema` declares all columns, including the integer partition column `year_column`.

    Every line repeats the field names, so files are gzipped unless `compression` is "none". `read` handles both.
    """

    spark: SparkSession
    path: str
    schema: str
    year_column: str
    compression: str = "gzip"

    def replace_years(self, df: DataFrame) -> None:
        """Overwrite only the year partitions present in `df`. Large partitions are split across several files."""
        (
            df.hint("rebalance", self.year_column)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", timestampNTZFormat=TIME_FORMAT)
            .options(compression=self.compression, maxRecordsPerFile=LINES_PER_FILE)
            .partitionBy(self.year_column)
            .json(self.path)
        )

    def read(self) -> DataFrame:
        """Read all years; a year filter prunes partitions. Malformed lines fail the read instead of becoming nulls."""
        return self.spark.read.schema(self.schema).json(self.path, mode="FAILFAST")
