"""Corpus tables, each stored as `<name>.parquet` (a file or a directory)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables in one directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Document texts, with language and source where known."""
        return self._read("documents", *DOCUMENT_COLUMNS)

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels (1 = toxic, 0 = non-toxic) for a subset of the documents."""
        return self._read("labels", "doc_id", "toxic")

    @property
    def benchmark(self) -> DataFrame:
        """Test items that must be excluded from the training data."""
        return self._read("benchmark", "item_id", "text")

    @property
    def pages(self) -> DataFrame:
        """URLs of crawled pages."""
        return self._read("pages", "page_id", "url")

    def _read(self, name: str, *columns: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet").select(*columns)
