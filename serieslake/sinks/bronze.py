"""The bronze layer: raw service payloads, stored as one JSON file per series and year."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from serieslake.filesystem import Folder
from serieslake.operators.frames import empty_frame
from serieslake.operators.latest import get_earliest_per_key
from serieslake.sinks.files import write_files
from serieslake.sinks.layered import MergedTable
from serieslake.sources.folder import DOCUMENT_SCHEMA, read_folder

FILE_VERSION = ["file_name", "modified_at"]


class Snapshot(NamedTuple):
    """A point-in-time view of the bronze files, with an additional `is_archived` column.

    `stored` includes superseded and quarantined versions, so reading it needs no join. Jobs that parse all of bronze
    parse `stored` and then join the records to the file names in `current`, which avoids shuffling raw text.
    """

    current: DataFrame
    stored: DataFrame


@dataclass(frozen=True)
class BronzeStore:
    """A landing directory (`folder`) overlaid on an optional read-only `archive`.

    The archive is a table with one row per historical file, which is much faster to scan than the individual files.
    New files land in `folder` and supersede archived files with the same name. File versions quarantined in
    `condemned` are excluded from bronze but never deleted.
    """

    spark: SparkSession
    folder: str
    condemned: MergedTable
    archive: DataFrame | None = None

    def documents(self, prefix: str = "") -> DataFrame:
        """Return `file_name`, `modified_at` and `content` for the current files whose names start with `prefix`."""
        return self.snapshot(prefix).current.drop("is_archived")

    def snapshot(self, prefix: str = "") -> Snapshot:
        """Return a snapshot of the files whose names start with `prefix`, from a single directory listing."""
        archive = (
            empty_frame(self.spark, StructType.fromDDL(DOCUMENT_SCHEMA))
            if self.archive is None
            else self.archive
        )
        current = stored = archive.filter(
            col("file_name").startswith(prefix)
        ).withColumn("is_archived", lit(True))
        if Folder(self.spark, self.folder).exists():
            landed = read_folder(self.spark, self.folder, prefix).withColumn(
                "is_archived", lit(False)
            )
            current = current.join(
                landed.select("file_name"), "file_name", "left_anti"
            ).unionByName(landed)
            stored = stored.unionByName(landed)
        return Snapshot(
            current.join(
                self.condemned.read().select(*FILE_VERSION), FILE_VERSION, "left_anti"
            ),
            stored,
        )

    def land(self, payloads: DataFrame, order_by: tuple[str, ...] = ("chave",)) -> int:
        """Write each row's `body` to its `file_name` and return the number of files written.

        Rows are deduplicated by file name, keeping the first when sorted by `order_by`.
        """
        deduplicated = get_earliest_per_key(
            payloads.select("file_name", *order_by, "body"), ["file_name"], order_by
        )
        return write_files(
            deduplicated.withColumnRenamed("body", "content"), self.folder
        )

    def condemn(self, files: DataFrame) -> None:
        """Quarantine corrupt files along with their content. Subsequent reads treat them as missing."""
        self.condemned.merge(files)
