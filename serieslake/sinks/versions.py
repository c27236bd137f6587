"""Track the Parquet directories in each table version. A commit writes a single small manifest file."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from serieslake.filesystem import Folder


@dataclass(frozen=True)
class Version:
    """A table version. `layers` maps directories, relative to the table root and oldest first, to sizes in bytes."""

    number: int
    layers: dict[str, int]

    def new_layer(self) -> str:
        """Return a unique layer path for the next version."""
        return f"data/{self.number + 1:09d}-{uuid4().hex}"


@dataclass(frozen=True)
class VersionLog:
    """The commit log of the table at `path`."""

    spark: SparkSession
    path: str

    def current(self) -> Version:
        versions_dir = self.folder("versions")
        latest_file = _find_latest_version_file(versions_dir)
        return (
            Version(**json.loads(versions_dir.read_text(latest_file)))
            if latest_file
            else Version(0, {})
        )

    def publish(self, version: Version) -> None:
        """Commit `version` as the current version. Fails if another writer has already committed the same number."""
        self.folder("versions").publish_text(
            _file_name(version.number), json.dumps(asdict(version))
        )

    def superseded_folders(self) -> list[str]:
        """List directories used by neither the current version nor an in-progress write, without deleting them."""
        current = self.current()
        finished = (
            name
            for name in self.folder("data").names()
            if int(name.partition("-")[0]) <= current.number
        )
        return [
            f"{self.path}/data/{name}"
            for name in finished
            if f"data/{name}" not in current.layers
        ]

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")


def _file_name(number: int) -> str:
    return f"{number:09d}.json"


def _find_latest_version_file(versions_dir: Folder) -> str | None:
    """Find the latest version file by binary search. Streams commit a version per batch, so listing is expensive.

    Falls back to a directory listing only if a retention policy has removed the oldest files.
    """
    if not versions_dir.has(_file_name(1)):
        return max(
            (name for name in versions_dir.names() if name.endswith(".json")),
            default=None,
        )
    upper = 2
    while versions_dir.has(_file_name(upper)):
        upper *= 2
    first_missing = bisect_left(
        range(upper),
        True,
        upper // 2,
        key=lambda n: not versions_dir.has(_file_name(n)),
    )
    return _file_name(first_missing - 1)
