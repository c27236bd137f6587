"""Directory operations on any file system available through the session's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Intended for small metadata files; use Spark for data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self._path, name))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write `text` to a new file atomically."""
        temp_path = self._path_class(self._path, f"_{uuid4().hex}")
        target_path = self._path_class(self._path, name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
