"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from serieslake.filesystem import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="serieslake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `frame` to Parquet and read it back, using `spark` if given, to truncate lineage and get size statistics.

    The table is kept until the enclosing `scratch_scope` exits or, if there is none, until the application ends.
    """
    spark = spark or frame.sparkSession
    temp_dir = TemporaryFolder(spark, get_scratch_dir(spark))
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return _write_and_read(frame, temp_dir, spark)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    spark = frame.sparkSession
    temp_dir = TemporaryFolder(spark, get_scratch_dir(spark))
    try:
        yield _write_and_read(frame, temp_dir, spark)
    finally:
        temp_dir.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables materialized in the block on exit, so they do not accumulate in a long-running application."""
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


def _write_and_read(
    frame: DataFrame, temp_dir: TemporaryFolder, spark: SparkSession
) -> DataFrame:
    path = f"{temp_dir.uri}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
