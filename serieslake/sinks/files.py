"""Write rows as individually named files, which Spark's built-in writers do not support."""

from collections.abc import Iterator
from functools import cache, partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from serieslake.filesystem import Folder
from serieslake.sources.folder import (
    LONG_MARK,
    LONG_NAMES,
    MAX_NAME_BYTES,
    resolve_filesystem,
    get_storage_location,
)

STAGING_DIR = "_drafts"


def write_files(documents: DataFrame, path: str) -> int:
    """Write each row's `content` as UTF-8 to its `file_name` from the executors, and return the number of files.

    Any file name is supported. Files already in the root directory are overwritten in place; all others go to shard
    subdirectories. Each file is written to a staging directory that readers ignore and then renamed, so writes are
    atomic and task retries are idempotent.
    """
    spark = documents.sparkSession
    Folder(spark, f"{path}/{STAGING_DIR}").create()
    encoded = documents.select("file_name", col("content").cast("binary"))
    counts = encoded.mapInArrow(
        partial(_write_batches, Folder(spark, path).uri), "files bigint"
    )
    return counts.agg(zeroifnull(F.sum("files"))).first()[0]


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    staging_path = f"{root}/{STAGING_DIR}/{uuid4().hex}"
    ensure_dir = cache(filesystem.create_dir)

    def write_atomically(directory: str, name: str, content: bytes | pa.Buffer) -> None:
        with filesystem.open_output_stream(staging_path) as stream:
            stream.write(content)
        ensure_dir(directory)
        filesystem.move(staging_path, f"{directory}/{name}")

    for batch in batches:
        for file_name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            if _file_exists(filesystem, root, file_name):
                write_atomically(root, file_name, content.as_buffer())
                continue
            shard_dir, stored_name = get_storage_location(file_name)
            if stored_name.startswith(LONG_MARK):
                write_atomically(
                    f"{root}/{LONG_NAMES}", stored_name, file_name.encode()
                )
            write_atomically(f"{root}/{shard_dir}", stored_name, content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def _file_exists(filesystem: fs.FileSystem, directory: str, name: str) -> bool:
    is_valid_name = (
        "/" not in name and "\0" not in name and len(name.encode()) <= MAX_NAME_BYTES
    )
    return is_valid_name and filesystem.get_file_info(f"{directory}/{name}").is_file
