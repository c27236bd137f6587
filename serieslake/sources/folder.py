"""Read a directory of text files as a DataFrame with one row per file.

Files written by this library are hash-sharded across subdirectories, which tasks list in parallel. Files in the root
directory come from external writers, so their names are not decoded. Spark's built-in file sources are unsuitable:
they hold the entire listing on the driver and skip empty files, which are exactly what a crashed writer leaves behind.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from serieslake.filesystem import Folder
from serieslake.operators.latest import latest
from serieslake.scratch import materialize

DOCUMENT_SCHEMA = "file_name string, modified_at timestamp_ntz, content string"
LISTING_SCHEMA = "file_name string, modified_at timestamp_ntz, location string"

NUM_SHARDS = 256
FILES_PER_TASK = 10_000
FILES_PER_BATCH = 200

# Characters that are unsafe in Hadoop file names, and prefixes that hide a file from other Spark jobs.
UNSAFE_NAME_CHARS = re.compile(r"[%/:\x00-\x1f]")
HIDDEN_PREFIXES = (".", "_")
# Longer names are stored as `LONG_MARK` plus their digest; a sidecar file in `LONG_NAMES` holds the original name.
MAX_NAME_BYTES = 255
LONG_MARK, LONG_NAMES = "%%", "_long_names"


def get_storage_location(file_name: str) -> tuple[str, str]:
    """Return the shard directory and encoded name under which a file is stored.

    Unsafe characters are percent-encoded, and hidden or empty names are prefixed with %.
    """
    digest = sha256(file_name.encode())
    stored_name = UNSAFE_NAME_CHARS.sub(
        lambda match: quote(match.group(), safe=""), file_name
    )
    if not stored_name or stored_name.startswith(HIDDEN_PREFIXES):
        stored_name = f"%{stored_name}"
    if len(stored_name.encode()) > MAX_NAME_BYTES:
        stored_name = LONG_MARK + digest.hexdigest()
    return _shard_dir(int(digest.hexdigest(), 16) % NUM_SHARDS), stored_name


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path for use in Python tasks."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@"))


def read_folder(
    spark: SparkSession, path: str, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Read the files whose names start with `prefix` and end with `suffix`, both matched literally.

    Duplicate names resolve to the most recently modified file. The directory is listed once, eagerly. A file is opened
    only if its `content` is used, and after any filter on its name or modification time.
    """
    uri = Folder(spark, path).uri
    parallelism = spark.sparkContext.defaultParallelism
    shard_ids = spark.range(NUM_SHARDS + 1, numPartitions=min(parallelism, NUM_SHARDS))
    entries = shard_ids.mapInArrow(
        partial(_list_shards, uri, prefix, suffix), LISTING_SCHEMA
    )
    listing = materialize(latest(entries, ["file_name"], ["modified_at"]))
    num_partitions = max(parallelism, listing.count() // FILES_PER_TASK)
    return listing.repartition(num_partitions, "file_name").select(
        "file_name", "modified_at", _read_content(uri).alias("content")
    )


def _shard_dir(shard_id: int) -> str:
    return f"shard={shard_id:02x}"


def _list_shards(
    uri: str, prefix: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the matching files in the given shards. The ID `NUM_SHARDS` denotes the root directory."""
    filesystem, root = resolve_filesystem(uri)
    pattern = re.compile(f"{re.escape(prefix)}.*{re.escape(suffix)}", re.DOTALL)
    for shard_id in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        is_shard = shard_id < NUM_SHARDS
        directory = f"{root}/{_shard_dir(shard_id)}" if is_shard else root
        files = (
            entry for entry in _iter_dir_entries(filesystem, directory) if entry.is_file
        )
        named_files = (
            (
                (
                    _decode_file_name(filesystem, root, file.base_name)
                    if is_shard
                    else file.base_name
                ),
                file,
            )
            for file in files
        )
        matching_files = (
            (name, file) for name, file in named_files if pattern.fullmatch(name)
        )
        while chunk := dict(islice(matching_files, FILES_PER_BATCH)):
            modified_times = pa.array(
                [file.mtime_ns // 1000 for file in chunk.values()], pa.timestamp("us")
            )
            locations = [file.path for file in chunk.values()]
            yield pa.record_batch(
                {
                    "file_name": list(chunk),
                    "modified_at": modified_times,
                    "location": locations,
                }
            )


def _iter_dir_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[fs.FileInfo]:
    """Yield directory entries. Local listings are streamed, so can be any size; Arrow loads remote ones in full."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        )
    elif filesystem.get_file_info(directory).type != fs.FileType.NotFound:
        with os.scandir(directory) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)


def _decode_file_name(filesystem: fs.FileSystem, root: str, stored_name: str) -> str:
    """Recover the original file name from one encoded by `get_storage_location`."""
    if stored_name.startswith(LONG_MARK):
        return _read(filesystem, f"{root}/{LONG_NAMES}/{stored_name}").decode()
    return unquote(re.sub(r"\A%(?=[._]|\Z)", "", stored_name))


def _read_content(uri: str) -> Column:
    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, _ = resolve_filesystem(uri)
        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                locations = batch[start : start + FILES_PER_BATCH].to_pylist()
                yield pa.array(
                    [_read(filesystem, location) for location in locations], pa.binary()
                )

    return arrow_udf(read_batches, "binary")("location").cast("string")


def _read(filesystem: fs.FileSystem, location: str) -> bytes:
    with filesystem.open_input_file(location) as file:
        return file.read()
