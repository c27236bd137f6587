"""Store token ids in files of length-delimited records, with an index for random access.

A dataset is a directory containing `shards/part-NNNNNN.tfrecord` and the Parquet table `index`. Each record holds one
document's packed token ids in TFRecord framing:

    uint64 size | uint32 masked CRC-32C of the size | the ids | uint32 masked CRC-32C of the ids

The index stores each record's `doc_id`, `shard`, byte `offset`, `n_tokens` and `id_bytes` (bytes per token id). It is
committed last, so a dataset that has an index is complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from serieslake.filesystem import Folder
from serieslake.llm.checksums import masked_crc32c
from serieslake.llm.encoders import EncodeFn
from serieslake.llm.tokens import Tokenizer, widen_ids
from serieslake.llm.workers import BATCH_BYTES, slice_by_size, prepare_text_column
from serieslake.sources.folder import resolve_filesystem

INDEX_SCHEMA = (
    "doc_id long, shard long, record long, offset long, n_tokens long, id_bytes long"
)
SIZE_BYTES, CHECKSUM_BYTES = 8, 4
FRAME_BYTES = SIZE_BYTES + 2 * CHECKSUM_BYTES


def write_token_records(
    documents: DataFrame, path: str, tokenizer: Tokenizer, end_id: int
) -> None:
    """Write a new dataset at `path` with one record per row: the text's token ids followed by `end_id`.

    Records are sorted by ascending `doc_id` within and across shards, with nulls last and ties broken by text hash.
    Null or empty text produces only the end id, and empty input produces a dataset with no shards. Shard writes are
    atomic and idempotent: a retried task writes the same bytes.
    """
    spark = documents.sparkSession
    dataset = Folder(spark, path)
    if dataset.names():
        raise FileExistsError(f"{dataset.uri} is not empty")
    Folder(spark, f"{path}/shards").create()

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = documents.select(
        col("doc_id").cast("long"), prepare_text_column().alias("text")
    )
    write_partition = partial(
        _write_shard, dataset.uri, tokenizer.encoder(spark), tokenizer.pack(end_id)
    )
    index = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )
    index.write.parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (packed 32-bit token ids).

    Records are returned in file order, or in a deterministic random order if `shuffle_seed` is set. Only the index is
    shuffled; the ids are then fetched by offset. A corrupt record fails the read.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # The unpartitioned window only processes one row per shard.
    shard_start = F.sum("total").over(Window.orderBy("shard")) - col("total")
    start_in_shard = expr(f"(offset - record * {FRAME_BYTES}) div id_bytes")
    entries = index.join(
        shard_totals.select("shard", shard_start.alias("shard_start")), "shard"
    ).withColumn("start", col("shard_start") + start_in_shard)

    sort_keys = (
        ["start"]
        if shuffle_seed is None
        else [xxhash64(lit(shuffle_seed), "start"), "start"]
    )
    sorted_entries = entries.repartitionByRange(
        max(shard_totals.count(), 1), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    fetch_partition = partial(_fetch_batches, Folder(spark, path).uri)
    return sorted_entries.mapInArrow(
        fetch_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def frame(payloads: list[bytes]) -> list[bytes]:
    """Wrap each payload in TFRecord framing."""
    sizes = [len(payload).to_bytes(SIZE_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                sizes,
                masked_crc32c(sizes),
                payloads,
                masked_crc32c(payloads),
                strict=True,
            ),
        )
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shards/part-{shard:06d}.tfrecord"


def _write_shard(
    uri: str, encode: EncodeFn, end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, root = resolve_filesystem(uri)
    shard = TaskContext.get().partitionId()
    temp_path = f"{root}/shards/_draft-{uuid4().hex}"
    records_written = 0
    with filesystem.open_output_stream(temp_path) as stream:
        for batch in chain([first_batch], batches):
            records = frame([ids + end for ids in encode(batch["text"]).to_pylist()])
            sizes = np.array([len(record) for record in records])
            entries = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(records), shard),
                "record": records_written + np.arange(len(records)),
                "offset": stream.tell() + np.cumsum(sizes) - sizes,
                "n_tokens": (sizes - FRAME_BYTES) // len(end),
                "id_bytes": np.full(len(records), len(end)),
            }
            stream.write(b"".join(records))
            records_written += len(records)
            yield pa.record_batch(entries)
    filesystem.move(temp_path, _shard_path(root, shard))


def _fetch_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_by_size(batch["n_tokens"], BATCH_BYTES // 4):
            entries = batch[batch_slice]
            ids = widen_ids(
                pa.array(_fetch_payloads(uri, entries), pa.binary()),
                entries["id_bytes"][0].as_py(),
            )
            n_tokens = pc.divide(pc.binary_length(ids).cast(pa.int64()), 4)
            yield entries.select(["doc_id", "start"]).append_column(
                "n_tokens", n_tokens
            ).append_column("ids", ids)


def _fetch_payloads(uri: str, entries: pa.RecordBatch) -> list[bytes]:
    """Read and verify the payloads for the given index entries, coalescing adjacent records into one request."""
    filesystem, root = resolve_filesystem(uri)
    shards = entries["shard"].to_numpy()
    offsets = entries["offset"].to_numpy()
    end_offsets = (
        offsets
        + entries["n_tokens"].to_numpy() * entries["id_bytes"].to_numpy()
        + FRAME_BYTES
    )
    read_order = np.lexsort((offsets, shards))

    records = [b""] * len(read_order)
    for shard_rows in np.split(
        read_order, np.flatnonzero(np.diff(shards[read_order])) + 1
    ):
        with filesystem.open_input_file(
            _shard_path(root, shards[shard_rows[0]])
        ) as file:
            for contiguous_rows in np.split(
                shard_rows,
                np.flatnonzero(offsets[shard_rows[1:]] != end_offsets[shard_rows[:-1]])
                + 1,
            ):
                start = offsets[contiguous_rows[0]]
                data = file.read_at(end_offsets[contiguous_rows[-1]] - start, start)
                for row in contiguous_rows:
                    records[row] = data[offsets[row] - start : end_offsets[row] - start]

    payloads = [
        record[SIZE_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES] for record in records
    ]
    for row, (actual, expected) in enumerate(
        zip(records, frame(payloads), strict=True)
    ):
        if actual != expected:
            raise OSError(
                f"damaged record at byte {offsets[row]} of {_shard_path(root, shards[row])}"
            )
    return payloads
