"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from serieslake.llm.bins import tightest_plan
from serieslake.llm.frames import unique_column_name, with_lookup_columns
from serieslake.llm.tokens import Tokenizer
from serieslake.llm.workers import BATCH_BYTES, map_text_batches
from serieslake.operators.ordered import with_running_total
from serieslake.scratch import materialize

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_bin",
    "first_bin",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of `capacity` tokens; the first may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and the packed
    `ids`. A null or empty text yields one chunk containing only `end_id`. Duplicate rows are preserved.
    """
    encode = tokenizer.encoder(documents.sparkSession)
    packed_end = tokenizer.pack(end_id)
    id_bytes = tokenizer.id_bytes
    chunk_bytes = capacity * id_bytes

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[max(stop - chunk_bytes, 0) : stop]
            for stop in reversed(range(len(ids), 0, -chunk_bytes))
        ]

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_ids(ids + packed_end) for ids in encode(texts).to_pylist()],
            pa.list_(pa.binary()),
        )

    return (
        documents.select(
            "doc_id",
            map_text_batches(encode_and_chunk, "array<binary>", 2 * BATCH_BYTES).alias(
                "pieces"
            ),
        )
        .withColumn(
            "shortfall", capacity - floor(F.length(col("pieces")[0]) / id_bytes)
        )
        .select("doc_id", "shortfall", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            greatest(
                col("piece").cast("long") * capacity - col("shortfall"), lit(0)
            ).alias("start"),
            floor(F.length("ids") / id_bytes).alias("length"),
            "ids",
        )
    )


def pack_chunks(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Chunks need a `doc_id`, a `piece` index and a `length` from 1 to `capacity`; any other length raises ValueError.
    Bin packing is global: bins are planned from the length histogram of the whole corpus, then chunks fill the slots
    for their length in `doc_id` and `piece` order. Duplicate rows are assigned separate slots.
    """
    row_id = unique_column_name()
    indexed_df = materialize(
        chunks_df.withColumn(row_id, monotonically_increasing_id())
    )
    lengths_df = indexed_df.select(
        col(row_id).alias("key"), "doc_id", "piece", "length", lit(1).alias("one")
    )

    histogram = dict(
        lengths_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slot_index = col("rank") - col("first_rank")
    assignments_df = (
        with_running_total(
            lengths_df, ["length"], ["doc_id", "piece", "key"], "one", "rank"
        )
        .join(broadcast(_slots(chunks_df.sparkSession, histogram, capacity)), "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .select(
            "key",
            (col("first_bin") + floor(slot_index / col("per_bin"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_index % col("per_bin") * col("length")).alias(
                "offset"
            ),
        )
    )
    output_cols = ("sequence_id", "offset")
    return with_lookup_columns(
        indexed_df,
        col(row_id),
        assignments_df,
        lambda match: {name: match[name] for name in output_cols},
    ).drop(row_id)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its packed `ids`, plus the `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _slots(spark: SparkSession, histogram: dict[int, int], capacity: int) -> DataFrame:
    """Build a lookup table of rank ranges by bin pattern and chunk length. It has a few rows per possible length."""
    slots = []
    assigned_counts = dict.fromkeys(histogram, 0)
    first_bin = 0
    for pattern in tightest_plan(histogram, capacity):
        offset = 0
        for length, per_bin in pattern.pieces.items():
            last_rank = assigned_counts[length] + per_bin * pattern.bins
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    last_rank,
                    per_bin,
                    first_bin,
                    offset,
                )
            )
            assigned_counts[length] = last_rank
            offset += per_bin * length
        first_bin += pattern.bins
    columns = {
        name: pa.array([slot[i] for slot in slots], pa.int64())
        for i, name in enumerate(SLOT_COLUMNS)
    }
    return spark.createDataFrame(pa.table(columns))
