"""Count tokens with a persistent cache, so each distinct text is tokenized once within and across corpus releases."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)

from serieslake.filesystem import Folder
from serieslake.llm.frames import deduplicate_selected_keys
from serieslake.llm.tokens import Tokenizer
from serieslake.llm.workers import BATCH_BYTES, map_text_batches
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize

CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalised: Column | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `was_cached` (cached before this call).

    Sizes, digests and token counts are computed from the `normalised` expression, which defaults to the raw text. Null
    is treated as empty text, and invalid UTF-8 as replacement characters. Duplicate rows each get their own result.

    The cache is a Parquet table at `cache_path`, keyed by tokenizer version and the SHA-256 of the content. One text is
    tokenized per missing digest, and the new counts are appended. The cache is append-only, so an interrupted run keeps
    its committed entries, and duplicate entries are harmless.
    """
    spark = documents.sparkSession
    cache = Folder(spark, f"{cache_path}/tokenizer={tokenizer.version}")
    cache.create()

    content = make_valid_utf8(
        coalesce(col("text") if normalised is None else normalised, lit(""))
    )
    texts = documents.select("doc_id", content.alias("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    digests = materialize(
        texts.select(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )
    representatives = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Include doc_id in the key so that heavily duplicated texts do not cause skew.
    dedup_key = struct("doc_id", "digest")
    cache_misses = materialize(
        representatives.join(_read_cache(spark, cache), "digest", "left_anti").select(
            dedup_key.alias("key")
        )
    )

    if not cache_misses.isEmpty():
        uncached = deduplicate_selected_keys(texts, dedup_key, cache_misses)
        uncached.select(
            "digest", _n_tokens(spark, tokenizer).alias("n_tokens")
        ).write.mode("append").parquet(cache.uri)

    new_digests = cache_misses.select("key.digest", lit(True).alias("new"))
    counts = _read_cache(spark, cache).distinct().join(new_digests, "digest", "left")
    return lookup_join(digests, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", col("new").isNull().alias("was_cached")
    )


def _read_cache(spark: SparkSession, cache: Folder) -> DataFrame:
    return spark.read.schema(CACHE_SCHEMA).parquet(cache.uri)


def _n_tokens(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    encode = tokenizer.encoder(spark)
    id_bytes = tokenizer.id_bytes

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pc.divide(pc.binary_length(encode(texts)), id_bytes)

    return map_text_batches(count_batch_tokens, "long", 2 * BATCH_BYTES)
