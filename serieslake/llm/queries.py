"""Predefined corpus queries. Each takes a SparkSession and the directory containing the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from serieslake.llm.contamination import find_contamination
from serieslake.llm.corpus import Corpus
from serieslake.llm.language import identify_languages, train_language_model
from serieslake.llm.line_dedup import drop_repeated_lines
from serieslake.llm.packing import chunk_documents, pack_chunks
from serieslake.llm.quality import STATISTICS, apply_quality_rules
from serieslake.llm.simhash import group_near_duplicates
from serieslake.llm.token_counts import count_tokens
from serieslake.llm.token_records import read_token_records, write_token_records
from serieslake.llm.tokens import Tokenizer, widen_ids_column
from serieslake.llm.toxicity import score_toxicity, train_toxicity_model
from serieslake.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from serieslake.scratch import materialize, new_scratch_path

# URL filtering rules for crawled pages, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
RECORD_TOKENIZER = "word_bpe_49k.json"
RECORD_END_ID = 1
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_END_ID = 2
SEQUENCE_TOKENS = 1024


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        Corpus(spark, data_dir).pages, create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, read them back, and give each one's place, length and checksum."""
    path = new_scratch_path(spark, "token-records")
    write_token_records(
        Corpus(spark, data_dir).documents,
        path,
        Tokenizer.load(RECORD_TOKENIZER),
        RECORD_END_ID,
    )
    return read_token_records(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after per-source boilerplate removal."""
    verdicts = apply_quality_rules(Corpus(spark, data_dir).documents, host="source")
    return verdicts.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text digest."""
    cleaned = drop_repeated_lines(Corpus(spark, data_dir).documents)
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    documents = Corpus(spark, data_dir).documents
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(Corpus(spark, data_dir).documents)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the 20% holdout set's labels."""
    corpus = Corpus(spark, data_dir)
    model = train_toxicity_model(
        corpus.documents, corpus.labels.filter(~_is_held_out())
    )
    scored = score_toxicity(corpus.documents, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence length. Uses a cold cache."""
    documents = Corpus(spark, data_dir).documents
    tokenizer = Tokenizer.load(SEQUENCE_TOKENIZER)
    counts = count_tokens(documents, tokenizer, new_scratch_path(spark, "token-counts"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    tokenizer = Tokenizer.load(SEQUENCE_TOKENIZER)
    chunks = chunk_documents(
        Corpus(spark, data_dir).documents, tokenizer, SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    checksummed = materialize(chunks).withColumn(
        "ids_crc32", crc32(widen_ids_column("ids", tokenizer.id_bytes))
    )
    return pack_chunks(checksummed.drop("ids"), SEQUENCE_TOKENS)


def _is_held_out() -> Column:
    """Return a predicate that selects a 20% holdout set by hashing `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
