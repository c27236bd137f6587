"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last return documents.
Null text is treated as empty throughout, and columns outside the document schema are ignored.
"""

from argparse import ArgumentParser
from contextlib import ExitStack
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from serieslake.filesystem import Folder
from serieslake.llm.contamination import find_contamination
from serieslake.llm.corpus import DOCUMENT_COLUMNS, Corpus
from serieslake.llm.line_dedup import drop_repeated_lines
from serieslake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from serieslake.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENIZER, SEQUENCE_TOKENS
from serieslake.llm.simhash import drop_near_duplicates
from serieslake.llm.tokens import Tokenizer, widen_ids_column
from serieslake.llm.toxicity import score_toxicity, train_toxicity_model
from serieslake.scratch import materialize, scratch_scope, staged
from serieslake.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Duplicates get the same prediction."""
    corpus = Corpus(spark, sf_dir)
    scored = score_toxicity(docs, train_toxicity_model(corpus.documents, corpus.labels))
    return scored.filter(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in at least ten documents, keeping the first occurrence.

    Documents that become blank are dropped. Documents that were already blank are kept.
    """
    cleaned = drop_repeated_lines(docs, keep_first=True)
    is_unchanged = col("n_dropped") == 0
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. All blank documents form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark. Blank documents are kept."""
    flagged = find_contamination(docs, Corpus(spark, sf_dir).benchmark)
    return flagged.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk of each input row with its packed token ids, their checksum, and its position in a sequence."""
    tokenizer = Tokenizer.load(SEQUENCE_TOKENIZER)
    packed = pack_chunks(
        chunk_documents(docs, tokenizer, SEQUENCE_TOKENS, SEQUENCE_END_ID),
        SEQUENCE_TOKENS,
    )
    checksum = crc32(widen_ids_column("ids", tokenizer.id_bytes)).alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is retained until the next stage's output is materialized."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents
    stack = ExitStack()
    with stack:
        for _, stage in cleaning_stages:
            with stack.pop_all(), scratch_scope():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(packing_stage(spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `work_dir` so an interrupted run resumes after its last completed stage.

    Each stage writes to a new directory, then publishes a completion marker keyed by its input path. The tables at
    `sf_dir` must not change between runs.
    """
    checkpoints = Folder(spark, work_dir)
    input_path = Folder(spark, sf_dir).uri
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        marker = f"{name}-{sha256(input_path.encode()).hexdigest()}.done"
        if not checkpoints.has(marker):
            attempt_dir = f"{name}-{uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{checkpoints.uri}/{attempt_dir}"
                )
            checkpoints.publish_text(marker, attempt_dir)
        input_path = checkpoints.read_text(marker)
        docs = spark.read.parquet(f"{checkpoints.uri}/{input_path}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the new Parquet folder for the sequences")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, from which a stopped run resumes",
    )
    args = parser.parse_args()
    with build_session() as spark:
        chunks = (
            run_with_checkpoints(spark, args.corpus, args.work)
            if args.work
            else run(spark, args.corpus)
        )
        assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
