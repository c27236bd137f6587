"""Deduplicate lines across documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    octet_length,
    replace,
    struct,
    zeroifnull,
)

from serieslake.llm.frames import document_key, with_lookup_columns, remove_lines
from serieslake.llm.repeats import MAX_BROADCAST_WORDS, find_duplicate_candidates
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Remove lines that appear in at least `min_documents` documents from `text`, and add `n_lines` and `n_dropped`.

    Lines are split on line feeds and normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. Lines
    with fewer than `min_length` code points after normalization are kept. `keep_first` also keeps each line's earliest
    occurrence in the document with the smallest id (nulls last). A null or empty text counts as one empty line and is
    returned unchanged.

    Bloom filters exclude lines that are definitely unique. The remaining candidates are compared by their full text,
    so the result is exact.
    """
    if min_documents < 2:
        raise ValueError("a repeated line takes at least two documents")
    n_line_feeds = octet_length("text") - octet_length(replace("text", lit("\n")))
    n_lines = zeroifnull(n_line_feeds).cast("long") + 1
    total_lines = documents.agg(zeroifnull(F.sum(n_lines))).first()[0]
    lines_df = find_duplicate_candidates(
        documents, _normalize_lines, total_lines, max_broadcast_words
    )
    candidates_df = materialize(
        lines_df.filter(length(col("part").cast("string")) >= min_length)
    )
    duplicates_df = _confirm_duplicates(candidates_df, min_documents, keep_first)
    return with_lookup_columns(
        documents,
        document_key(),
        materialize(
            duplicates_df.groupBy("key").agg(collect_set("number").alias("numbers"))
        ),
        lambda match: {
            "text": remove_lines(col("text"), match["numbers"]),
            "n_lines": n_lines,
            "n_dropped": zeroifnull(array_size(match["numbers"])).cast("long"),
        },
    )


def _confirm_duplicates(
    candidates_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the candidate lines that are confirmed duplicates and should be removed."""
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key", "number")
    counts_df = candidates_df.groupBy("part").agg(
        count_distinct("key").alias("having"), F.min(sort_key).alias("first")
    )
    repeated_df = counts_df.filter(col("having") >= min_documents)
    if keep_first:
        return lookup_join(candidates_df, materialize(repeated_df), "part").filter(
            sort_key != col("first")
        )
    return lookup_join(
        candidates_df, materialize(repeated_df.select("part")), "part", "left_semi"
    )


def _normalize_lines(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]
