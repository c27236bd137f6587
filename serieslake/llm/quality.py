"""Quality filters: per-document text statistics and per-host boilerplate line removal."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from serieslake.llm.frames import (
    document_key,
    with_lookup_columns,
    with_derived_columns,
    remove_lines,
)
from serieslake.llm.workers import map_texts
from serieslake.operators.skew import lookup_join
from serieslake.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
WINDOW_WORDS = 5


@dataclass(frozen=True)
class TextThresholds:
    """A text fails if it has fewer than `min_words` words, or over `max_repeat_percent` of them in repeated n-grams."""

    min_words: int = 10
    max_repeat_percent: int = 20


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents with too little content left.

    A line is removed if it appears in more than `max_documents` of a host's documents, or in at least `min_documents`
    that make up more than `max_share` of them. A document with removed lines is flagged as depleted if it retains fewer
    than `min_kept_words` words, or less than `min_kept_share` of its words.
    """

    max_documents: int = 20
    min_documents: int = 3
    max_share: float = 0.3
    min_kept_words: int = 10
    min_kept_share: float = 0.2


def apply_quality_rules(
    documents: DataFrame,
    host: str,
    text_thresholds: TextThresholds = TextThresholds(),
    boilerplate_thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Apply `add_text_statistics`, then `remove_boilerplate`, and add `kept`: neither `base_failed` nor `depleted`."""
    cleaned = remove_boilerplate(
        add_text_statistics(documents, text_thresholds), host, boilerplate_thresholds
    )
    return cleaned.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def add_text_statistics(
    documents: DataFrame, thresholds: TextThresholds = TextThresholds()
) -> DataFrame:
    """Add text statistics and the `base_failed` flag. Words are split on ASCII whitespace.

    The statistics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in 5-grams that occur more than once). Null or empty text
    gets zero for all of them and fails the check.
    """

    def build_output_columns(stats: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * stats["n_repeat_words"]
            > thresholds.max_repeat_percent * stats["n_words"]
        )
        failed = (stats["n_words"] < thresholds.min_words) | is_repetitive
        return {**{name: stats[name] for name in STATISTICS}, "base_failed": failed}

    return with_derived_columns(
        documents,
        map_texts(
            _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
        ),
        build_output_columns,
    )


def remove_boilerplate(
    documents: DataFrame,
    host: str,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove each host's frequent lines from `text`, and add `n_removed_lines` and the `depleted` flag.

    Lines are compared by a 64-bit hash after lowercasing A-Z, normalizing whitespace and replacing each digit with
    zero. Blank lines are never removed, so null or empty text is unchanged and not depleted. A line counts once per
    document, and documents with a null `host` are grouped as one host.
    """
    profiles = materialize(
        documents.select(
            document_key().alias("key"),
            xxhash64(host).alias("host"),
            map_texts(
                _profile_lines,
                "total_words long, lines array<struct<number: int, line: long, words: int>>",
            ).alias("p"),
        ).select("key", "host", "p.*")
    )
    lines = profiles.select("key", "host", "total_words", inline("lines"))
    boilerplate = materialize(_find_frequent_lines(lines, profiles, thresholds))

    kept_words = col("total_words") - F.sum("words")
    is_depleted = kept_words < greatest(
        lit(thresholds.min_kept_words), thresholds.min_kept_share * col("total_words")
    )
    # Include the host in the key: a document can appear under two hosts and have different lines removed for each.
    removals = (
        lookup_join(lines, boilerplate, ["host", "line"], "left_semi")
        .distinct()
        .groupBy(struct("key", "host").alias("key"), "total_words")
        .agg(collect_list("number").alias("numbers"), is_depleted.alias("depleted"))
    )
    return with_lookup_columns(
        documents,
        struct(document_key().alias("key"), xxhash64(host).alias("host")),
        materialize(removals),
        lambda removal: {
            "text": remove_lines(col("text"), removal["numbers"]),
            "n_removed_lines": zeroifnull(array_size(removal["numbers"])).cast("long"),
            "depleted": coalesce(removal["depleted"], lit(False)),
        },
    )


def _find_frequent_lines(
    lines: DataFrame, profiles: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    doc_count = count_distinct("key")
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("having"))
    candidates = materialize(
        line_counts.filter(
            col("having") >= min(thresholds.min_documents, thresholds.max_documents + 1)
        )
    )
    host_totals = materialize(profiles.groupBy("host").agg(doc_count.alias("total")))
    max_doc_count = least(
        lit(thresholds.max_documents), thresholds.max_share * col("total")
    )
    return (
        lookup_join(candidates, host_totals, "host")
        .filter(col("having") > max_doc_count)
        .select("host", "line")
    )


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + UTF8_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words),
    )


def _count_words_in_repeats(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(WINDOW_WORDS)), strict=False)
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    n_covered = covered_until = 0
    for end, ngram in enumerate(ngrams, WINDOW_WORDS):
        if ngram_counts[ngram] > 1:
            n_covered += min(WINDOW_WORDS, end - covered_until)
            covered_until = end
    return n_covered


def _profile_lines(text: bytes) -> tuple[int, list[tuple[int, int, int]]]:
    """Return the total word count and a (line number, signed hash, word count) tuple for each non-blank line."""
    words_by_line = map(
        bytes.split, text.lower().translate(DIGITS_TO_ZERO).split(b"\n")
    )
    lines = [
        (n, xxh3_64_intdigest(b" ".join(words)) - 2**63, len(words))
        for n, words in enumerate(words_by_line)
        if words
    ]
    return sum(n_words for _, _, n_words in lines), lines
