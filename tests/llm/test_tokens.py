"""Test that per-word encoding matches full-text encoding and that token counts are cached."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import monotonically_increasing_id, trim
from tokenizers import pre_tokenizers

from serieslake.llm import token_counts
from serieslake.llm.encoders import WordCache, WordSplitter, build_encoder
from serieslake.llm.queries import cached_token_counts
from serieslake.llm.token_counts import count_tokens
from serieslake.llm.tokens import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    reference_token_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = (
    *"aBs1.,!?'-<| \n\t\r\x0b\x1c\x00éßİΣ×漢🙂́\u0085  ;",
    "  ",
    "'ll",
    "<|endoftext|>",
)


def as_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_word_splitting_preserves_token_ids(name):
    model = Tokenizer.load(name).model
    assert WordSplitter().suits(tokenizers.Tokenizer.from_buffer(model))

    rng = random.Random(5)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(6_000)
    ]
    texts += [f"a{c}.{c} {c}\n{c},{c}  {c}" for c in map(chr, range(0x900))]
    encode = build_encoder(model, False, "<u2")
    batches = (texts[:3_000], [""], texts[3_000:])
    ids = [
        np.frombuffer(ids, "<u2").tolist()
        for batch in batches
        for ids in encode(as_array(batch)).to_pylist()
    ]
    assert ids == reference_token_ids(
        name, [text for batch in batches for text in batch]
    )


@pytest.mark.parametrize(
    "splitting",
    [
        None,
        pre_tokenizers.WhitespaceSplit(),
        pre_tokenizers.ByteLevel(add_prefix_space=True),
    ],
    ids=["none", "at spaces only", "with a leading space"],
)
def test_incompatible_pre_tokenizer_falls_back_to_full_text_encoding(splitting):
    tokenizer = tokenizers.Tokenizer.from_buffer(Tokenizer.load(BYTE_LEVEL).model)
    tokenizer.pre_tokenizer = splitting
    text = "Well, so it goes.\nOr not."
    assert not WordSplitter().suits(tokenizer)
    (ids,) = build_encoder(tokenizer.to_str().encode(), False, "<u4")(
        as_array([text])
    ).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text).ids


def test_word_cache_is_bounded_and_encodes_only_misses():
    encoder_calls = []
    cache = WordCache(
        lambda words: encoder_calls.append(words.to_pylist()) or words,
        WordSplitter(),
        size=3,
    )
    for text in (" a b a", " b c d", " a d"):
        assert cache.encode(as_array([text])).to_pylist() == [text.encode()]
    assert encoder_calls == [[b" a", b" b"], [b" c", b" d"], [b" a"]]


def test_query_counts_match_reference_tokenizer(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    counts = map(len, reference_token_ids(BYTE_LEVEL, [text for _, text in rows]))
    assert row_multiset(cached_token_counts(spark, small_dir)) == Counter(
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(rows, counts, strict=True)
    )


def test_handles_edge_cases_and_empty_input(make_documents, as_on_large_data, tmp_path):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECES))
    )
    documents = with_conflicting_columns(make_documents(EDGE_CASE_DOCUMENTS))
    tokenizer = Tokenizer.load(PIECES)
    assert count_tokens(documents.limit(0), tokenizer, str(tmp_path)).isEmpty()
    assert row_multiset(count_tokens(documents, tokenizer, str(tmp_path))) == Counter(
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")), False)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_appends_only_distinct_cache_misses(spark, make_documents, tmp_path):
    def get_cache_hits(rows, tokenizer_name, **options):
        counts_df = count_tokens(
            make_documents(rows),
            Tokenizer.load(tokenizer_name),
            str(tmp_path),
            **options,
        )
        return {
            doc_id
            for doc_id, was_cached in row_multiset(counts_df, "doc_id", "was_cached")
            if was_cached
        }

    old_text = generate_text(1, 9)
    new_text = generate_text(2, 9)
    assert (
        get_cache_hits([(1, old_text), (2, old_text), (3, None), (4, "")], BYTE_LEVEL)
        == set()
    )
    assert get_cache_hits(
        [(5, old_text), (6, new_text), (7, new_text)], BYTE_LEVEL
    ) == {5}
    assert get_cache_hits(
        [(8, f" {new_text} ")], BYTE_LEVEL, normalised=trim("text")
    ) == {8}
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert get_cache_hits([(1, old_text)], WORD_LEVEL) == set()


def test_encodes_duplicate_rows_once(
    spark, make_documents, as_on_large_data, tmp_path, monkeypatch
):
    # The stub returns a unique count per evaluation, so encoding a text twice would add an extra cache row.
    monkeypatch.setattr(
        token_counts, "_n_tokens", lambda *_: monotonically_increasing_id()
    )
    rows = 50 * [(1, "one"), (None, "other")]
    assert (
        count_tokens(
            make_documents(rows), Tokenizer.load(BYTE_LEVEL), str(tmp_path)
        ).count()
        == 100
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2
