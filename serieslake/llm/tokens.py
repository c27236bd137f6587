"""Tokenizers for DataFrames. Each sequence's ids are packed into one binary value as little-endian unsigned ints."""

import os
from dataclasses import dataclass, field
from hashlib import sha256
from pathlib import Path
from typing import Self

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from serieslake.llm.encoders import EncodeFn, build_encoder
from serieslake.llm.workers import flatten, cache_per_worker, unflatten


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer model. It is shipped to tasks, so executors do not need a copy of the model file."""

    model: bytes = field(repr=False)
    is_sentencepiece: bool
    id_bytes: int

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a SentencePiece `.model` or Hugging Face `.json` tokenizer from `folder` (default: `$TOKENIZER_DIR`)."""
        model = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        is_sentencepiece = name.endswith(".model")
        if is_sentencepiece:
            max_token_id = (
                sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size() - 1
            )
        else:
            max_token_id = max(
                tokenizers.Tokenizer.from_buffer(model).get_vocab().values()
            )
        return cls(model, is_sentencepiece, 2 if max_token_id < 2**16 else 4)

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the model file and the library name and version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.model
        ).hexdigest()

    def encoder(self, spark: SparkSession) -> EncodeFn:
        """Return a function that tasks can call to encode each text as packed token ids."""
        get_encoder = cache_per_worker(
            spark,
            build_encoder,
            self.model,
            self.is_sentencepiece,
            f"<u{self.id_bytes}",
        )
        return lambda texts: get_encoder()(texts)

    def pack(self, token_id: int) -> bytes:
        return token_id.to_bytes(self.id_bytes, "little")


def widen_ids(ids: pa.Array, id_bytes: int) -> pa.Array:
    """Repack token ids from `id_bytes` bytes each to 32 bits each."""
    data, offsets = flatten(ids)
    return unflatten(
        data.view(f"<u{id_bytes}").astype("<u4"), offsets * (4 // id_bytes)
    ).cast(pa.binary())


def widen_ids_column(ids_col: str, id_bytes: int) -> Column:
    """Apply `widen_ids` to a column using an Arrow UDF."""

    def widen_batch(values: pa.Array) -> pa.Array:
        return widen_ids(values, id_bytes)

    return arrow_udf(widen_batch, "binary")(ids_col)
