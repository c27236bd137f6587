"""Encode arrays of texts as token ids within a Spark task.

Most tokenizers encode each word independently, and most words in a corpus are repeats. Texts are therefore split at
word boundaries, and only words missing from the worker's cache are tokenized. The ids match those of the unsplit text.
"""

import os
from collections.abc import Callable
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from serieslake.llm.workers import flatten, slice_by_size, unflatten

# Maps UTF-8 texts to token ids, packed into one binary value per text.
EncodeFn = Callable[[pa.Array], pa.Array]

# Tokenizer libraries use about 100 times the input size in memory.
TOKENIZER_BATCH_BYTES = 2**14
# Each cache entry takes about 35 bytes.
MAX_CACHED_WORDS = 1_500_000
MAX_CACHED_WORD_LENGTH = 48

# Text is split wherever a character is followed by one of a higher rank.
LETTER, PUNCTUATION, SPACE = range(3)
NEXT_BYTE_RANKS = bytes(
    SPACE if byte in b" \n" else PUNCTUATION if byte in b".,;:!?" else LETTER
    for byte in range(256)
)
# One character from each class that a pre-tokenizer may distinguish.
PROBE_CHARACTERS = "sSé1.'- \n"


def build_encoder(model: bytes, is_sentencepiece: bool, id_type: str) -> EncodeFn:
    """Build an encoder from a serialized tokenizer, with special tokens, truncation and padding disabled."""
    if is_sentencepiece:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return _make_packed_encoder(
            lambda texts: processor.encode(texts, num_threads=1), id_type
        )

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    splitter = WordSplitter()
    if splitter.suits(tokenizer):
        return WordCache(
            _make_packed_encoder(WordEncoder(tokenizer).of, id_type), splitter
        ).encode
    return _make_packed_encoder(partial(_ids_of, tokenizer), id_type)


class WordSplitter:
    """Splits texts between a letter and punctuation, and before whitespace that follows either."""

    def __init__(self):
        ranks = np.full((256, 256), SPACE, np.uint8)
        for character in filter(str.isprintable, map(chr, range(0x21, 0x800))):
            *lead_bytes, last_byte = character.encode()
            # A lowercasing tokenizer expands the dotted capital I into a letter and a combining mark.
            ranks[lead_bytes or slice(None), last_byte] = (
                LETTER if character.lower().isalpha() else PUNCTUATION
            )
        self._rank_of_last_two_bytes = ranks.ravel()

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, and offsets: each text's first word index, followed by the word count."""
        data, offsets = flatten(texts)
        padded = b"  " + data.tobytes()
        ranks = np.frombuffer(padded.translate(NEXT_BYTE_RANKS), np.uint8)[2:]
        candidates = np.flatnonzero(ranks > LETTER)
        two_bytes_before = np.ndarray(len(data), ">u2", padded, strides=(1,))[
            candidates
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            self._rank_of_last_two_bytes[two_bytes_before] < ranks[candidates]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten(data, boundaries), np.searchsorted(boundaries, offsets)

    def suits(self, tokenizer: tokenizers.Tokenizer) -> bool:
        """Check that the tokenizer also splits at these boundaries, using every sequence of four probe characters."""
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or getattr(tokenizer.model, "dropout", None):
            return False
        if any(
            token.rstrip or token.single_word or len(self._words(token.content)) > 1
            for token in added_tokens
        ):
            return False

        probe = "".join(chain.from_iterable(product(PROBE_CHARACTERS, repeat=4)))
        words = self._words(probe)
        pre_tokens = {word: _pre_tokenize(tokenizer, word) for word in set(words)}
        return _pre_tokenize(tokenizer, probe) == [
            pre_token for word in words for pre_token in pre_tokens[word]
        ]

    def _words(self, text: str) -> list[str]:
        words, _ = self.cut(pa.array([text.encode()]))
        return [word.decode() for word in words.to_pylist()]


class WordEncoder:
    """Encodes individual words.

    Normalization and pre-tokenization dominate the tokenizer's runtime, but only remap characters in alphabetic words.
    The mapping for each letter is precomputed so that these words can be passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        # Maps each separator that may precede an alphabetic word to its token ids and the prefix it adds to the word.
        self._leads: dict[str, tuple[list[int], str]] = {}
        self._spellings: dict[int, str] = {}
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if _pre_tokenize(tokenizer, "a") == ["a"] and not any(
            text.isalpha() or text[:1].isspace() for text in added
        ):
            self._learn_spellings()
        self._letters = frozenset(map(chr, self._spellings))

    def of(self, words: list[str]) -> list[list[int]]:
        return [self._of_one(word) for word in words]

    def _of_one(self, word: str) -> list[int]:
        separator_encoding = self._leads.get(word[:1])
        letters = word[1:]
        if (
            separator_encoding
            and 0 < len(letters) <= MAX_CACHED_WORD_LENGTH
            and self._letters.issuperset(letters)
        ):
            ids, prefix = separator_encoding
            return ids + [
                token.id
                for token in self._tokenize(prefix + letters.translate(self._spellings))
            ]
        return _ids_of(self._tokenizer, [word])[0]

    def _learn_spellings(self) -> None:
        pre_tokenize = partial(_pre_tokenize, self._tokenizer)
        for letter in filter(str.isalpha, map(chr, range(0x800))):
            normalized = "".join(pre_tokenize(letter))
            if pre_tokenize(f"a{letter}a{letter}{letter}") == [
                f"a{normalized}a{normalized}{normalized}"
            ]:
                self._spellings[ord(letter)] = normalized
        probe_word = "a" * MAX_CACHED_WORD_LENGTH
        for separator in " \n":
            *leading, last = pre_tokenize(separator + probe_word)
            if last.endswith(probe_word):
                ids = [
                    token.id
                    for pre_token in leading
                    for token in self._tokenize(pre_token)
                ]
                self._leads[separator] = (ids, last.removesuffix(probe_word))


class WordCache:
    """Encodes texts word by word, keeping the token ids of up to `size` words in a FIFO cache."""

    def __init__(
        self, encode: EncodeFn, splitter: WordSplitter, size: int = MAX_CACHED_WORDS
    ):
        self._encode = encode
        self._cutter = splitter
        self._size = size
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = self._cutter.cut(texts)
        dict_encoded = words.dictionary_encode()
        ids, offsets = flatten(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return unflatten(ids, offsets[first_word_indices])

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], unique_words)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())

        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new_words = unique_words.take(miss_indices)
        new_entries = pa.table({"word": new_words, "ids": self._encode(new_words)})
        cacheable_entries = new_entries.filter(
            pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_LENGTH)
        )
        self._known = pa.concat_tables([self._known, cacheable_entries])[-self._size :]

        order = np.empty(len(unique_words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(unique_words)
        )
        return pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks]).take(
            order
        )


def _ids_of(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _pre_tokenize(tokenizer: tokenizers.Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize `text`, returning the inputs to the tokenizer's model."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]


def _make_packed_encoder(
    tokenize: Callable[[list[str]], list[list[int]]], id_type: str
) -> EncodeFn:
    def encode_batch(texts: pa.Array) -> pa.Array:
        id_lists = tokenize(
            [
                text.decode(errors="replace")
                for text in texts.to_numpy(zero_copy_only=False)
            ]
        )
        ids = np.fromiter(chain.from_iterable(id_lists), id_type)
        return unflatten(ids, np.cumsum([0, *map(len, id_lists)]) * ids.itemsize)

    return lambda texts: pa.concat_arrays(
        [
            encode_batch(texts[span])
            for span in slice_by_size(pc.binary_length(texts), TOKENIZER_BATCH_BYTES)
        ]
    )
