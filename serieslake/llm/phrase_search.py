"""Multi-pattern phrase search using the Wu-Manber algorithm (1994), with words as the alphabet."""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from serieslake.llm.words import Words, mix64

MAX_BLOCK_WORDS = 3
# Number of words scanned by each cursor. All cursors advance in a single vectorized operation.
WORDS_PER_CURSOR = 128
# LRU cache size for materialized buckets, since thousands of source texts may share a frequently matched phrase.
OPEN_BUCKETS = 2**14


class PhraseSearch:
    """Searches for the phrases of `length` words that begin at positions `starts` in `source`."""

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length = length
        self._source = source
        self._block = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        self._last_block = length - self._block

        # Shift table: how far a window can advance before its last block could fall within a phrase.
        n_slots = max(2**20, 2 ** (4 * len(starts)).bit_length())
        self._shifts = np.full(
            n_slots, self._last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(source, starts + offset)] = (
                self._last_block - offset
            )

        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._starts = starts[order]
        self._open_bucket = lru_cache(OPEN_BUCKETS)(self._spell_out)

    def occurrences(self, words: Words) -> Iterator[tuple[int, frozenset[int]]]:
        """Yield (position, source text indices) for each phrase match that lies within a single text of `words`."""
        starts = self._stops(words)
        starts = starts[words.owners(starts) == words.owners(starts + self.length - 1)]
        keys = self._bucket_keys(words, starts)
        buckets = np.stack(
            [
                starts,
                np.searchsorted(self._keys, keys),
                np.searchsorted(self._keys, keys, "right"),
            ],
            1,
        )

        for position, bucket_start, bucket_end in buckets[
            buckets[:, 1] < buckets[:, 2]
        ].tolist():
            if text_indices := self._open_bucket(bucket_start, bucket_end).get(
                words.phrase(position, self.length)
            ):
                yield position, text_indices

    def _spell_out(
        self, bucket_start: int, bucket_end: int
    ) -> dict[tuple[bytes, ...], frozenset[int]]:
        """Map each distinct phrase in a bucket to the indices of the source texts that contain it."""
        starts = self._starts[bucket_start:bucket_end]
        texts_by_phrase = defaultdict(list)
        for start, text_index in zip(
            starts.tolist(), self._source.owners(starts).tolist(), strict=True
        ):
            texts_by_phrase[self._source.phrase(start, self.length)].append(text_index)
        return {
            phrase: frozenset(text_indices)
            for phrase, text_indices in texts_by_phrase.items()
        }

    def _stops(self, words: Words) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot skip."""
        n_windows = len(words) - self.length + 1
        cursors = np.arange(0, n_windows, WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors + self._last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, words: Words, positions: np.ndarray) -> np.ndarray:
        return _hash_ngrams(words, positions, self._block) & (len(self._shifts) - 1)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build each window's bucket key from its suffix block hash (high bits) and its prefix hash (low bits)."""
        suffix_hashes = _hash_ngrams(words, starts + self._last_block, self._block)
        return suffix_hashes << 32 | _hash_ngrams(words, starts, self._last_block) >> 32


def _hash_ngrams(words: Words, positions: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` words starting at each position. At least one word is always hashed."""
    hashes = words.hashes(positions)
    for offset in range(1, length):
        hashes = mix64(hashes) + words.hashes(positions + offset)
    return hashes
