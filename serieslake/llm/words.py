"""Vectorized tokenization and word hashing for batches of texts, without allocating a Python object per word."""

import numpy as np

# Table for `bytes.translate` that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
ASCII_FOLDING = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Entry n is a bitmask for the n lowest bytes.
LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
# 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


class Words:
    """An array-backed index of the space-delimited words in `texts`. Word positions are global across all texts."""

    def __init__(self, texts: list[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 8])
        word_boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(self._data, np.uint8) != ord(" "))) + 1
        )
        self._starts = word_boundaries[0::2].copy()
        self._eight_bytes_at = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        self.sizes = word_boundaries[1::2] - self._starts
        # The position of each text's first word, followed by the total word count.
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def heads(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as a little-endian integer."""
        return (
            self._eight_bytes_at[self._starts[positions]]
            & LOW_BYTE_MASKS[np.minimum(self.sizes[positions], 8)]
        )

    def hashes(self, positions: np.ndarray | slice) -> np.ndarray:
        """Hash each word using its first eight bytes, last eight bytes and length."""
        hashes = mix64(self.heads(positions))
        sizes = self.sizes[positions]
        long_indices = np.flatnonzero(sizes > 8)
        suffixes = self._eight_bytes_at[
            self._starts[positions][long_indices] + sizes[long_indices] - 8
        ]
        hashes[long_indices] = mix64(
            mix64(hashes[long_indices] + sizes[long_indices].astype(np.uint64))
            + suffixes
        )
        return hashes

    def phrase(self, position: int, length: int) -> tuple[bytes, ...]:
        """Return `length` consecutive words starting at `position`."""
        last = position + length - 1
        return tuple(
            self._data[
                self._starts[position] : self._starts[last] + self.sizes[last]
            ].split()
        )
