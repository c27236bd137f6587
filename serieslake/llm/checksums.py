"""Vectorized CRC-32C for batches of byte strings. The standard library only provides zlib's CRC-32."""

from collections.abc import Sequence

import numpy as np

# The Castagnoli polynomial, bit-reversed.
POLYNOMIAL = 0x82F63B78
# The four bytes that advance a zero register to all ones, the CRC-32C initial value.
INIT_PREFIX = bytes.fromhex("54641f64")
# The offset that the TFRecord format adds to a rotated checksum.
MASK_DELTA = 0xA282EAD8


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message.

    A CRC is linear, and leading zeros leave a zero register unchanged. Each message is therefore left-padded to whole
    words, and adjacent words are combined pairwise, across all messages at once, until one word per message remains.
    """
    padded = b"".join(
        part
        for message in messages
        for part in (bytes(-len(message) % 4), INIT_PREFIX, message)
    )
    words = np.frombuffer(padded, "<u4")
    word_counts = np.array(
        [(len(message) + 3) // 4 + 1 for message in messages], np.int64
    )
    word_shift_table = shift_table = _build_word_shift_table()
    while len(words) > len(word_counts):
        words = np.insert(
            words, (np.cumsum(word_counts) - word_counts)[word_counts % 2 == 1], 0
        )
        words = _advance_registers(shift_table, words[0::2]) ^ words[1::2]
        word_counts = (word_counts + 1) // 2
        shift_table = _advance_registers(shift_table, shift_table)
    return ~_advance_registers(word_shift_table, words)


def masked_crc32c(messages: Sequence[bytes]) -> list[bytes]:
    """Return each checksum masked for storage (rotated and offset), so data that embeds checksums stays protected."""
    checksums = crc32c(messages)
    return [
        masked.to_bytes(4, "little")
        for masked in ((checksums >> 15 | checksums << 17) + MASK_DELTA).tolist()
    ]


def _build_word_shift_table() -> np.ndarray:
    """Build the lookup table that advances a register by 32 zero bits.

    Entry [position, byte] is the result for a register containing only that byte at that position.
    """
    registers = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * POLYNOMIAL
    return registers


def _advance_registers(shift_table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    crc0, crc1, crc2, crc3 = (
        shift_table[position].take(registers >> 8 * position & 0xFF)
        for position in range(4)
    )
    return crc0 ^ crc1 ^ crc2 ^ crc3
