"""Vectorised word splitting, word hashing and code point extraction for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snaplens.llm.arrays import (
    GOLDEN_GAMMA,
    unpack_byte_array,
    group_sums,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit value.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_solid(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters, digits or part of a non-ASCII character."""
    lower = data | 0x20
    return (
        (data >= 0x80)
        | ((lower >= ord("a")) & (lower <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of all texts and the offsets of each text."""
    joined = str(unpack_byte_array(texts)[0].data, "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class WordSpans:
    """Byte spans of the words in a batch of texts, where a word is a maximal run of word bytes.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at byte `bounds[t]` and at word index `offsets[t]`.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_solid,
    ) -> None:
        self.data, self.bounds = unpack_byte_array(texts)
        word_mask = is_word_byte(self.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def _eight_bytes(
        self, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return sliding_windows[positions] & BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded uint64."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(mix64(self.heads()) + self.lengths.view(np.uint64))
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = self._eight_bytes(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        salts = hashes[word_idx] + byte_offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long_word_idx] = group_sums(
            mix64(mix64(blocks) ^ salts), counts_to_offsets(extra_block_counts)
        )
        return hashes
