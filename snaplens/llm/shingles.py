"""Word shingling and Jaccard similarity threshold calculations."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snaplens.llm.arrays import (
    distinct_per_group,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from snaplens.llm.words import WordSpans


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, and per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than `width` words has one shingle, or none if it has no words.
    """
    words = WordSpans(pc.ascii_lower(texts))
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    shingles = mix64(hashes[starts])
    for offset in range(1, width):
        shingles = mix64(
            shingles
            + hashes.take(starts + offset, mode="clip") * (starts + offset < text_ends)
        )
    return distinct_per_group(shingles, counts_to_offsets(shingle_counts))


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold t expressed as a bound on `distance`, the size of two sets' symmetric difference.

    Two sets match if and only if `scale * distance <= allowance * (size + other_size)`, where allowance / scale
    is (1 - t) / (1 + t). Integer arithmetic keeps the comparison exact for pairs at the threshold.
    """

    scale: int
    allowance: int

    @classmethod
    def of(cls, similarity: float) -> Self:
        """Create a threshold from a similarity in (0, 1]."""
        ratio = Fraction(similarity).limit_denominator(100_000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(
            ratio.denominator + ratio.numerator, ratio.denominator - ratio.numerator
        )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum distance at which sets of the given sizes meet the threshold."""
        return self.allowance * (size + other_size) // self.scale

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match a set of the given size."""
        return size * (self.scale + self.allowance) // (self.scale - self.allowance)
