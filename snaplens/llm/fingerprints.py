"""Text fingerprinting with polynomial prefix hashes (Karp and Rabin, 1987).

A text's fingerprint is the array of its prefix hashes. The hash of any span takes two subtractions, so spans can be
compared in constant time and the longest common extension of two positions can be found by binary search. Two bases
modulo a 31-bit prime give roughly the collision rate of a 62-bit hash, but are not secure against adversarial input.

Positions are 0-based code point offsets. Null texts are treated as empty. All functions are row-wise and need no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from snaplens.llm.arrays import to_list_array, counts_to_offsets, offsets_to_group_ids
from snaplens.llm.batches import (
    apply_chunked_udf,
    to_struct_array,
    whole_text,
    flatten_struct,
)
from snaplens.llm.words import to_code_points

PRIME = 2**31 - 1
# Primitive roots modulo PRIME, both larger than any code point.
BASES = (742_938_285, 950_706_376)

_CHUNK_BYTES = 1 << 20
_SIMILARITY_SCHEMA = "struct<fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double>"


class PowerTable:
    """Cached powers of the bases and their modular inverses, grown on demand for longer batches."""

    def __init__(self) -> None:
        self._roots = [*BASES, *(pow(base, -1, PRIME) for base in BASES)]
        self._table = np.ones((len(self._roots), 1), np.int32)

    def up_to(self, exponent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the power and inverse power tables up to at least `exponent`, with one row per base."""
        while (size := self._table.shape[1]) <= exponent:
            multipliers = np.array([[pow(root, size, PRIME)] for root in self._roots])
            self._table = np.hstack(
                [self._table, (self._table * multipliers % PRIME).astype(np.int32)]
            )
        return self._table[: len(BASES)], self._table[len(BASES) :]


@dataclass(frozen=True)
class PrefixHashes:
    """Concatenated prefix hash arrays for a batch of texts. Methods take one position or length per text."""

    prefixes: np.ndarray
    inverse_powers: np.ndarray
    origins: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, powers: PowerTable) -> Self:
        """Compute the prefix hashes for a batch of texts."""
        code_points, offsets = to_code_points(texts)
        forward, inverse = powers.up_to(len(code_points))
        terms = (code_points + np.int64(1)) * forward[:, : len(code_points)]
        prefixes = np.zeros((len(BASES), len(code_points) + 1), np.int64)
        # 2^31 is 1 modulo PRIME, so adding the high bits to the low bits reduces a term without a division.
        np.cumsum((terms & PRIME) + (terms >> 31), axis=1, out=prefixes[:, 1:])
        return cls(prefixes, inverse, offsets[:-1], np.diff(offsets))

    def take(self, indices: np.ndarray) -> Self:
        """Select texts from the batch by index without copying the prefix arrays."""
        return replace(
            self, origins=self.origins[indices], lengths=self.lengths[indices]
        )

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span. Spans must be in bounds."""
        offset = self.origins + start
        shifted = (self.prefixes[:, offset + length] - self.prefixes[:, offset]) % PRIME
        high, low = shifted * self.inverse_powers[:, offset] % PRIME
        return high << 32 | low

    def digests(self) -> pa.Array:
        """Return each text's length and full hash as a hex digest."""
        pairs = zip(
            self.lengths.tolist(), self.span(0, self.lengths).tolist(), strict=True
        )
        return pa.array(
            [f"{length:08x}{text_hash:016x}" for length, text_hash in pairs],
            pa.string(),
        )

    def extension(
        self,
        start: np.ndarray,
        other: Self,
        other_start: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Count consecutive matching code points from the given positions, or before them if `backward` is set."""
        if backward:
            high = np.minimum(start, other_start)
        else:
            high = np.minimum(self.lengths - start, other.lengths - other_start)
        low = np.zeros_like(high)
        while (low < high).any():
            length = (low + high + 1) // 2
            matches = self.span(start - backward * length, length) == other.span(
                other_start - backward * length, length
            )
            low = np.where(matches, length, low)
            high = np.where(matches, high, length - 1)
        return low

    def compared_with(self, other: Self) -> pa.StructArray:
        """Return `other`'s digest, the common prefix and suffix lengths, and the fraction of the longer text they cover."""
        prefix = self.extension(
            np.zeros_like(self.lengths), other, np.zeros_like(self.lengths)
        )
        suffix = self.extension(self.lengths, other, other.lengths, backward=True)
        min_length = np.minimum(self.lengths, other.lengths)
        max_length = np.maximum(self.lengths, other.lengths)
        similarity = np.where(
            max_length,
            np.minimum(prefix + suffix, min_length) / np.maximum(max_length, 1),
            1.0,
        )
        return to_struct_array(
            fingerprint=other.digests(),
            common_prefix=prefix,
            common_suffix=suffix,
            likeness=similarity,
        )


def fingerprint_texts(docs: DataFrame, **versions: Column | str) -> DataFrame:
    """Add a `fingerprint` digest of `text` and, per keyword argument, a struct comparing it with another text column.

    Each struct holds the other text's `fingerprint`, the `common_prefix` and `common_suffix` that enclose any edits,
    and `likeness`, the fraction of the longer text they cover (1 for equal texts). Equal texts have equal digests.
    Likeness assumes one contiguous edit: texts that differ at both ends score 0, regardless of the content in between.

    All rows are preserved, including duplicates, and empty input returns no rows. Null texts are treated as empty and
    long texts are not truncated. Existing columns with the same names as the output columns are replaced.
    """
    powers, names = PowerTable(), list(versions)

    def fingerprint_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes.of(texts, powers)
        comparisons = [
            hashes.compared_with(PrefixHashes.of(other, powers))
            for other in other_texts
        ]
        return to_struct_array(
            fingerprint=hashes.digests(), **dict(zip(names, comparisons, strict=True))
        )

    schema = ", ".join(
        ["fingerprint string", *[f"`{name}` {_SIMILARITY_SCHEMA}" for name in names]]
    )
    text_cols = map(whole_text, ["text", *versions.values()])
    return flatten_struct(
        docs,
        apply_chunked_udf(fingerprint_batch, schema, *text_cols, limit=_CHUNK_BYTES),
    )


def longest_common_extensions(
    text: Column | str, other: Column | str, positions: Column
) -> Column:
    """Return the longest common extension, in code points, for each (start, other_start) in an array.

    Null or out-of-bounds positions return 0.
    """

    def compute_extensions(
        left: PrefixHashes, right: PrefixHashes, starts: np.ndarray
    ) -> np.ndarray:
        in_bounds = ((starts >= 0) & (starts < [left.lengths, right.lengths])).all(
            axis=0
        )
        return (
            left.extension(starts[0] * in_bounds, right, starts[1] * in_bounds)
            * in_bounds
        )

    return _evaluate_hash_queries(compute_extensions, "bigint", text, other, positions)


def spans_equal(text: Column | str, other: Column | str, spans: Column) -> Column:
    """Check whether the two texts match on each (start, other_start, length) span in an array.

    Null or out-of-bounds spans return false.
    """

    def compare_spans(
        left: PrefixHashes, right: PrefixHashes, fields: np.ndarray
    ) -> np.ndarray:
        in_bounds = (fields >= 0).all(axis=0) & (
            fields[:2] + fields[2] <= [left.lengths, right.lengths]
        ).all(axis=0)
        start, other_start, length = fields * in_bounds
        return in_bounds & (left.span(start, length) == right.span(other_start, length))

    return _evaluate_hash_queries(compare_spans, "boolean", text, other, spans)


def _evaluate_hash_queries(
    query_fn: Callable[..., np.ndarray],
    result_type: str,
    text: Column | str,
    other: Column | str,
    queries: Column,
) -> Column:
    """Evaluate an array of queries against two texts, hashing each text only once."""
    powers = PowerTable()

    def evaluate(
        texts: pa.Array, other_texts: pa.Array, query_lists: pa.ListArray
    ) -> pa.Array:
        offsets = counts_to_offsets(query_lists.value_lengths().fill_null(0).to_numpy())
        left, right = (
            PrefixHashes.of(side, powers).take(offsets_to_group_ids(offsets))
            for side in (texts, other_texts)
        )
        fields = np.array(
            [
                field.fill_null(-1).to_numpy()
                for field in query_lists.flatten().flatten()
            ],
            np.int64,
        )
        return to_list_array(offsets, query_fn(left, right, fields))

    return apply_chunked_udf(
        evaluate,
        f"array<{result_type}>",
        whole_text(text),
        whole_text(other),
        queries,
        limit=_CHUNK_BYTES,
    )
