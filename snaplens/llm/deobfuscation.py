"""Restore words that were obfuscated to evade filters, such as `1d10t`, `i d i o t`, `i.d.i.o.t` or `idiooot`.

Obfuscation is modelled as a noisy channel. Each input character has a few candidates (keep it, substitute a lookalike
letter, or delete it), each with a cost. The candidates form a lattice, and the Viterbi algorithm finds the minimum-cost
path under the channel costs and a character language model trained on the corpus.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.llm.arrays import (
    to_byte_array,
    unpack_byte_array,
    group_sums,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from snaplens.llm.batches import iter_chunks, apply_chunked_udf, whole_text
from snaplens.llm.words import WordSpans, to_code_points, is_alphanumeric

# Maps leetspeak characters and homoglyphs to the one or two letters that each can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
    "¢": "c",
    "£": "l",
    "€": "e",
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
}

# The language model predicts each symbol from the previous three in its word. Symbols 1 to 26 are the letters a to z.
_GAP = 0
_DIGIT = 27
_OTHER_LETTER = 28
_NOTHING = -1
_BITS, _ORDER = 5, 4
_SYMBOLS = 1 << _BITS
_STATES = 1 << _BITS * (_ORDER - 1)
_MAX_CODE_POINT = 0xFFFF

# Long lattices are decoded in a batch of overlapping windows. Each window outputs up to _CORE positions and uses
# _MARGIN positions of context on either side, which is far more than the language model's context length.
_CORE, _MARGIN = 256, 64


def _build_symbol_table() -> np.ndarray:
    table = np.full(_MAX_CODE_POINT + 1, _OTHER_LETTER, np.int8)
    # Separators: ASCII and Latin-1 symbols, and general punctuation (with zero-width spaces) through currency symbols.
    table[:0xC0] = table[0x2000:0x20D0] = _GAP
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[ord("0") : ord("9") + 1] = _DIGIT
    return table


_SYMBOL_TABLE = _build_symbol_table()


@dataclass(frozen=True)
class NoisyChannel:
    """The cost of each type of obfuscation, as a negative natural log probability.

    Double letters are usually valid spelling, so deleting one has a high cost. Runs of three or more count as stretching.
    """

    lookalikes: Mapping[str, str] = field(default_factory=LOOKALIKES.copy)
    substitution: float = 2.5
    separator: float = 2.0
    doubling: float = 6.5
    stretching: float = 0.5

    def stand_ins(self) -> np.ndarray:
        """Build a lookup table from each code point to the codes of up to two substitute letters, padded with zeros."""
        table = np.zeros((_MAX_CODE_POINT + 1, 2), np.uint8)
        for character, letters in self.lookalikes.items():
            table[ord(character), : len(letters)] = list(letters.encode("ascii"))
        return table


@dataclass(frozen=True)
class Deobfuscator:
    """A decoder that combines a noisy channel with language model costs for each (state, symbol) pair."""

    symbol_costs: np.ndarray
    channel: NoisyChannel

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, in lower case.

        The language model resets at every separator, so segments are independent and are deduplicated before decoding.
        """
        segments, segment_offsets = _split_segments(pc.utf8_lower(texts))
        if not len(segments):
            return texts
        encoded = segments.dictionary_encode()
        data, offsets = unpack_byte_array(
            self._decode(encoded.dictionary).take(encoded.indices)
        )
        return to_byte_array(offsets[segment_offsets], data, pa.string())

    def _decode(self, segments: pa.Array) -> pa.Array:
        # Append a space so that every segment ends in the same state.
        codes, offsets = to_code_points(pc.binary_join_element_wise(segments, " ", ""))
        lookalike_table = self.channel.stand_ins()
        is_ambiguous = _is_ambiguous(codes, offsets, lookalike_table)
        if not is_ambiguous.any():
            return segments
        lengths = np.diff(offsets)[is_ambiguous]
        codes = codes[concat_ranges(offsets[:-1][is_ambiguous], lengths)]
        offsets = counts_to_offsets(lengths)

        candidates, costs = self._lattice(codes, offsets, lookalike_table)
        symbols = np.where(
            candidates == _NOTHING,
            _NOTHING,
            _SYMBOL_TABLE.take(candidates, mode="clip"),
        )
        best_codes = candidates[
            np.arange(len(codes)),
            _viterbi_decode_windowed(symbols, costs, offsets, self.symbol_costs),
        ]
        best_codes[offsets[1:] - 1] = _NOTHING
        text = (
            best_codes[best_codes != _NOTHING]
            .astype("<i4")
            .tobytes()
            .decode("utf-32-le")
        )
        bounds = counts_to_offsets(group_sums(best_codes != _NOTHING, offsets)).tolist()
        decoded = [
            text[start:stop] for start, stop in zip(bounds, bounds[1:], strict=False)
        ]
        return pc.replace_with_mask(
            segments, pa.array(is_ambiguous), pa.array(decoded, pa.string())
        )

    def _lattice(
        self, codes: np.ndarray, offsets: np.ndarray, lookalike_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return four candidates per character (keep, two substitutions, delete) and their costs, infinite if invalid."""
        symbols = _SYMBOL_TABLE.take(codes, mode="clip")
        letters = lookalike_table.take(codes, axis=0, mode="clip")
        is_repeat = ~run_start_mask(codes, offsets_to_group_ids(offsets))
        deletion_cost = np.select(
            [
                is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)),
                symbols == _GAP,
                is_repeat,
            ],
            [self.channel.stretching, self.channel.separator, self.channel.doubling],
            np.inf,
        )
        deletion_cost[offsets[1:] - 1] = np.inf
        # All digits share one language model symbol, so add the cost of choosing one of the ten here.
        literal_cost = np.where(symbols == _DIGIT, np.log(10), 0)
        # Both letters of a double tend to be obfuscated the same way, so a repeated substitution costs less.
        substitution_cost = np.where(
            is_repeat, self.channel.stretching, self.channel.substitution
        )
        costs = np.column_stack(
            [
                literal_cost,
                np.where(letters, substitution_cost[:, None], np.inf),
                deletion_cost,
            ]
        )
        return np.column_stack([codes, letters, np.full_like(codes, _NOTHING)]), costs


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with trailing whitespace, keeping runs of three or more single-character words together.

    Return the segments and the offsets that group them by text.
    """
    words = WordSpans(texts)
    data, starts = words.data, words.starts
    first_char_ends = (
        starts
        + 1
        + (data[starts] >= 0xC0)
        + (data[starts] >= 0xE0)
        + (data[starts] >= 0xF0)
    )
    is_single_char = first_char_ends == words.ends
    # The last character of a spaced-out word may have trailing punctuation.
    can_end_run = is_single_char | ~(
        is_alphanumeric(data.take(first_char_ends, mode="clip"))
        | is_alphanumeric(data[words.ends - 1])
    )
    is_spaced_run = is_single_char[:-2] & is_single_char[1:-1] & can_end_run[2:]
    joins_previous = np.zeros(len(starts), bool)
    joins_previous[1:-1] = is_spaced_run
    joins_previous[2:] |= is_spaced_run

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts[~joins_previous]] = is_boundary[words.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_byte_array(boundaries, data, pa.string()), np.searchsorted(
        boundaries, words.bounds
    )


def _is_ambiguous(
    codes: np.ndarray, offsets: np.ndarray, lookalike_table: np.ndarray
) -> np.ndarray:
    """Flag segments that contain a letter or @, plus a lookalike, a repeated letter or an internal separator."""
    symbols = _SYMBOL_TABLE.take(codes, mode="clip")
    after_separator = np.roll(symbols == _GAP, 1)
    after_separator[offsets[:-1]] = False
    is_ambiguous = (symbols != _GAP) & (after_separator | ~run_start_mask(codes)) | (
        lookalike_table[:, 0].take(codes, mode="clip") > 0
    )
    is_letter = (symbols != _GAP) & (symbols != _DIGIT) | (codes == ord("@"))
    return np.logical_or.reduceat(is_ambiguous, offsets[:-1]) & np.logical_or.reduceat(
        is_letter, offsets[:-1]
    )


def _viterbi_decode_windowed(
    symbols: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    symbol_costs: np.ndarray,
) -> np.ndarray:
    """Run `viterbi_decode` on overlapping windows to bound the step count. Each ends in its lattice's final separator."""
    window_counts = -(-np.diff(offsets) // _CORE)
    lattice_start = np.repeat(offsets[:-1], window_counts)
    lattice_end = np.repeat(offsets[1:], window_counts)
    core_start = lattice_start + _CORE * concat_ranges(0, window_counts)
    start = np.maximum(core_start - _MARGIN, lattice_start)
    stop = np.minimum(core_start + _CORE + _MARGIN, lattice_end)
    indices = concat_ranges(start, stop - start)
    window_offsets = counts_to_offsets(stop - start)
    indices[window_offsets[1:] - 1] = lattice_end - 1
    best_candidates = viterbi_decode(
        symbols[indices], costs[indices], window_offsets, symbol_costs
    )
    return best_candidates[
        concat_ranges(
            window_offsets[:-1] + core_start - start,
            np.diff(core_start, append=len(symbols)),
        )
    ]


def viterbi_decode(
    symbols: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    symbol_costs: np.ndarray,
) -> np.ndarray:
    """Return each character's candidate index on the minimum-cost path, using exact Viterbi vectorised over lattices.

    `symbols` and `costs` have one row per character and one column per candidate. The last character of every lattice
    must be a separator with no other candidates.
    """
    position, end = offsets[:-1], offsets[1:]
    state = np.zeros(len(position), np.int64)
    path_cost = np.zeros(len(position))
    active = np.arange(len(position))
    backpointers = []
    while len(active):
        row, candidate = np.nonzero(np.isfinite(costs[position[active]]))
        parent = active[row]
        position, state = position[parent], state[parent]
        symbol = symbols[position, candidate]
        ngram = state << _BITS | symbol & _SYMBOLS - 1
        path_cost = (
            path_cost[parent]
            + costs[position, candidate]
            + np.where(symbol == _NOTHING, 0, symbol_costs[ngram])
        )
        state = np.select(
            [symbol == _NOTHING, symbol == _GAP], [state, 0], ngram & _STATES - 1
        )

        node = position * _STATES + state
        order = np.lexsort((path_cost, node))
        best = order[run_start_mask(node[order])]
        position = position[best] + 1
        end = end[parent[best]]
        state = state[best]
        path_cost = path_cost[best]
        active = np.flatnonzero(position < end)
        backpointers.append(
            (
                position - 1,
                candidate[best],
                parent[best],
                np.flatnonzero(position == end),
            )
        )

    best_candidates = np.zeros(len(symbols), np.int64)
    path = np.empty(0, np.int64)
    for position, candidate, parent, finished in reversed(backpointers):
        path = np.concatenate([path, finished])
        best_candidates[position[path]] = candidate[path]
        path = parent[path]
    return best_candidates


def count_char_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character 4-grams over the language model's symbol alphabet."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), " ", "")
    symbols = _SYMBOL_TABLE.take(to_code_points(padded)[0], mode="clip").astype(
        np.int32
    )
    ngrams = symbols.copy()
    for lag in range(1, _ORDER):
        ngrams[lag:] |= symbols[:-lag] << _BITS * lag
    return np.bincount(ngrams, minlength=_STATES * _SYMBOLS)


def language_model(
    ngram_counts: np.ndarray, min_backoff_weight: float = 0.02
) -> np.ndarray:
    """Compute symbol costs by Witten-Bell interpolation. Lower orders get at least `min_backoff_weight`, for unseen words."""
    counts = ngram_counts.reshape((_SYMBOLS,) * _ORDER).astype(np.float64)
    # The context resets at a separator, so merge contexts that differ only before it.
    for position in range(1, _ORDER - 1):
        after_separator = counts[(slice(None),) * position + (_GAP,)]
        merged = after_separator.sum(axis=tuple(range(position)))
        after_separator[...] = 0
        after_separator[(_GAP,) * position] = merged

    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for num_summed_axes in reversed(range(_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(num_summed_axes)))
        total = marginal_counts.sum(axis=-1, keepdims=True)
        num_distinct = np.count_nonzero(marginal_counts, axis=-1, keepdims=True)
        weight = (1 - min_backoff_weight) / np.maximum(total + num_distinct, 1)
        probabilities = weight * marginal_counts + (1 - weight * total) * probabilities
    costs = -np.log(probabilities).astype(np.float32).ravel()
    # Consecutive separators cost the same as a single one.
    costs[_GAP] = 0
    return costs


def fit_deobfuscator(
    docs: DataFrame, channel: NoisyChannel | None = None
) -> Deobfuscator:
    """Fit the character language model on all documents. The model has a fixed size of 4 MB."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_STATES * _SYMBOLS, np.int64)
        for chunk in iter_chunks(batches):
            counts += count_char_ngrams(chunk["text"])
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partition_counts = docs.select(whole_text("text").alias("text")).mapInArrow(
        count_partition_ngrams, "gram bigint, count bigint"
    )
    totals = (
        partition_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    ngram_counts = np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), _STATES * _SYMBOLS
    )
    return Deobfuscator(language_model(ngram_counts), channel or NoisyChannel())


def deobfuscate_text(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add or replace the `restored` column with the lowercased, deobfuscated text. Null text yields an empty string."""
    return docs.withColumn(
        "restored",
        apply_chunked_udf(deobfuscator.restore, "string", whole_text("text")),
    )
