"""A character-level BiLSTM-CRF tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

Tags use BIO encoding: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it. Network arrays
have shape (step, direction, feature, lane), where a lane is one batch element containing one or more packed windows.
Gates and cells are clipped in the style of hard sigmoid and hard tanh, at a tenth of the cost of smooth activations.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from snaplens.llm.arrays import (
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
)

# Input IDs 0-127 are ASCII codes, followed by one ID for all non-ASCII characters and one for padding.
OTHER, PADDING = 128, 129
FORBIDDEN_SCORE = -1e4

# Each window scores CORE characters, using MARGIN characters of context on either side.
CORE, MARGIN = 704, 32
_LANES = 1024
# Cap gate activations so the cell state forgets context beyond the length of a training example.
OPEN = 0.96


class Span(NamedTuple):
    """A labelled span covering the code point range [start, end)."""

    kind: int
    start: int
    end: int


def encode_code_points(code_points: np.ndarray) -> np.ndarray:
    """Convert code points to input IDs, mapping non-ASCII characters to `OTHER`."""
    return np.minimum(code_points, OTHER).astype(np.uint8)


def stack_bidirectional(values: np.ndarray) -> np.ndarray:
    """Stack a sequence and its reverse along a new direction axis after the step axis."""
    return np.stack([values, values[::-1]], axis=1)


@dataclass(frozen=True)
class Tagger:
    """Trained BiLSTM-CRF parameters.

    `gates` maps the hidden state, embedding and bias term to the input, forget and output gates and the candidate cell
    state. `transitions[i, j]` scores the transition from tag i to tag j. Each text has an implicit tag 0 at both ends.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    def run(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the BiLSTM over (step, lane) input IDs, yielding each step's inputs, gates, cell state and hidden state.

        Padding resets the cell state, so the backward direction starts from zero at the actual end of each window.
        The yielded buffers are overwritten at every step to keep them in the CPU cache.
        """
        hidden_size = self.output.shape[2]
        num_lanes = input_ids.shape[1]
        dtype = self.gates.dtype.type
        # Use a feature-major layout so each feature slice is contiguous across both directions.
        inputs = np.ones((self.gates.shape[2], 2, num_lanes), dtype)
        gates = np.empty((4 * hidden_size, 2, num_lanes), dtype)
        cell, hidden = np.zeros((2, hidden_size, 2, num_lanes), dtype)
        (input_gate, forget_gate, output_gate, candidate), sigmoid_gates = (
            np.split(gates, 4),
            gates[: 3 * hidden_size],
        )
        state = tuple(values.swapaxes(0, 1) for values in (inputs, gates, cell, hidden))
        embedding, (low, high, gate_min, gate_max) = np.ascontiguousarray(
            self.embedding.T
        ), map(dtype, (-1, 1, 0, OPEN))
        has_padding = stack_bidirectional((input_ids == PADDING).any(axis=1)).any(
            axis=1
        )
        for char_ids, step_has_padding in zip(
            stack_bidirectional(input_ids), has_padding.tolist(), strict=True
        ):
            inputs[:hidden_size] = hidden
            embedding.take(char_ids, axis=1, out=inputs[hidden_size:-1], mode="clip")
            np.matmul(self.gates, state[0], out=state[1])
            sigmoid_gates.clip(gate_min, gate_max, out=sigmoid_gates)
            candidate.clip(low, high, out=candidate)
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=hidden)
            if step_has_padding:
                cell *= (char_ids != PADDING).astype(dtype)
            np.multiply(cell.clip(low, high, out=cell), output_gate, out=hidden)
            yield state

    def find(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each predicted span in texts of any length.

        The network runs on overlapping windows, and each character is scored by the window whose core contains it.
        The CRF then decodes each text as a whole, so spans that cross window boundaries are not split.
        """
        if not len(code_points):
            return
        windows_per_text = -(-np.diff(offsets) // CORE)
        text_ids = offsets_to_group_ids(counts_to_offsets(windows_per_text))
        core_start = offsets[text_ids] + CORE * concat_ranges(0, windows_per_text)
        start = np.maximum(core_start - MARGIN, offsets[text_ids])
        stop = np.minimum(core_start + CORE + MARGIN, offsets[text_ids + 1])
        scores, row, lane = self._score_windows(
            encode_code_points(code_points), start, stop
        )

        gains = np.vstack(
            [
                self._gain_over_outside(scores[first : first + 8])
                for first in range(0, len(scores), 8)
            ]
        )
        flat_idx = concat_ranges(
            lane * len(scores) + row + core_start - start,
            np.diff(core_start, append=len(code_points)),
        )
        candidates = np.flatnonzero(_in_gainful_stretch(gains.T.ravel()[flat_idx]))
        text_ids = np.searchsorted(offsets, candidates, "right") - 1
        is_run_start = run_start_mask(candidates - np.arange(len(candidates)), text_ids)
        lane, row = np.divmod(flat_idx[candidates], len(scores))
        tags = viterbi(
            scores[row, :, lane],
            np.append(np.flatnonzero(is_run_start), len(candidates)),
            self.transitions,
        )

        boundaries = np.append(
            np.flatnonzero(is_run_start | (tags == 0) | (tags % 2 == 1)), len(tags)
        )
        for first, stop in zip(
            boundaries[:-1].tolist(), boundaries[1:].tolist(), strict=True
        ):
            if tags[first]:
                start = int(candidates[first] - offsets[text_ids[first]])
                yield int(text_ids[first]), Span(
                    int(tags[first] - 1) // 2, start, start + stop - first
                )

    def _score_windows(
        self, input_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the emission scores for all windows, along with each window's starting row and lane."""
        steps = int((stop - start).max())
        first_step, lane = _pack_windows(stop - start, steps)
        num_batches = -(-(lane.max() + 1) // _LANES)
        num_lanes = -(-(lane.max() + 1) // num_batches)
        packed_ids = np.full(num_batches * num_lanes * steps, PADDING, np.uint8)
        for offset, first, end in zip(
            (lane * steps + first_step).tolist(),
            start.tolist(),
            stop.tolist(),
            strict=True,
        ):
            packed_ids[offset : offset + end - first] = input_ids[first:end]

        scores = np.tile(self.output_bias[:, None], (num_batches, steps, 1, num_lanes))
        for windows, emissions in zip(
            packed_ids.reshape(num_batches, num_lanes, steps), scores, strict=True
        ):
            for step, (*_, hidden) in enumerate(self.run(windows.T.copy())):
                forward, backward = self.output @ hidden
                emissions[step] += forward
                emissions[-1 - step] += backward
        return (
            scores.reshape(num_batches * steps, -1, num_lanes),
            lane // num_lanes * steps + first_step,
            lane % num_lanes,
        )

    def _gain_over_outside(self, scores: np.ndarray) -> np.ndarray:
        """Return a per-character upper bound on the path score gained by choosing a tag other than 0."""
        relative_transitions = self.transitions - self.transitions[0, 0]
        max_transition_gain = relative_transitions.max(axis=0) + np.maximum(
            relative_transitions[:, 0], 0
        )
        return (scores[:, 1:] + max_transition_gain[1:, None]).max(axis=1) - scores[
            :, 0
        ]


def _pack_windows(lengths: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first step and lane, packing short windows after long ones with padding in between."""
    first_step, lane = np.zeros((2, len(lengths)), np.int64)
    pending = deque(np.argsort(lengths).tolist())
    sizes = lengths.tolist()
    num_lanes = 0
    while pending:
        pending.rotate()
        offset = 0
        while pending and offset + sizes[pending[0]] <= steps:
            window = pending.popleft()
            first_step[window], lane[window], offset = (
                offset,
                num_lanes,
                offset + sizes[window] + 1,
            )
        num_lanes += 1
    return first_step, lane


def _in_gainful_stretch(gains: np.ndarray) -> np.ndarray:
    """Return a mask of positions within any subarray with positive total gain. The best path has tag 0 elsewhere."""
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
    return np.maximum.accumulate(prefix_sums[:0:-1])[::-1] > np.minimum.accumulate(
        prefix_sums[:-1]
    )


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags from (position, tag) emissions, assuming tag 0 before and after each sequence."""
    lengths = np.diff(offsets)
    best_scores = np.full((len(lengths), len(transitions)), 2 * FORBIDDEN_SCORE)
    best_scores[:, 0] = 0
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        path_scores = best_scores[active, :, None] + transitions
        pos = offsets[active] + step
        backpointers[pos], best_scores[active] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + emissions[pos],
        )

    tags = np.zeros(len(emissions), np.int64)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(lengths.max(initial=0))):
        active = np.flatnonzero(lengths > step)
        pos = offsets[active] + step
        tags[pos], current_tags[active] = (
            current_tags[active],
            backpointers[pos, current_tags[active]],
        )
    return tags
