"""Tagger training using the CRF likelihood, backpropagation through time and the Adam optimiser."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from itertools import islice
from typing import NamedTuple

import numpy as np

from snaplens.llm.tagger import (
    FORBIDDEN_SCORE,
    OPEN,
    PADDING,
    Span,
    Tagger,
    stack_bidirectional,
    encode_code_points,
)


class Example(NamedTuple):
    """A short training text and all of its labelled spans."""

    text: str
    spans: list[Span]


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters. The learning rate decays linearly to 0."""

    embedding_size: int = 7
    hidden_size: int = 12
    steps: int = 1_800
    batch_size: int = 64
    learning_rate: float = 0.015
    seed: int = 0


def train_tagger(
    examples: Iterator[Example],
    num_kinds: int,
    settings: TrainingSettings = TrainingSettings(),
) -> Tagger:
    """Train a tagger on an infinite stream of examples."""
    tagger = initialise_tagger(num_kinds, settings)
    parameters = [getattr(tagger, field.name) for field in fields(tagger)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        _, gradient = loss_and_gradient(
            tagger, *encode_batch(list(islice(examples, settings.batch_size)))
        )
        grads = astuple(gradient)
        clip_factor = 1 / max(np.sqrt(sum((grad**2).sum() for grad in grads)), 1)
        lr = (
            settings.learning_rate
            * (1 - step / (settings.steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            parameters, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_factor * grad - m)
            v += 0.01 * ((clip_factor * grad) ** 2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-6)
    return tagger


def initialise_tagger(num_kinds: int, settings: TrainingSettings) -> Tagger:
    """Create a tagger with small random weights, high forget gate biases and invalid BIO transitions masked out."""
    rng = np.random.default_rng(settings.seed)
    hidden_size = settings.hidden_size
    num_tags = 2 * num_kinds + 1
    gates = rng.normal(
        0, 0.2, (2, 4 * hidden_size, hidden_size + settings.embedding_size + 1)
    )
    gates[:, : 3 * hidden_size] /= 4
    gates[:, : 3 * hidden_size, -1] = 0.5
    gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0.5, 0.9, hidden_size)
    transitions = np.zeros((num_tags, num_tags))
    for inside_tag in range(2, num_tags, 2):
        transitions[:, inside_tag] = FORBIDDEN_SCORE
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    embedding = rng.normal(0, 0.5, (PADDING + 1, settings.embedding_size))
    # Give all digits the same initial embedding so the network learns number formats before specific values.
    embedding[ord("0") : ord("9") + 1] = embedding[ord("0")]
    parameters = (
        embedding,
        gates,
        rng.normal(0, 0.2, (2, num_tags, hidden_size)),
        np.zeros(num_tags),
        transitions,
    )
    return Tagger(*[param.astype(np.float32) for param in parameters])


def encode_batch(examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch as input ID and tag arrays of shape (step, lane). Every lane ends with padding."""
    input_ids = np.full(
        (max(len(example.text) for example in examples) + 1, len(examples)),
        PADDING,
        np.uint8,
    )
    tags = np.zeros(input_ids.shape, np.int64)
    for lane, (text, spans) in enumerate(examples):
        input_ids[: len(text), lane] = encode_code_points(
            np.frombuffer(text.encode("utf-32-le"), "<i4")
        )
        for kind, start, end in spans:
            tags[start:end, lane] = 2 * kind + 2
            tags[start, lane] = 2 * kind + 1
    return input_ids, tags


def loss_and_gradient(
    tagger: Tagger, input_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the negative log-likelihood of the tags and its gradient with respect to every parameter.

    The loss is the sum of the CRF loss and a per-character softmax loss that ignores transitions. The latter trains
    the network to reject non-span text from emissions alone, leaving very few characters for the decoder.
    """
    states = [[values.copy() for values in state] for state in tagger.run(input_ids)]
    inputs, gates, cells, hidden = map(np.array, zip(*states, strict=True))
    direction_scores = tagger.output @ hidden
    emissions = (
        direction_scores[:, 0] + direction_scores[::-1, 1] + tagger.output_bias[:, None]
    )
    emissions[:, 1:] += FORBIDDEN_SCORE * (input_ids == PADDING)[:, None]
    loss, d_emissions, d_transitions = _crf_gradient(
        emissions, tags, tagger.transitions
    )
    softmax_loss, d_softmax_emissions = _softmax_gradient(emissions, tags)
    loss = loss + softmax_loss
    d_emissions = d_emissions + d_softmax_emissions

    d_direction_scores = stack_bidirectional(d_emissions.astype(hidden.dtype))
    d_gates = _backprop_through_time(
        tagger,
        input_ids,
        gates,
        cells,
        tagger.output.swapaxes(1, 2) @ d_direction_scores,
    )
    hidden_size = hidden.shape[2]
    d_inputs = (tagger.gates[:, :, hidden_size:-1].swapaxes(1, 2) @ d_gates).transpose(
        2, 0, 1, 3
    )
    d_embedding = [
        np.bincount(stack_bidirectional(input_ids).ravel(), grad.ravel(), PADDING + 1)
        for grad in d_inputs
    ]
    return loss, Tagger(
        embedding=np.transpose(d_embedding),
        gates=(d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        output=(d_direction_scores @ hidden.swapaxes(2, 3)).sum(axis=0),
        output_bias=d_emissions.sum(axis=(0, 2)),
        transitions=d_transitions,
    )


def _backprop_through_time(
    tagger: Tagger,
    input_ids: np.ndarray,
    gates: np.ndarray,
    cells: np.ndarray,
    d_hidden_states: np.ndarray,
) -> np.ndarray:
    """Backpropagate the output layer's hidden state gradients to the gate pre-activations at every step."""
    hidden_size = cells.shape[2]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    sigmoid_gates = gates[:, :, : 3 * hidden_size]
    cell_grad_mask = (
        (stack_bidirectional(input_ids) != PADDING)[:, :, None] & (np.abs(cells) < 1)
    ).astype(cells.dtype)
    d_gates = np.concatenate(
        [candidate, prev_cells, cells, input_gate * (np.abs(candidate) < 1)], axis=2
    )
    d_gates[:, :, : 3 * hidden_size] *= (sigmoid_gates > 0) & (sigmoid_gates < OPEN)
    recurrent_weights = np.ascontiguousarray(
        tagger.gates[:, :, :hidden_size].swapaxes(1, 2)
    )
    d_hidden_next = d_cell_next = 0
    for step in reversed(range(len(gates))):
        d_hidden = d_hidden_states[step] + d_hidden_next
        d_cell = (d_hidden * output_gate[step] + d_cell_next) * cell_grad_mask[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates[step]
        d_cell_next = d_cell * forget_gate[step]
    return d_gates


def _softmax_gradient(
    emissions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray]:
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions)
    one_hot = tags[:, None] == np.arange(emissions.shape[1])[:, None]
    sum_exp = exp_emissions.sum(axis=1, keepdims=True)
    return (
        float(np.log(sum_exp).sum() - emissions[one_hot].sum()),
        exp_emissions / sum_exp - one_hot,
    )


def _crf_gradient(
    emissions: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its emission and transition gradients, using the scaled forward-backward algorithm."""
    emissions = emissions.astype(np.float64) - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions)
    exp_transitions = np.exp(transitions.astype(np.float64))
    one_hot = np.zeros((len(tags) + 1, *exp_emissions.shape[1:]))
    one_hot[0, 0] = 1
    np.put_along_axis(one_hot[1:], tags[:, None], 1, axis=1)

    forward = one_hot.copy()
    backward = np.ones_like(one_hot)
    scales = np.empty_like(exp_emissions[:, :1])
    for step, exp_emission in enumerate(exp_emissions):
        unscaled_forward = exp_emission * (exp_transitions.T @ forward[step])
        scales[step] = unscaled_forward.sum(axis=0)
        forward[step + 1] = unscaled_forward / scales[step]
    weighted_backward = exp_emissions / scales
    for step in reversed(range(len(tags))):
        weighted_backward[step] *= backward[step + 1]
        backward[step] = exp_transitions @ weighted_backward[step]

    observed_transitions = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ weighted_backward.swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (emissions * one_hot[1:]).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot)[1:],
        expected_transitions - observed_transitions,
    )
