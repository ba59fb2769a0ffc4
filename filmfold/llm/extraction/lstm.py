"""A NumPy bidirectional LSTM for binary sequence labelling.

Sequences are concatenated, with one row per time step. Each batch is processed as a packed
sequence, so no padding is needed and a long sequence adds no work for the shorter ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from filmfold.llm.common.arrays import lengths_to_offsets, run_indices, concat_ranges

# Approximate number of rows whose input projections are precomputed at a time.
ROWS_AHEAD = 4_096

Weights = dict[str, np.ndarray]


def init_weights(n_features: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Axis 0 is the direction; gates are input, forget, output, cell."""
    bias = np.zeros((2, 1, 4 * n_units))
    bias[..., n_units : 2 * n_units] = 1
    weights = {
        "input": rng.normal(0, 0.05, (2, n_features, 4 * n_units)),
        "recurrent": rng.normal(0, 0.5 / math.sqrt(n_units), (2, n_units, 4 * n_units)),
        "bias": bias,
        "output": rng.normal(0, 0.3, (2, n_units, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the positive-class logit for each row."""
    order, offsets = _pack_sequences(lengths)
    logits = np.zeros(len(features), features.dtype)
    for step, *_, hidden in _forward_pass(weights, features, order, offsets):
        for direction, scores in enumerate(hidden @ weights["output"]):
            logits[order[direction, step]] += scores[:, 0]
    return logits


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss using backpropagation through time."""
    order, offsets = _pack_sequences(lengths)
    activations = list(_forward_pass(weights, features, order, offsets))
    hidden_states = np.concatenate([hidden for *_, hidden in activations], axis=1)
    logits = np.bincount(
        order.ravel(), (hidden_states @ weights["output"]).ravel()
    ).astype(features.dtype)
    d_logits = ((_sigmoid(logits) - labels) / len(features))[order][..., None]

    d_hidden_states = d_logits * weights["output"].mT
    d_gates = np.empty((*order.shape, weights["bias"].shape[-1]), features.dtype)
    d_hidden_next = d_cell_next = d_hidden_states[:, :0]
    for step, gates, prev_cell, _, cell, _ in reversed(activations):
        input_gate, forget_gate, output_gate, candidate = gates
        n_continuing = d_hidden_next.shape[1]
        tanh_cell = np.tanh(cell)
        d_hidden = d_hidden_states[:, step]
        d_hidden[:, :n_continuing] += d_hidden_next
        d_cell = d_hidden * output_gate * (1 - tanh_cell**2)
        d_cell[:, :n_continuing] += d_cell_next
        gate_gradients = (
            d_cell * candidate * input_gate * (1 - input_gate),
            d_cell * prev_cell * forget_gate * (1 - forget_gate),
            d_hidden * tanh_cell * output_gate * (1 - output_gate),
            d_cell * input_gate * (1 - candidate**2),
        )
        d_gates[:, step] = np.concatenate(gate_gradients, axis=2)
        d_hidden_next = d_gates[:, step] @ weights["recurrent"].mT
        d_cell_next = d_cell * forget_gate

    prev_hidden_states = np.concatenate(
        [prev_hidden for _, _, _, prev_hidden, _, _ in activations], axis=1
    )
    return {
        "input": features[order].mT @ d_gates,
        "recurrent": prev_hidden_states.mT @ d_gates,
        "bias": d_gates.sum(axis=1, keepdims=True),
        "output": hidden_states.mT @ d_logits,
    }


def train(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_units: int = 24,
    n_updates: int = 600,
    batch_size: int = 32,
    rate: float = 0.02,
    weight_decay: float = 0.1,
    seed: int = 0,
) -> Weights:
    """Fit the weights using AdamW, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], n_units, rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    starts = lengths_to_offsets(lengths)
    nonempty_indices = np.flatnonzero(lengths)
    for update in range(1, n_updates + 1):
        batch_indices = rng.choice(nonempty_indices, batch_size)
        row_indices = concat_ranges(starts[batch_indices], lengths[batch_indices])
        batch = (
            features[row_indices].astype(np.float32),
            lengths[batch_indices],
            labels[row_indices],
        )
        learning_rate = rate * (1 - (update - 1) / n_updates)
        for name, gradient in compute_gradients(weights, *batch).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**update)) + 1e-5
            adam_step = first_moments[name] / (1 - 0.9**update) / denominator
            weights[name] -= learning_rate * (adam_step + weight_decay * weights[name])
    return weights


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return time-major row indices for each direction, and the offsets of the time steps.

    Sequences are sorted by descending length, so those that continue past a step form its prefix.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    time_steps = concat_ranges(0, lengths)
    sequence_ids = run_indices(lengths)
    time_order = np.argsort(time_steps, kind="stable")
    forward_rows = starts[sequence_ids] + time_steps
    backward_rows = (starts + lengths - 1)[sequence_ids] - time_steps
    return (
        np.stack([forward_rows, backward_rows])[:, time_order],
        lengths_to_offsets(np.bincount(time_steps)).tolist(),
    )


def _forward_pass(
    weights: Weights, features: np.ndarray, order: np.ndarray, offsets: list[int]
) -> Iterator[tuple]:
    """Yield ``(slice, gates, prev_cell, prev_hidden, cell, hidden)`` for each time step."""
    n_units = weights["recurrent"].shape[1]
    cell = hidden = np.zeros((2, max(offsets[:2]), n_units), features.dtype)
    chunk_start = chunk_stop = 0
    for start, stop in pairwise(offsets):
        if stop > chunk_stop:
            chunk_start, chunk_stop = start, stop + ROWS_AHEAD
            projections = (
                features[order[:, chunk_start:chunk_stop]] @ weights["input"]
                + weights["bias"]
            )
        prev_cell = cell[:, : stop - start]
        prev_hidden = hidden[:, : stop - start]
        preactivations = (
            projections[:, start - chunk_start : stop - chunk_start]
            + prev_hidden @ weights["recurrent"]
        )
        sigmoid_gates, candidate = _sigmoid(preactivations[..., :-n_units]), np.tanh(
            preactivations[..., -n_units:]
        )
        input_gate, forget_gate, output_gate = (
            sigmoid_gates[..., k * n_units : (k + 1) * n_units] for k in range(3)
        )
        cell = forget_gate * prev_cell + input_gate * candidate
        hidden = output_gate * np.tanh(cell)
        gates = input_gate, forget_gate, output_gate, candidate
        yield slice(start, stop), gates, prev_cell, prev_hidden, cell, hidden


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
