"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Gates and candidate states use the softsign activation, ``x / (1 + |x|)``, which NumPy computes several
times faster than tanh. Arrays use the axis order (gate, direction, time, window, unit), omitting unused
axes, so one step advances both directions of all windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.adam import minimize

# Pads a window past the end of its text. Its update gate is zero, so the hidden state carries over unchanged.
PAD = 256
N_SYMBOLS = 257
UPDATE, RESET, CANDIDATE = range(3)

WINDOWS_PER_BATCH = 64
LEARNING_RATE = 0.08


class Weights(NamedTuple):
    by_symbol: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_weights(n_units: int, n_labels: int, random: np.random.Generator) -> Weights:
    shapes = (
        (3, 2 * N_SYMBOLS, n_units),
        (3, 2, n_units, n_units),
        (2, n_labels, n_units),
        (n_labels, 1, 1),
    )
    weights = Weights(
        *(random.normal(0, n_units**-0.5, shape).astype(np.float32) for shape in shapes)
    )
    weights.by_symbol[UPDATE, [PAD, N_SYMBOLS + PAD]] = -1e30
    return weights


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Map symbols of shape (time, window) to probabilities of shape (label, time, window), with 0 at padding."""
    return _predict_label_probabilities(
        weights, _run(weights, _to_bidirectional(windows)), windows
    )


def loss_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy by backpropagation through time.

    The target at every position is the label of its window.
    """
    symbols, cache = _to_bidirectional(windows), []
    states = _run(weights, symbols, cache)
    text_mask = windows != PAD
    d_logits = _predict_label_probabilities(weights, states, windows)
    d_logits[labels, :, np.arange(len(labels))] -= text_mask.T
    d_logits /= text_mask.sum()
    d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
        2, len(d_logits), -1
    )
    d_output = d_logits_by_direction @ states.reshape(2, windows.size, -1)
    d_states = (d_logits_by_direction.mT @ weights.output).reshape(states.shape)

    d_inputs = np.empty((3, *states.shape), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = 0
    for t, (prev_state, gates, hidden_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + d_states[:, t]
        d_preactivations = np.empty_like(d_inputs[:, :, t])
        d_preactivations[CANDIDATE] = (
            d_state * gates[UPDATE] * np.square(1 - np.abs(candidate))
        )
        d_preactivations[UPDATE], d_preactivations[RESET] = (
            d_state * (candidate - prev_state),
            d_preactivations[CANDIDATE] * hidden_proj,
        )
        d_preactivations[:CANDIDATE] *= 2 * np.square(np.minimum(gates, 1 - gates))
        d_inputs[:, :, t] = d_preactivations
        d_preactivations[CANDIDATE] *= gates[RESET]
        d_recurrent += prev_state.mT @ d_preactivations
        d_state = d_state * (1 - gates[UPDATE]) + (
            d_preactivations @ weights.recurrent.mT
        ).sum(axis=0)

    d_by_unit = d_inputs.reshape(3, symbols.size, -1).mT
    d_by_symbol = np.array(
        [
            [np.bincount(symbols.ravel(), d_unit, 2 * N_SYMBOLS) for d_unit in d_gate]
            for d_gate in d_by_unit
        ]
    )
    return Weights(
        d_by_symbol.mT, d_recurrent, d_output, d_logits.sum(axis=(1, 2), keepdims=True)
    )


def train(
    windows: np.ndarray, labels: np.ndarray, n_units: int, n_steps: int, seed: int
) -> Weights:
    """Train on seeded mini-batches with class-balanced sampling. Labels must be numbered from 0."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    weights = init_weights(n_units, len(label_counts), rng)
    batches = iter(
        rng.choice(
            len(labels),
            (n_steps, WINDOWS_PER_BATCH),
            p=1 / (len(label_counts) * label_counts[labels]),
        )
    )

    def compute_batch_gradients() -> Weights:
        batch = next(batches)
        return loss_gradients(weights, windows[:, batch], labels[batch])

    minimize(weights, compute_batch_gradients, n_steps, LEARNING_RATE)
    return weights


def _to_bidirectional(windows: np.ndarray) -> np.ndarray:
    """Stack the forward and reversed inputs. The backward direction uses the second half of the embedding table."""
    return np.stack([windows, windows[::-1] + N_SYMBOLS]).astype(np.intp)


def _softsign_inplace(values: np.ndarray) -> None:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator


def _run(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return the hidden state after each symbol.

    If ``cache`` is given, the activations needed for backpropagation are appended to it at each step.
    """
    states = np.empty(
        (*symbols.shape, weights.recurrent.shape[-1]), weights.recurrent.dtype
    )
    state = np.zeros_like(states[:, 0])
    for t in range(symbols.shape[1]):
        input_proj = weights.by_symbol.take(symbols[:, t], axis=1)
        hidden_proj = state @ weights.recurrent
        gates = input_proj[:CANDIDATE]
        candidate = input_proj[CANDIDATE]
        gates += hidden_proj[:CANDIDATE]
        _softsign_inplace(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[RESET] * hidden_proj[CANDIDATE]
        _softsign_inplace(candidate)
        if cache is not None:
            cache.append((state, gates, hidden_proj[CANDIDATE], candidate))
        state = np.add(state, gates[UPDATE] * (candidate - state), out=states[:, t])
    return states


def _predict_label_probabilities(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    forward, backward = (
        weights.output @ states.reshape(2, windows.size, -1).mT
    ).reshape(2, -1, *windows.shape)
    logits = forward + backward[:, ::-1] + weights.bias
    probs = np.exp(logits - logits.max(axis=0))
    probs *= (windows != PAD) / probs.sum(axis=0)
    return probs
