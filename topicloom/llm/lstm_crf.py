"""Inference, gradients and training for a small bidirectional LSTM with a linear-chain CRF layer, in NumPy.

Arrays are laid out as (time, feature, window) so that each time step operates on long contiguous rows. The forward and
backward directions are stacked and computed together.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    embedding: np.ndarray  # feature, symbol
    gates: (
        np.ndarray
    )  # direction, (input, forget, output, candidate) x hidden, (embedding, 1, hidden)
    readout: np.ndarray  # direction, label, hidden
    transitions: np.ndarray  # from label, to label


def compute_emissions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Compute the emission score of each label at each position of ``symbols``, which has shape (time, window)."""
    emissions = np.zeros(
        (len(symbols), len(weights.transitions), symbols.shape[1]), weights.gates.dtype
    )
    for step, state in enumerate(_iter_lstm_states(weights, symbols)):
        forward, backward = weights.readout @ state.hidden
        emissions[step] += forward
        emissions[-1 - step] += backward
    return emissions


def is_all_first_label(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each window's Viterbi path consists entirely of label 0. No backpointers are needed."""
    best_scores = emissions[0]
    zero_path_score = emissions[0, 0]
    for step_emissions in emissions[1:]:
        best_scores = (best_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        ) + step_emissions
        zero_path_score = zero_path_score + transitions[0, 0] + step_emissions[0]
    return best_scores.max(axis=0) <= zero_path_score


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring label sequences, with shape (time, window). Ties go to the lower label."""
    best_scores = np.empty_like(emissions)
    best_scores[0] = emissions[0]
    for step in range(1, len(emissions)):
        step_scores = (best_scores[step - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        ) + emissions[step]
        best_scores[step] = step_scores - step_scores[0]
    labels = np.empty((len(emissions), emissions.shape[2]), np.int8)
    labels[-1] = best_scores[-1].argmax(axis=0)
    for step in range(len(emissions) - 2, -1, -1):
        labels[step] = (best_scores[step] + transitions[:, labels[step + 1]]).argmax(
            axis=0
        )
    return labels


def init_weights(
    n_symbols: int,
    n_labels: int,
    n_features: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Weights:
    gates = rng.normal(
        0,
        (n_features + hidden_size) ** -0.5,
        (2, 4 * hidden_size, n_features + 1 + hidden_size),
    )
    gates[:, hidden_size : 2 * hidden_size, n_features] = (
        1.5  # Bias the forget gate to retain cell state initially.
    )
    params = (
        rng.normal(0, 0.7, (n_features, n_symbols)),
        gates,
        rng.normal(0, 0.3, (2, n_labels, hidden_size)),
    )
    return Weights(
        *(
            param.astype(np.float32)
            for param in (*params, np.zeros((n_labels, n_labels)))
        )
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.04,
) -> Weights:
    """Train on ``steps`` batches of (symbols, labels) using Adam with gradient clipping and learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    weights = Weights(*(param.copy() for param in weights))
    for step, (symbols, labels) in zip(range(1, steps + 1), batches, strict=False):
        _, grads = loss_and_gradient(weights, symbols, labels)
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads))) / 5
        )
        step_size = (
            learning_rate
            * min(1.0, 2.05 - 2 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean negative log-likelihood over windows and its gradient, using backpropagation through time."""
    states = [
        _LstmState(*(buffer.copy() for buffer in state))
        for state in _iter_lstm_states(weights, symbols)
    ]
    embedded, gates, cell, hidden = map(np.stack, zip(*states, strict=True))
    emissions = weights.readout @ hidden
    loss, d_emissions, d_transitions = _crf_gradient(
        emissions[:, 0] + emissions[::-1, 1], weights.transitions, labels
    )
    d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)

    n_features = len(weights.embedding)
    hidden_size = hidden.shape[2]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cell = np.tanh(cell)
    d_hidden_d_cell = output_gate * (1 - tanh_cell**2)
    d_gates = np.stack(
        [
            candidate * input_gate * (1 - input_gate),
            _shift_right(cell) * forget_gate * (1 - forget_gate),
            tanh_cell * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ],
        axis=2,
    )
    d_hidden = weights.readout.mT @ d_emissions
    recurrent_weights = weights.gates[:, :, -hidden_size:].mT
    d_hidden_next = np.zeros_like(cell[0])
    d_cell = np.zeros_like(cell[0])
    for step in reversed(range(len(symbols))):
        d_output = d_hidden[step] + d_hidden_next
        d_cell += d_output * d_hidden_d_cell[step]
        d_gates[step] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates[step].reshape(gates.shape[1:])
        d_cell *= forget_gate[step]

    d_gates = d_gates.reshape(gates.shape)
    inputs = np.concatenate([embedded, _shift_right(hidden)], axis=2)
    d_embedded = weights.gates[:, :, :n_features].mT @ d_gates
    d_embedded = (d_embedded[:, 0] + d_embedded[::-1, 1]).transpose(1, 0, 2)
    n_symbols = weights.embedding.shape[1]
    d_embedding = np.stack(
        [np.bincount(symbols.ravel(), row.ravel(), n_symbols) for row in d_embedded]
    )
    grads = (
        d_embedding,
        (d_gates @ inputs.mT).sum(axis=0),
        (d_emissions @ hidden.mT).sum(axis=0),
        d_transitions,
    )
    n_windows = symbols.shape[1]
    return loss / n_windows, Weights(
        *((grad / n_windows).astype(gates.dtype) for grad in grads)
    )


class _LstmState(NamedTuple):
    embedded: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def _iter_lstm_states(weights: Weights, symbols: np.ndarray) -> Iterator[_LstmState]:
    """Yield the state of both directions after each time step. The next step overwrites the yielded buffers."""
    n_features = len(weights.embedding)
    hidden_size = weights.readout.shape[2]
    n_windows = symbols.shape[1]
    inputs = np.zeros((2, n_features + 1 + hidden_size, n_windows), weights.gates.dtype)
    inputs[:, n_features] = 1
    hidden = inputs[:, -hidden_size:]
    gates = np.empty((2, 4 * hidden_size, n_windows), inputs.dtype)
    sigmoid_gates = gates[:, : 3 * hidden_size]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    cell = np.zeros_like(input_gate)
    scratch = np.empty_like(input_gate)
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call covers all four gates.
    gate_weights = weights.gates.copy()
    gate_weights[:, : 3 * hidden_size] /= 2
    embedded = weights.embedding.take(symbols, axis=1)
    state = _LstmState(inputs[:, : n_features + 1], gates, cell, hidden)
    for step in range(len(symbols)):
        inputs[0, :n_features], inputs[1, :n_features] = (
            embedded[:, step],
            embedded[:, -1 - step],
        )
        np.tanh(np.matmul(gate_weights, inputs, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=scratch)
        np.multiply(output_gate, np.tanh(cell, out=scratch), out=hidden)
        yield state


def _shift_right(sequence: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(sequence[:1]), sequence[:-1]])


def _crf_gradient(
    emissions: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients using the forward-backward algorithm.

    The gradients are the expected minus observed counts of labels and transitions.
    """
    shifted = (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    exp_emissions = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    norms = np.empty_like(exp_emissions[:, :1])
    for step in range(len(exp_emissions)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        norms[step] = forward[step].sum(axis=0)
        forward[step] /= norms[step]
    exp_emissions /= norms
    for step in range(len(exp_emissions) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_emissions[step] * backward[step])

    one_hot_labels = (
        labels[:, None] == np.arange(len(exp_transitions))[:, None]
    ).astype(np.float64)
    observed_transitions = (one_hot_labels[:-1] @ one_hot_labels[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(norms).sum()
        - (shifted * one_hot_labels).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot_labels).astype(emissions.dtype),
        expected_transitions - observed_transitions,
    )
