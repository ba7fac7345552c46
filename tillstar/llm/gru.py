"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Both directions run as one batch. Arrays use the axis order (time, gate, direction, window, unit), omitting
axes that do not apply. The gate order is update, reset, candidate.
"""

from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. Its update gate is zero, so it leaves both directions' hidden states unchanged.
PADDING = 256
_NUM_SYMBOLS = 257
_CLOSED_GATE_LOGIT = -1e4


class Network(NamedTuple):
    """GRU weights. ``inputs`` holds per-gate symbol embeddings for the forward direction, then the backward."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(n_units: int, n_classes: int, rng: np.random.Generator) -> Network:
    """Initialise a network with small random weights."""
    shapes = (
        (3, 2 * _NUM_SYMBOLS, n_units),
        (3, 2, n_units, n_units),
        (2, n_classes, n_units),
        (n_classes, 1, 1),
    )
    network = Network(
        *(
            rng.uniform(-1, 1, shape).astype(np.float32) / n_units**0.5
            for shape in shapes
        )
    )
    network.inputs[0, PADDING::_NUM_SYMBOLS] = _CLOSED_GATE_LOGIT
    return network


def predict_position_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Map ``symbols`` of shape (time, window) to probabilities of shape (class, time, window), with 0 at padding."""
    return _class_probabilities(
        network, _align_states(_forward_pass(network, _stack_bidirectional(symbols)))
    ) * (symbols != PADDING)


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate through time the mean cross-entropy of all positions against their window's label."""
    steps = _stack_bidirectional(symbols)
    activations = []
    mask = symbols != PADDING
    states = _forward_pass(network, steps, activations)
    aligned = _align_states(states)
    grad_logits = _class_probabilities(network, aligned)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= mask / mask.sum()
    grad_forward, grad_backward = (
        np.tensordot(grad_logits, weights, (0, 0)) for weights in network.outputs
    )
    grad_from_outputs = np.stack([grad_forward, grad_backward[::-1]], axis=1)

    grad_inputs = np.empty((3, *grad_from_outputs.shape), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = 0
    recurrent_transposed = network.recurrent.swapaxes(2, 3).copy()
    for t in reversed(range(len(steps))):
        update, reset, candidate, hidden_proj = activations[t]
        grad_state = grad_state + grad_from_outputs[t]
        grad_candidate = grad_state * update * (1 - candidate * candidate)
        grad_update = grad_state * (candidate - states[t]) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_inputs[:, t] = grad_update, grad_reset, grad_candidate
        grad_hidden_proj = np.array([grad_update, grad_reset, grad_candidate * reset])
        grad_recurrent += states[t].swapaxes(1, 2) @ grad_hidden_proj
        grad_state = grad_state * (1 - update) + (
            grad_hidden_proj @ recurrent_transposed
        ).sum(axis=0)

    n_units = states.shape[-1]
    flat_indices = (steps[..., None] * n_units + np.arange(n_units)).ravel()
    grad_embeddings = [
        np.bincount(flat_indices, gate.ravel(), network.inputs[0].size)
        for gate in grad_inputs
    ]
    return Network(
        np.reshape(grad_embeddings, network.inputs.shape),
        grad_recurrent,
        np.array([np.tensordot(grad_logits, direction, 2) for direction in aligned]),
        grad_logits.sum(axis=(1, 2), keepdims=True),
    )


def train(
    symbols: np.ndarray,
    labels: np.ndarray,
    n_units: int,
    n_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.04,
) -> Network:
    """Fit a network to labelled windows using Adam with linear learning rate decay. Training is deterministic."""
    rng = np.random.default_rng(0)
    network = init_network(n_units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(
            network, symbols[:, batch_indices], labels[batch_indices]
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def _stack_bidirectional(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols, symbols[::-1] + _NUM_SYMBOLS], axis=1).astype(np.intp)


def _forward_pass(
    network: Network, steps: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Return the initial hidden state and the state after each step. This is the hot loop, so it works in place."""
    states = np.empty(
        (len(steps) + 1, *steps.shape[1:], network.inputs.shape[-1]),
        network.inputs.dtype,
    )
    states[0] = 0
    for step, state, next_state in zip(steps, states, states[1:]):
        input_proj = network.inputs.take(step, axis=1)
        hidden_proj = state @ network.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _sigmoid_in_place(gates)
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= gates[0]
        next_state += state
        if activations is not None:
            activations.append((*gates, candidate, hidden_proj[2]))
    return states


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _align_states(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward hidden states, aligned by position in the window."""
    return states[1:, 0], states[:0:-1, 1]


def _class_probabilities(
    network: Network, aligned: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    logits = sum(
        weights @ states.swapaxes(1, 2)
        for weights, states in zip(network.outputs, aligned)
    ).swapaxes(0, 1)
    logits += network.bias
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
