"""A bidirectional GRU that classifies each byte in a window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
Inputs have shape (position, window), so each time step is vectorized over all windows and both directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Padding symbol for short windows. It closes the update gate, leaving the hidden state unchanged.
PADDING = 256
_VOCAB_SIZE = 257
_RESET, _UPDATE, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -1e4

# Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. Bytes are one-hot, so the input weights are a lookup table that includes the gate biases."""

    inputs: np.ndarray  # (gate, direction and symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
        # Vary the update gate bias so that hidden units start with different memory timescales.
        inputs[_UPDATE] -= np.linspace(0, 1.5, hidden_size)
        inputs[_UPDATE, PADDING::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 0.5 / hidden_size**0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                array.astype(np.float32)
                for array in (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with 0 at padded positions."""
        return self._label(
            (step[-1] for step in self._steps(_bidirectional_indices(windows))), windows
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate the mean cross-entropy through time, using each window's label for all of its bytes."""
        input_indices = _bidirectional_indices(windows)
        mask = windows != PADDING
        reset, update, hidden_proj, candidate, states = map(
            np.stack, zip(*self._steps(input_indices))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        grad_logits = self._label(states, windows)
        grad_logits[:, labels, np.arange(len(labels))] -= mask
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1) / int(
            mask.sum()
        )
        grad_from_outputs = grad_logits.swapaxes(2, 3) @ self.outputs

        # Local derivatives of the new state with respect to each gate's input and recurrent projection.
        d_candidate = update * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * _gate_derivative(reset)
        d_update = (candidate - prev_states) * _gate_derivative(update)
        grad_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

        grad_states = np.empty_like(states)
        grad_from_next = 0
        recurrent_t = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        carry_gate = 1 - update
        for step in reversed(range(len(states))):
            grad_states[step] = grad_from_outputs[step] + grad_from_next
            grad_proj[step] *= grad_states[step]
            grad_from_next = grad_states[step] * carry_gate[step] + (
                grad_proj[step] @ recurrent_t
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_indices = (
            input_indices[..., None] * np.intp(hidden_size) + np.arange(hidden_size)
        ).ravel()
        grad_gates = (
            grad_proj[:, _RESET],
            grad_proj[:, _UPDATE],
            d_candidate * grad_states,
        )
        grad_inputs = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_gates
            ]
        )
        grad_recurrent = (prev_states.swapaxes(2, 3)[:, None] @ grad_proj).sum(axis=0)
        grad_outputs = (grad_logits @ states).sum(axis=0)
        grad_bias = grad_logits[:, 0].sum(axis=(0, 2))[:, None]
        return (
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_outputs,
            grad_bias,
        )

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        learning_rate: float,
    ) -> None:
        """Train with Adam on (windows, labels) batches, with gradient clipping and linear learning rate decay to 0."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, num_steps + 1):
            gradients = self.gradients(*next_batch())
            clip_divisor = max(
                1.0,
                sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
                / _MAX_GRADIENT_NORM,
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * (1 - _SQUARE_DECAY**step) ** 0.5
                / (1 - _MEAN_DECAY**step)
            )
            for weight, gradient, (first_moment, second_moment) in zip(
                self.weights, gradients, moments
            ):
                first_moment += (1 - _MEAN_DECAY) * (
                    gradient / clip_divisor - first_moment
                )
                second_moment += (1 - _SQUARE_DECAY) * (
                    np.square(gradient / clip_divisor) - second_moment
                )
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _steps(self, input_indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield both gates, the candidate's recurrent projection, the candidate and the new state per time step."""
        state = np.zeros(
            (*input_indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_indices in input_indices:
            preactivations = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates = preactivations[:_CANDIDATE]
            candidate = preactivations[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            reset, update = _gate_activation(gates)
            candidate += reset * hidden_proj[_CANDIDATE]
            delta = np.tanh(candidate, out=candidate) - state
            delta *= update
            state = np.add(state, delta, out=delta)
            yield reset, update, hidden_proj[_CANDIDATE], candidate, state

    def _label(self, states: Iterable[np.ndarray], windows: np.ndarray) -> np.ndarray:
        """Return the softmax of the summed forward and backward logits at each position."""
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        output_weights = np.ascontiguousarray(self.outputs.swapaxes(1, 2))
        for step, state in enumerate(states):
            forward, backward = state @ output_weights
            scores[step] += forward.T
            scores[-1 - step] += backward.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weight table, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1)


def _gate_activation(x: np.ndarray) -> np.ndarray:
    """Compute sigmoid(2 * x) in place, using tanh to avoid overflow."""
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * gate * (1 - gate)
