"""A bidirectional gated recurrent unit (GRU) network that predicts per-byte class probabilities.

Inputs are `tokens[position, batch]`. Byte windows are batched so that each time step takes only a
few large vectorised operations.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from civiclake.llm.learning import softmax

# Padding token for short windows. It leaves the hidden state unchanged.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _Step(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


class ByteGru:
    """A byte-level GRU with weights indexed by direction, then gate (update, reset, candidate)."""

    def __init__(self, classes: int, hidden: int, random: np.random.Generator):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.inputs = init_weights(0.3, 2, 3, PADDING + 1, hidden)
        self.inputs[:, 0, PADDING] = 100
        self.recurrent = init_weights(0.5 / hidden**0.5, 2, 3, hidden, hidden)
        self.outputs = init_weights(0.1, 2, classes, hidden)
        self.bias = init_weights(0, classes, 1)

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as `gradients`."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities as `[position, class, batch]`, with zeros for padding."""
        return self._read_out(
            tokens, [self._run(direction, tokens) for direction in (0, 1)]
        )

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate through time the mean per-byte cross-entropy against the window labels."""
        passes = [list(self._run(direction, tokens)) for direction in (0, 1)]
        is_byte = tokens != PADDING
        d_logits = self._read_out(tokens, passes)
        d_logits[:, labels, np.arange(len(labels))] -= is_byte
        d_logits /= is_byte.sum()

        d_inputs, d_recurrent, d_outputs, _ = map(np.zeros_like, self.parameters())
        for direction, order in enumerate(_DIRECTIONS):
            d_gates = np.empty(
                (3, *tokens.shape, self.inputs.shape[-1]), self.inputs.dtype
            )
            recurrent_transposed = self.recurrent[direction].swapaxes(1, 2).copy()
            d_state = 0
            for t in reversed(range(len(tokens))):
                step = passes[direction][t]
                d_step_logits = d_logits[order][t]
                update, reset, candidate = step.gates
                d_outputs[direction] += d_step_logits @ step.state
                d_state = d_state + d_step_logits.T @ self.outputs[direction]
                d_candidate = d_state * (1 - update) * (1 - candidate**2)
                d_update = (
                    d_state * (step.previous - candidate) * 2 * update * (1 - update)
                )
                d_reset = d_candidate * step.recalled * 2 * reset * (1 - reset)
                d_gates[:, t] = d_update, d_reset, d_candidate
                d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
                d_recurrent[direction] += step.previous.T @ d_hidden_proj
                d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(
                    axis=0
                )
            vocab, inverse = np.unique(tokens[order].ravel(), return_inverse=True)
            one_hot = np.eye(len(vocab), dtype=d_gates.dtype)[inverse]
            d_inputs[direction][:, vocab] = one_hot.T @ d_gates.reshape(
                3, len(inverse), -1
            )
        return [d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]]

    def _run(self, direction: int, tokens: np.ndarray) -> Iterator[_Step]:
        state = np.zeros((tokens.shape[1], self.inputs.shape[-1]), self.inputs.dtype)
        for step_tokens in tokens[_DIRECTIONS[direction]]:
            gates = self.inputs[direction].take(step_tokens, axis=1)
            hidden_proj = state @ self.recurrent[direction]
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + update * (state - candidate)
            yield _Step(state, prev_state, gates, hidden_proj[2])

    def _read_out(
        self, tokens: np.ndarray, passes: list[Iterable[_Step]]
    ) -> np.ndarray:
        logits = np.tile(self.bias, (tokens.shape[0], 1, tokens.shape[1]))
        for weights, order, steps in zip(
            self.outputs, _DIRECTIONS, passes, strict=True
        ):
            for step_logits, step in zip(logits[order], steps, strict=True):
                step_logits += weights @ step.state.T
        return softmax(logits, axis=1) * (tokens != PADDING)[:, None]
