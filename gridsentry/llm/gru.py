"""The language model's network: a gated recurrent unit (GRU) with a class-factored softmax.

Symbol IDs are assigned by descending frequency and split into classes of consecutive IDs. A
symbol's probability is P(class) * P(symbol | class) (Goodman, 2001), so prediction cost scales
roughly with the square root of the vocabulary size. Sequences are batched in parallel *lanes* and
processed one window of time steps at a time. Each lane's hidden state is carried across windows and
reset after each ``END``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from gridsentry.llm.batches import sizes_to_offsets
from gridsentry.llm.training import Weights

END = 0


@dataclass(frozen=True)
class _ForwardCache:
    """One window's activations, cached for backpropagation and indexed by step, unit and lane.

    ``fed`` holds each step's input: the symbol embedding, the previous hidden state and a constant
    1 for the bias. ``gates`` holds the update gate, the reset gate, the candidate state, and the
    candidate's recurrent term after the reset gate is applied.
    """

    carried: np.ndarray
    fed: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    """GRU weights and class offsets (each class's first symbol ID, then the number of symbols)."""

    weights: Weights
    class_starts: np.ndarray

    @classmethod
    def of_counts(
        cls, counts: np.ndarray, units: int, classes: int, seed: int
    ) -> Network:
        """Initialize a network to the unigram distribution of ``counts``, which must be positive."""
        mass = np.sqrt(counts)
        class_ids = ((np.cumsum(mass) - mass) / mass.sum() * classes).astype(int)
        class_sizes = np.unique(class_ids, return_counts=True)[1]
        starts = sizes_to_offsets(class_sizes)
        class_counts = np.add.reduceat(counts, starts[:-1])
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts), units)),
            "input": rng.normal(0, units**-0.5, (3 * units, units)),
            "recurrent": rng.normal(0, 0.5 * units**-0.5, (3 * units, units)),
            # Initialize the update gate biases for time scales from one word to about twenty.
            "bias": np.concatenate([np.linspace(-1, 3, units), np.zeros(2 * units)])[
                :, None
            ],
            "class": _bias_only_layer(class_counts / counts.sum(), units),
            "symbol": _bias_only_layer(
                counts / np.repeat(class_counts, class_sizes), units
            ),
        }
        return cls(
            {name: value.astype(np.float32) for name, value in weights.items()}, starts
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def with_flat(self, flat_weights: np.ndarray) -> Network:
        """Return a network of the same shape with weights loaded from a flat vector."""
        chunks = np.split(
            flat_weights, np.cumsum([value.size for value in self.weights.values()])
        )
        weights = {
            name: chunk.reshape(value.shape).astype(value.dtype)
            for (name, value), chunk in zip(self.weights.items(), chunks)
        }
        return Network(weights, self.class_starts)

    def blank_state(self, n_lanes: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        embedding = self.weights["embedding"]
        return np.zeros((embedding.shape[1], n_lanes), embedding.dtype)

    def predict(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities of ``window[1:]`` and the final hidden state."""
        states = self._recur(window[:-1], state).states
        log_probs, _ = self._emit(states, window[1:].ravel(), None)
        return log_probs.reshape(window[1:].shape), states[-1]

    def gradients(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the mean loss gradients, truncated at the window start, and the final state."""
        grads = {name: np.zeros_like(value) for name, value in self.weights.items()}
        cache = self._recur(window[:-1], state)
        _, d_states = self._emit(cache.states, window[1:].ravel(), grads)
        d_states = d_states.reshape(*window[1:].shape, -1).transpose(0, 2, 1)
        self._unroll(window[:-1], cache, np.ascontiguousarray(d_states), grads)
        return {
            name: grad / window[1:].size for name, grad in grads.items()
        }, cache.states[-1]

    def _step_matrix(self) -> np.ndarray:
        """Fuse the weights so that one matrix product computes all four gate terms of a step."""
        weights = self.weights
        units = self.weights["input"].shape[1]
        matrix = np.zeros((4 * units, 2 * units + 1), weights["input"].dtype)
        matrix[:-units] = np.hstack(
            [weights["input"], weights["recurrent"], weights["bias"]]
        )
        matrix[2 * units :, units:-1] = np.roll(
            matrix[2 * units :, units:-1], units, axis=0
        )
        return matrix

    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        matrix, (units, n_lanes) = self._step_matrix(), state.shape
        # Halve the gate weights because sigmoid(x) = (1 + tanh(x / 2)) / 2.
        matrix[: 2 * units] /= 2
        step_inputs, gates, states = (
            np.empty((len(inputs), dim, n_lanes), state.dtype)
            for dim in (2 * units + 1, 4 * units, units)
        )
        step_inputs[:, :units] = (
            self.weights["embedding"].take(inputs, axis=0).transpose(0, 2, 1)
        )
        step_inputs[:, -1], carry_mask = 1, (inputs != END).astype(state.dtype)
        for step in range(len(inputs)):
            update, reset, candidate, recurrent = gates[step].reshape(4, units, n_lanes)
            prev_state = np.multiply(
                state, carry_mask[step], out=step_inputs[step, units:-1]
            )
            sigmoid_gates = np.matmul(matrix, step_inputs[step], out=gates[step])[
                : 2 * units
            ]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            recurrent *= reset
            candidate += recurrent
            state = np.subtract(
                prev_state, np.tanh(candidate, out=candidate), out=states[step]
            )
            state *= update
            state += candidate
        return _ForwardCache(carry_mask, step_inputs, gates, states)

    def _emit(
        self, states: np.ndarray, targets: np.ndarray, grads: Weights | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return target log probabilities and, if ``grads`` is given, hidden state gradients."""
        class_sizes = np.diff(self.class_starts)
        classes = np.repeat(np.arange(len(class_sizes), dtype=np.uint16), class_sizes)[
            targets
        ]
        order = np.argsort(classes, kind="stable")
        classes, targets = classes[order], targets[order]
        # Append a constant 1 to each state so that the matrix products include the biases.
        augmented = np.ones(
            (len(states), states.shape[2], states.shape[1] + 1), states.dtype
        )
        augmented[..., :-1] = states.transpose(0, 2, 1)
        states = augmented.reshape(len(order), -1).take(order, axis=0)
        log_probs = np.zeros(len(order), states.dtype)
        columns = np.arange(len(order))
        d_states = np.zeros_like(states[:, :-1] if grads else states[:, :0])

        def apply_softmax(
            layer: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            matrix = self.weights[layer][outputs]
            scores = matrix @ states[rows].T
            scores -= scores.max(axis=0)
            flat_scores = scores.ravel()
            target_indices = columns[: len(labels)] + np.int64(len(labels)) * labels
            target_logits = flat_scores[target_indices]
            normalizer = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] += target_logits - np.log(normalizer)
            if grads:
                scores *= 1 / normalizer
                flat_scores[target_indices] -= 1
                grads[layer][outputs] = scores @ states[rows]
                d_states[rows] += scores.T @ matrix[:, :-1]

        apply_softmax("class", slice(None), slice(None), classes)
        row_starts = np.searchsorted(classes, np.arange(len(class_sizes) + 1)).tolist()
        for (first, last), (start, end) in zip(
            pairwise(self.class_starts), pairwise(row_starts)
        ):
            if end > start and last - first > 1:
                apply_softmax(
                    "symbol",
                    slice(first, last),
                    slice(start, end),
                    targets[start:end] - first,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = columns
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)

    def _unroll(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: Weights,
    ) -> None:
        """Backpropagate through time over one window."""
        matrix, (units, n_lanes) = self._step_matrix(), d_states.shape[1:]
        matrix_t = np.ascontiguousarray(matrix[:, :-1].T)
        d_matrix = np.zeros_like(matrix)
        d_gates = np.empty_like(cache.gates[0])
        d_embedded = np.empty((units, *inputs.shape))
        d_update, d_reset, d_candidate, d_recurrent = d_gates.reshape(4, units, n_lanes)
        d_hidden = np.zeros_like(d_update)
        for step in reversed(range(len(inputs))):
            update, reset, candidate, recurrent = cache.gates[step].reshape(
                4, units, n_lanes
            )
            d_hidden += d_states[step]
            d_carry = d_hidden * update
            d_hidden -= d_carry
            np.multiply(d_hidden, cache.states[step] - candidate, out=d_update)
            np.multiply(d_hidden, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_recurrent)
            np.multiply(d_candidate - d_recurrent, recurrent, out=d_reset)
            d_matrix += d_gates @ cache.fed[step].T
            d_embedded[:, step], d_hidden = (matrix_t @ d_gates).reshape(
                2, units, n_lanes
            )
            d_hidden += d_carry
            d_hidden *= cache.carried[step]
        grads["input"], grads["bias"] = (
            d_matrix[:-units, :units],
            d_matrix[:-units, -1:],
        )
        grads["recurrent"] = np.delete(
            d_matrix[:, units:-1], slice(2 * units, -units), axis=0
        )
        symbols = inputs.astype(np.intp).ravel()
        embedding_grad = grads["embedding"]
        embedding_grad.T[:] = [
            np.bincount(symbols, d_unit.ravel(), len(embedding_grad))
            for d_unit in d_embedded
        ]


def _bias_only_layer(probs: np.ndarray, units: int) -> np.ndarray:
    """Build an output layer with zero weights and log-probability biases in its last column."""
    return np.column_stack([np.zeros((len(probs), units)), np.log(probs)])
