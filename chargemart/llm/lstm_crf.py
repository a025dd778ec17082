"""A small bidirectional LSTM-CRF that tags every symbol in a sequence.

Arrays have shape (time, feature, window), so each time step takes a few vectorized operations on contiguous
rows for hundreds of windows. Both directions are stacked on a leading axis and computed together.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from chargemart.llm.arrays import lengths_to_offsets, concat_ranges

EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

# Only the scores in a window's core are used. The margin on each side overlaps adjacent windows to provide context.
WINDOW_CORE_SIZE = 336
MARGIN = 24
INFERENCE_BATCH_SIZE = 512

BATCH_SIZE = 48
LEARNING_RATE = 0.03
MAX_GRADIENT_NORM = 5.0

# Decoding quantizes scores to multiples of 1 / SCORE_RESOLUTION so that their sums are exact.
SCORE_RESOLUTION = 64


@dataclass
class Tagger:
    """BiLSTM-CRF model parameters. Tag 0 marks symbols outside any span."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, vocab_size: int, n_tags: int, rng: np.random.Generator
    ) -> Tagger:
        """Initialize random weights, with a forget gate bias of 1 and an output layer that always predicts tag 0."""
        gates = rng.normal(
            0, 0.15, (2, 4 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_SIZE + 1)
        )
        gates[:, HIDDEN_SIZE : 2 * HIDDEN_SIZE, -1] = 1
        embedding = rng.normal(0, 1, (EMBEDDING_SIZE, vocab_size))
        output = np.zeros((2, n_tags, HIDDEN_SIZE))
        return cls(
            *(
                param.astype(np.float32)
                for param in (
                    embedding,
                    gates,
                    output,
                    np.eye(n_tags, 1),
                    2 * np.eye(n_tags),
                )
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def fit(
        self,
        windows: np.ndarray,
        tags: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize the CRF loss using Adam with learning rate decay. Both arrays have shape (time, window)."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(windows.shape[1], size=BATCH_SIZE)
            _, gradients = self.loss_and_gradients(
                windows[:, batch_indices], tags[:, batch_indices]
            )
            gradient_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            step_size = (
                LEARNING_RATE
                * min(1, 2.02 - 2 * step / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(gradient_norm / MAX_GRADIENT_NORM, 1)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def tag(self, symbols: np.ndarray, offsets: np.ndarray, pad_id: int) -> np.ndarray:
        """Predict the most likely tags for sequences of any length. Each sequence is split into windows separately."""
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(-(-(lengths + MARGIN) // WINDOW_CORE_SIZE))
        positions = concat_ranges(window_offsets[:-1] * WINDOW_CORE_SIZE, lengths)
        padded = np.full(
            window_offsets[-1] * WINDOW_CORE_SIZE + 2 * MARGIN, pad_id, symbols.dtype
        )
        padded[MARGIN:][positions] = symbols
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, WINDOW_CORE_SIZE + 2 * MARGIN
        )[::WINDOW_CORE_SIZE].T

        batches = np.array_split(
            windows, -(-windows.shape[1] // INFERENCE_BATCH_SIZE), axis=1
        )
        scores = np.concatenate(
            [self.emissions(batch)[MARGIN:-MARGIN] for batch in batches], axis=2
        )
        is_sequence_start = np.isin(np.arange(windows.shape[1]), window_offsets)
        return viterbi_decode(scores, self.transitions, is_sequence_start).T.ravel()[
            positions
        ]

    def emissions(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores per symbol and tag. If given, ``cache`` stores activations for backpropagation."""
        seq_len, batch_size = windows.shape
        hidden_size, dtype = HIDDEN_SIZE, self.gates.dtype
        inputs = np.ones((2, self.gates.shape[2], batch_size), dtype)
        hidden = inputs[:, :hidden_size]
        cell = np.zeros((2, hidden_size, batch_size), dtype)
        cell_tanh = np.empty((2, hidden_size, batch_size), dtype)
        hidden[:] = 0
        gates = np.empty((2, 4 * hidden_size, batch_size), dtype)
        sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
            :, : 3 * hidden_size
        ], np.split(gates, 4, axis=1)
        embedded = self.embedding.take(windows, axis=1)
        scores = np.tile(self.bias, (seq_len, 1, batch_size))
        for t_fwd, t_bwd in enumerate(reversed(range(seq_len))):
            inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
                embedded[:, t_fwd],
                embedded[:, t_bwd],
            )
            prev_state = () if cache is None else (inputs.copy(), cell.copy())
            # A single tanh call computes all four gates, since (tanh(x) + 1) / 2 = sigmoid(2x).
            np.tanh(np.matmul(self.gates, inputs, out=gates), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=cell_tanh)
            np.multiply(output_gate, np.tanh(cell, out=cell_tanh), out=hidden)
            direction_scores = self.output @ hidden
            scores[t_fwd] += direction_scores[0]
            scores[t_bwd] += direction_scores[1]
            if cache is not None:
                cache.append((*prev_state, gates.copy(), cell_tanh.copy()))
        return scores

    def loss_and_gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean negative log-likelihood per window and its gradient with respect to each parameter."""
        cache: list = []
        loss, d_scores, d_transitions = crf_loss(
            self.emissions(windows, cache), self.transitions, tags
        )
        d_gates = np.zeros_like(self.gates)
        d_output = np.zeros_like(self.output)
        d_embedded = np.zeros((EMBEDDING_SIZE, *windows.shape), d_scores.dtype)
        d_hidden = d_cell = 0
        for t_bwd, t_fwd in enumerate(reversed(range(len(windows)))):
            inputs, prev_cell, gates, cell_tanh = cache[t_fwd]
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, HIDDEN_SIZE, -1
            ).swapaxes(0, 1)
            d_step_scores = d_scores[[t_fwd, t_bwd]]
            d_output += d_step_scores @ (output_gate * cell_tanh).mT
            d_hidden = d_hidden + self.output.mT @ d_step_scores
            d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
            gate_derivatives = 2 * gates * (1 - gates)
            gate_derivatives[:, -HIDDEN_SIZE:] = 1 - candidate**2
            d_preactivations = gate_derivatives * np.hstack(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_hidden * cell_tanh,
                    d_cell * input_gate,
                ]
            )
            d_gates += d_preactivations @ inputs.mT
            d_inputs = self.gates.mT @ d_preactivations
            d_hidden = d_inputs[:, :HIDDEN_SIZE]
            d_cell = d_cell * forget_gate
            d_embedded[:, t_fwd] += d_inputs[0, HIDDEN_SIZE:-1]
            d_embedded[:, t_bwd] += d_inputs[1, HIDDEN_SIZE:-1]
        d_embedding = [
            np.bincount(windows.ravel(), row.ravel(), self.embedding.shape[1])
            for row in d_embedded
        ]
        return loss, [
            np.array(d_embedding),
            d_gates,
            d_output,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]


def crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward to get the mean negative log-likelihood per window and its score and transition gradients."""
    scores = scores - scores.max(axis=1, keepdims=True)
    emission_weights = np.exp(scores)
    transition_weights = np.exp(transitions)
    forward = emission_weights.copy()
    backward = np.ones_like(emission_weights)
    normalizers = np.empty_like(emission_weights[:, :1])
    for t in range(len(scores)):
        if t:
            forward[t] *= transition_weights.T @ forward[t - 1]
        normalizers[t] = forward[t].sum(axis=0)
        forward[t] /= normalizers[t]
    emission_weights /= normalizers
    for t in reversed(range(1, len(scores))):
        backward[t - 1] = transition_weights @ (emission_weights[t] * backward[t])

    one_hot_tags = np.eye(len(transitions), dtype=scores.dtype)[tags].mT
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = transition_weights * (
        forward[:-1] @ (emission_weights * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot_tags * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    batch_size = tags.shape[1]
    return (
        loss / batch_size,
        (forward * backward - one_hot_tags) / batch_size,
        (expected_transitions - observed_transitions) / batch_size,
    )


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_sequence_start: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path across consecutive windows. ``is_sequence_start`` flags each sequence's first window."""
    scores = np.rint(scores * SCORE_RESOLUTION)
    transitions = np.rint(transitions * SCORE_RESOLUTION)
    max_marginals = _viterbi_prefix_scores(scores, transitions, is_sequence_start)
    max_marginals += _viterbi_prefix_scores(
        scores[::-1], transitions.T, np.roll(is_sequence_start, -1), direction=-1
    )[::-1]
    max_marginals -= scores
    tags = np.zeros_like(max_marginals[:, 0], dtype=np.int8)
    time_indices, window_indices = np.nonzero(
        max_marginals.max(axis=1) > max_marginals[:, 0]
    )
    tags[time_indices, window_indices] = max_marginals[
        time_indices, :, window_indices
    ].argmax(axis=1)
    return tags


def _viterbi_prefix_scores(
    scores: np.ndarray,
    transitions: np.ndarray,
    is_sequence_start: np.ndarray,
    direction: int = 1,
) -> np.ndarray:
    """Return the score of the best path ending at each symbol and tag, up to an additive constant per window.

    All windows are decoded in parallel, with initial scores estimated from the overlap. Any window whose initial
    scores differ from its predecessor's final scores is decoded again, until convergence. The result is
    equivalent to a single sequential pass.
    """

    def decode(
        window_scores: np.ndarray, incoming: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prefix_scores = np.empty(window_scores.shape, window_scores.dtype)
        for t, step_scores in enumerate(window_scores):
            incoming = (
                np.add(incoming, step_scores, out=prefix_scores[t])[:, None]
                + transitions[:, :, None]
            ).max(axis=0)
        return prefix_scores, incoming - incoming.max(axis=0)

    def propagate_scores(final_scores: np.ndarray) -> np.ndarray:
        return np.roll(final_scores, direction, axis=1) * ~is_sequence_start

    initial_scores = propagate_scores(
        decode(scores[-MARGIN:], np.zeros_like(scores[0]))[1]
    )
    prefix_scores, final_scores = decode(scores, initial_scores)
    while len(
        stale_indices := np.flatnonzero(
            (propagate_scores(final_scores) != initial_scores).any(axis=0)
        )
    ):
        initial_scores = propagate_scores(final_scores)
        prefix_scores[:, :, stale_indices], final_scores[:, stale_indices] = decode(
            scores[:, :, stale_indices], initial_scores[:, stale_indices]
        )
    return prefix_scores
