"""A NumPy implementation of a bidirectional LSTM with a conditional random field (CRF) layer.

Based on Huang, Xu and Yu, "Bidirectional LSTM-CRF models for sequence tagging", 2015. Arrays are
time-major with the batch axis last, so each step is vectorised over all sequences. Gates and cells
use the softsign activation, x / (1 + |x|), which is much cheaper to compute than tanh.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.03
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99
_MAX_GRADIENT_NORM = 5.0
_FORGET_BIAS = 2.0


@dataclass
class Network:
    """BiLSTM-CRF weights. ``gates`` maps [hidden, input, 1] to the four gates of each direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, symbols: int, tags: int, width: int, hidden: int, seed: int = 0
    ) -> "Network":
        """Create a randomly initialised network with embedding dimension ``width``."""
        normal = np.random.default_rng(seed).normal
        gates = normal(0, (hidden + width) ** -0.5, (2, 4 * hidden, hidden + width + 1))
        gates[:, hidden : 2 * hidden, -1] = _FORGET_BIAS
        output = normal(0, hidden**-0.5, (2, tags, hidden))
        weights = (
            normal(0, 0.3, (width, symbols)),
            gates,
            output,
            np.zeros((tags, tags)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores with shape (step, tag, sequence)."""
        return self._tag_scores(self._run(symbols))

    def gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean negative log-likelihood of the tag sequences and its gradient."""
        cache, hidden = [], self.output.shape[2]
        states = self._run(symbols, cache)
        loss, d_scores, d_transitions = _crf_loss(
            self._tag_scores(states), self.transitions, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_output = (d_scores @ states[1:, :, :hidden].mT).sum(axis=0)

        d_states = np.zeros_like(states)
        d_states[1:, :, :hidden] = self.output.mT @ d_scores
        d_gates, d_cell = np.zeros_like(self.gates), 0
        for step, (gates, derivatives, prev_cell, cell_act) in reversed(
            list(enumerate(cache))
        ):
            in_gate, forget_gate, out_gate, candidate = gates.swapaxes(0, 1)
            d_hidden = d_states[step + 1, :, :hidden]
            d_cell = d_cell + d_hidden * out_gate * (1 - np.abs(cell_act)) ** 2
            d_acts = [
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * cell_act,
                2 * d_cell * in_gate,
            ]
            d_preacts = np.concatenate(d_acts, axis=1) * derivatives
            d_gates += d_preacts @ states[step].mT
            d_states[step] += self.gates.mT @ d_preacts
            d_cell = d_cell * forget_gate

        d_inputs = d_states[:-1, 0, hidden:-1] + d_states[-2::-1, 1, hidden:-1]
        n_vocab = self.embedding.shape[1]
        d_embedding = [
            np.bincount(symbols.flat, d.flat, n_vocab) for d in d_inputs.swapaxes(0, 1)
        ]
        return loss, Network(np.array(d_embedding), d_gates, d_output, d_transitions)

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Run ``steps`` Adam updates on (symbols, tags) batches with learning rate decay."""
        weights = list(vars(self).values())
        means, mean_squares = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            grads = vars(self.gradient(*batch)[1]).values()
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
            step_size = _LEARNING_RATE * min(1, 2.1 - 2 * step / steps)
            step_size *= np.sqrt(1 - _SCALE_MOMENTUM**step) / (1 - _MOMENTUM**step)
            for param, grad, mean, mean_square in zip(
                weights, grads, means, mean_squares
            ):
                grad = grad / max(1, grad_norm / _MAX_GRADIENT_NORM)
                mean += (1 - _MOMENTUM) * (grad - mean)
                mean_square += (1 - _SCALE_MOMENTUM) * (grad**2 - mean_square)
                param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)

    def _run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return [hidden, input, 1] per step and direction, filling ``cache`` for backprop."""
        hidden, (seq_len, batch_size) = self.output.shape[2], symbols.shape
        states = np.empty(
            (seq_len + 1, 2, self.gates.shape[2], batch_size), dtype=self.gates.dtype
        )
        inputs = self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        states[:-1, 0, hidden:-1], states[:-1, 1, hidden:-1] = inputs, inputs[::-1]
        states[0, :, :hidden], states[:, :, -1] = 0, 1
        cell = np.zeros((2, hidden, batch_size), dtype=states.dtype)
        gate_buffer, scale = np.empty(
            (2, 2, 4 * hidden, batch_size), dtype=states.dtype
        )
        gates = gate_buffer.reshape(2, 4, hidden, batch_size)
        in_gate, forget_gate, out_gate, candidate = gates.swapaxes(0, 1)
        for step in range(seq_len):
            np.matmul(self.gates, states[step], out=gate_buffer)
            np.abs(gate_buffer, out=scale)
            scale += 1
            gate_buffer /= scale
            for direction in gates[:, :3]:
                direction *= 0.5
                direction += 0.5
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            cell_act = cell / (1 + np.abs(cell))
            np.multiply(out_gate, cell_act, out=states[step + 1, :, :hidden])
            if cache is not None:
                cache.append((gates.copy(), 0.5 / scale**2, prev_cell, cell_act))
        return states

    def _tag_scores(self, states: np.ndarray) -> np.ndarray:
        outputs = states[1:, :, : self.output.shape[2]]
        return self.output[0] @ outputs[:, 0] + self.output[1] @ outputs[::-1, 1]


def viterbi_scores(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each (step, tag, sequence)."""
    best = scores.copy()
    for step in range(1, len(best)):
        best[step] += (best[step - 1, :, None] + transitions[:, :, None]).max(axis=0)
    return best


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode each sequence's best path, returning tags with shape (step, sequence)."""
    best = viterbi_scores(scores, transitions)
    tags = [best[-1].argmax(axis=0)]
    for prev_scores in best[-2::-1]:
        tags.append((prev_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[::-1])


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients using forward-backward."""
    seq_len, n_tags, batch_size = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    normalisers = np.empty((seq_len, 1, batch_size))
    for step in range(seq_len):
        if step:
            forward[step] *= exp_trans.T @ forward[step - 1]
        normalisers[step] = forward[step].sum(axis=0)
        forward[step] /= normalisers[step]
    backward = np.ones_like(forward)
    messages = exp_scores / normalisers
    for step in reversed(range(1, seq_len)):
        messages[step] *= backward[step]
        backward[step - 1] = exp_trans @ messages[step]

    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(np.float64)
    observed = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected = (forward[:-1] @ messages[1:].mT).sum(axis=0) * exp_trans
    loss = (
        np.log(normalisers).sum()
        - (one_hot * scores).sum()
        - (observed * transitions).sum()
    )
    d_scores = (forward * backward - one_hot) / batch_size
    return (
        loss / batch_size,
        d_scores.astype(scores.dtype),
        (expected - observed) / batch_size,
    )
