"""A small neural network that predicts a masked token from its left and right context."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Feeds embeddings of ``reach`` tokens per side into one tanh layer and a hierarchical softmax (Goodman, 2001).

    The softmax has two levels: the first selects one of ``branching`` branches and the second a leaf within that
    branch. All weights are stored in one flat vector, so that updates from many tasks can be summed.
    """

    reach: int = 2
    n_inputs: int = 4096
    embedding_size: int = 12
    hidden_size: int = 32
    branching: int = 32

    @property
    def n_leaves(self) -> int:
        return self.branching**2

    def initial_weights(self, leaf_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialise weights to predict the leaves' unigram distribution, so any training gain comes from context."""
        rng = np.random.default_rng(seed % 2**64)
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, hidden, _, _, output_biases = self._layers(weights)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden[:] = rng.normal(0, hidden.shape[1] ** -0.5, hidden.shape)
        counts = np.maximum(leaf_counts, 1e-9).reshape(self.branching, self.branching)
        output_biases[-1, :, 0] = np.log(counts.sum(axis=1) / counts.sum())
        output_biases[:-1, :, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each leaf, given its row of ``2 * reach`` context tokens."""
        order = np.argsort(leaves, kind="stable")
        branches, leaf_offsets = np.divmod(leaves[order], self.branching)
        *_, branch_probs, leaf_probs = self._forward(
            weights, contexts[order], self._spans(branches)
        )
        columns = np.arange(len(order))
        log_probs = np.empty(len(order))
        log_probs[order] = np.log(branch_probs[branches, columns]) + np.log(
            leaf_probs[leaf_offsets, columns]
        )
        return log_probs

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the target leaves."""
        order = np.argsort(leaves, kind="stable")
        contexts, (branches, leaf_offsets) = contexts[order], np.divmod(
            leaves[order], self.branching
        )
        spans = self._spans(branches)
        columns = np.arange(len(order))
        inputs, states, branch_errors, leaf_errors = self._forward(
            weights, contexts, spans
        )
        branch_errors[branches, columns] -= 1
        leaf_errors[leaf_offsets, columns] -= 1

        gradient = np.zeros_like(weights)
        _, hidden, _, output_weights, _ = self._layers(weights)
        d_embeddings, d_hidden, d_hidden_bias, d_output_weights, d_output_biases = (
            self._layers(gradient)
        )
        d_states = np.zeros_like(states)
        for node, span, errors in [
            (-1, slice(None), branch_errors),
            *((b, s, leaf_errors[:, s]) for b, s in spans),
        ]:
            d_output_weights[node] = errors @ states[:, span].T
            d_output_biases[node, :, 0] = errors.sum(axis=1)
            d_states[:, span] += output_weights[node].T @ errors
        d_states *= 1 - states * states
        d_hidden[:], d_hidden_bias[:, 0] = d_states @ inputs, d_states.sum(axis=1)
        d_inputs = (hidden.T @ d_states).reshape(
            2 * self.reach, self.embedding_size, -1
        )
        tokens = contexts.T.ravel().astype(np.intp)
        for dimension in range(self.embedding_size):
            d_embeddings[:, dimension] = np.bincount(
                tokens, d_inputs[:, dimension].ravel(), self.n_inputs
            )
        return gradient / len(order)

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray, spans: list
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, then the hidden states and branch and leaf probabilities with one column per token."""
        embeddings, hidden, hidden_bias, output_weights, output_biases = self._layers(
            weights
        )
        inputs = embeddings.take(contexts.ravel(), axis=0).reshape(len(contexts), -1)
        states = np.tanh(hidden @ inputs.T + hidden_bias)
        branch_logits = output_weights[-1] @ states + output_biases[-1]
        leaf_logits = np.empty_like(branch_logits)
        for branch, span in spans:
            leaf_logits[:, span] = (
                output_weights[branch] @ states[:, span] + output_biases[branch]
            )
        return inputs, states, _softmax(branch_logits), _softmax(leaf_logits)

    def _spans(self, branches: np.ndarray) -> list[tuple[int, slice]]:
        """Return a (branch, slice) pair for each distinct value in the sorted ``branches`` array."""
        offsets = np.searchsorted(branches, np.arange(self.branching + 1)).tolist()
        return [
            (branch, slice(*bounds))
            for branch, bounds in enumerate(zip(offsets, offsets[1:]))
            if bounds[0] < bounds[1]
        ]

    def _shapes(self) -> list[tuple[int, ...]]:
        """Return the shape of each parameter array. The last output node is the root, which selects the branch."""
        return [
            (self.n_inputs, self.embedding_size),
            (self.hidden_size, 2 * self.reach * self.embedding_size),
            (self.hidden_size, 1),
            (self.branching + 1, self.branching, self.hidden_size),
            (self.branching + 1, self.branching, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes()])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes())]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.n_steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.n_steps += 1
        # The offset keeps the moments of unused weights out of the subnormal range, where arithmetic is slow.
        gradient = gradient + 1e-15
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = (
            self.rate * math.sqrt(1 - 0.99**self.n_steps) / (1 - 0.9**self.n_steps)
        )
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-6)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a column-wise softmax in place, clipping low logits so that every probability stays above zero."""
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -40, out=logits), out=logits)
    logits /= logits.sum(axis=0)
    return logits
