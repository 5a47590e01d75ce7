"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed a single hidden layer. A full softmax over the vocabulary would dominate
the cost, so a hierarchical softmax predicts the token ID one base-16 digit at a time. At each level,
the logits reweight a prior given by the corpus frequencies of the branches. The result is an exactly
normalised distribution over the vocabulary, equal to the corpus unigram distribution before training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Padding token at both ends of a text. Used as context, but never as a prediction target.
BOUNDARY_ID = 0

_DIGIT_BITS = 4
_BASE = 1 << _DIGIT_BITS
_MAX_LOGIT = 25


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions.

    ``radius`` is the number of context tokens on each side. Half of the ``embeddings`` are hash buckets,
    each shared by several rare tokens.
    """

    radius: int = 2
    embeddings: int = 4096
    width: int = 12
    hidden: int = 32


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray


class WindowNetwork:
    """Masked-token model with priors from the token ``counts``. The caller holds the parameters as a flat vector."""

    def __init__(
        self, counts: np.ndarray, shape: NetworkShape = NetworkShape()
    ) -> None:
        self.shape = shape
        n_digits = max(1, math.ceil((len(counts) - 1).bit_length() / _DIGIT_BITS))
        self._shifts = np.arange(n_digits - 1, -1, -1)[:, None] * _DIGIT_BITS
        leaf_counts = np.pad(counts.astype(float), (0, _BASE**n_digits - len(counts)))
        branch_counts = (
            leaf_counts.reshape(_BASE**digit, _BASE, -1).sum(axis=2).T
            for digit in range(n_digits)
        )
        self._priors = [
            np.ascontiguousarray(n / np.maximum(n.sum(axis=0), 1), np.float32)
            for n in branch_counts
        ]
        self._shapes = (
            (shape.width, shape.embeddings),
            (shape.hidden, 2 * shape.radius * shape.width),
            (shape.hidden, 1),
            (n_digits * _BASE, shape.hidden),
        )
        self._ends = np.cumsum(
            [math.prod(layer_shape) for layer_shape in self._shapes]
        ).tolist()

    def initial_parameters(self, seed: int) -> np.ndarray:
        parameters = np.zeros(self._ends[-1], np.float32)
        layers = self._layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, math.sqrt(2 / layers.hidden.shape[1]), layers.hidden.shape
        )
        return parameters

    def log_probabilities(self, parameters: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the log probability of each token given its context, or 0 for boundary tokens.

        The first and last ``radius`` tokens of ``ids`` are used only as context and are not scored.
        """
        *_, scores, target_indices = self._forward(self._layers(parameters), ids)
        is_token = self._targets(ids) != BOUNDARY_ID
        return np.log(
            np.where(is_token, scores.take(target_indices) / scores.sum(axis=1), 1)
        ).sum(axis=0)

    def gradient(self, parameters: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood with respect to ``parameters``."""
        layers = self._layers(parameters)
        gradient = np.empty_like(parameters)
        layer_grads = self._layers(gradient)
        embedding_indices, context, hidden, scores, target_indices = self._forward(
            layers, ids
        )
        n = hidden.shape[1]

        weights = (self._targets(ids) != BOUNDARY_ID).astype(np.float32) / n
        scores *= (weights / scores.sum(axis=1))[:, None]
        scores.reshape(-1)[target_indices] -= weights
        grad_logits = scores.reshape(-1, n)
        layer_grads.output[:] = grad_logits @ hidden.T
        grad_hidden = layers.output.T @ grad_logits
        grad_hidden *= hidden > 0
        layer_grads.hidden[:] = grad_hidden @ context.T
        layer_grads.hidden_bias[:] = grad_hidden.sum(axis=1, keepdims=True)

        grad_embedded = np.zeros((self.shape.width, len(ids)), np.float32)
        for offset, grad_context in zip(
            self._places(),
            (layers.hidden.T @ grad_hidden).reshape(-1, self.shape.width, n),
        ):
            grad_embedded[:, offset : offset + n] += grad_context
        for grad_row, token_grads in zip(layer_grads.embeddings, grad_embedded):
            grad_row[:] = np.bincount(
                embedding_indices, token_grads, self.shape.embeddings
            )
        return gradient

    def _forward(self, layers: _Layers, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass, with tokens along the last axis.

        ``scores`` holds unnormalised probabilities, and ``target_indices`` are the flat indices of the
        target digits in it.
        """
        targets = self._targets(ids)
        n_buckets = self.shape.embeddings // 2
        n = len(targets)
        embedding_indices = np.minimum(ids, n_buckets + ids % n_buckets)
        embedded = layers.embeddings.take(embedding_indices, axis=1)
        context = np.concatenate(
            [embedded[:, offset : offset + n] for offset in self._places()]
        )
        hidden = layers.hidden @ context
        hidden += layers.hidden_bias
        hidden.clip(0, np.inf, out=hidden)
        logits = layers.output @ hidden
        scores = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        ).reshape(-1, _BASE, n)
        prefixes = targets >> self._shifts
        for digit_scores, prior, prefix in zip(scores, self._priors, prefixes):
            digit_scores *= (
                prior
                if prior.shape[1] == 1
                else prior.take(prefix >> _DIGIT_BITS, axis=1)
            )
        target_indices = (
            np.arange(len(scores))[:, None] * _BASE + (prefixes & (_BASE - 1))
        ) * n + np.arange(n)
        return embedding_indices, context, hidden, scores, target_indices

    def _places(self) -> list[int]:
        """Return the offsets of the context tokens in the window, excluding the masked centre token."""
        return [
            offset
            for offset in range(2 * self.shape.radius + 1)
            if offset != self.shape.radius
        ]

    def _targets(self, ids: np.ndarray) -> np.ndarray:
        return ids[self.shape.radius : -self.shape.radius]

    def _layers(self, vector: np.ndarray) -> _Layers:
        bounds = zip([0, *self._ends], self._ends, self._shapes)
        return _Layers(
            *(vector[start:end].reshape(shape) for start, end, shape in bounds)
        )
