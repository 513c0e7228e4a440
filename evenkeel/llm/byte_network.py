"""A small byte-level convolutional network (after Kim 2014), with training and inference in NumPy.

The layers are a byte embedding, convolutions of several widths, max pooling over the window, a ReLU
and a softmax classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_WINDOW_BATCH_SIZE = 32
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Architecture:
    """Network dimensions and training hyperparameters."""

    window: int = 64
    embedding: int = 8
    widths: Sequence[int] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch: int = 64
    learning_rate: float = 0.02

    @property
    def stride(self) -> int:
        """The largest step between windows that keeps every filter-width n-gram in some window."""
        return self.window - max(self.widths) + 1


class ByteNetwork(NamedTuple):
    """Network weights. ``kernel`` has shape (taps, channels, filters), 0 past a filter's width."""

    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.kernel.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            self._convolved(self._padded(windows[batch_slice])).max(
                axis=0, out=pooled[batch_slice]
            )
        return self._classified(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return mean cross-entropy gradients, which flow only through the max-pooled positions."""
        padded = self._padded(windows)
        row_indices = np.arange(len(windows))
        convolved = self._convolved(padded)
        hidden = np.maximum(convolved.max(axis=0) + self.filter_bias, 0)
        logit_grad = self._classified(hidden)
        logit_grad[row_indices, labels] -= 1
        logit_grad /= len(windows)
        hidden_grad = logit_grad @ self.output.T * (hidden > 0)

        taps, _, filters = self.kernel.shape
        tap_indices = np.arange(taps)[:, None, None]
        argmax_bytes = padded[
            row_indices[:, None], convolved.argmax(axis=0) + tap_indices
        ]
        grad_by_byte = np.zeros((taps, len(self.embedding), filters), self.kernel.dtype)
        np.add.at(
            grad_by_byte, (tap_indices, argmax_bytes, np.arange(filters)), hidden_grad
        )
        return ByteNetwork(
            embedding=(grad_by_byte @ self.kernel.transpose(0, 2, 1)).sum(axis=0),
            kernel=self.embedding.T @ grad_by_byte * (self.kernel != 0),
            filter_bias=hidden_grad.sum(axis=0),
            output=hidden.T @ logit_grad,
            output_bias=logit_grad.sum(axis=0),
        )

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        padding = np.full((len(windows), len(self.kernel) - 1), PADDING, np.uint8)
        return np.hstack((windows, padding))

    def _convolved(self, padded: np.ndarray) -> np.ndarray:
        """Convolve to shape (positions, windows, filters), so pooling runs over contiguous rows."""
        taps, channels, filters = self.kernel.shape
        embedded = self.embedding.take(padded, axis=0).reshape(len(padded), -1)
        patches = sliding_window_view(embedded, taps * channels, axis=1)[:, ::channels]
        patches = patches.transpose(1, 0, 2).reshape(-1, taps * channels)
        return (patches @ self.kernel.reshape(-1, filters)).reshape(
            -1, len(padded), filters
        )

    def _classified(self, hidden: np.ndarray) -> np.ndarray:
        scores = hidden @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def initialize_network(
    num_classes: int, config: Architecture, rng: np.random.Generator
) -> ByteNetwork:
    widths = np.repeat(config.widths, config.filters_per_width)
    kernel = rng.normal(size=(widths.max(), config.embedding, len(widths)))
    kernel *= (np.arange(widths.max())[:, None, None] < widths) / np.sqrt(
        widths * config.embedding
    )
    weights = (
        rng.normal(scale=0.3, size=(256, config.embedding)),
        kernel,
        np.zeros(len(widths)),
        rng.normal(scale=len(widths) ** -0.5, size=(len(widths), num_classes)),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in weights))


def train_network(
    windows: np.ndarray, labels: np.ndarray, config: Architecture, seed: int
) -> ByteNetwork:
    """Train with Adam, randomly truncating about half of each batch to simulate short texts."""
    rng = np.random.default_rng(seed)
    network = initialize_network(labels.max() + 1, config, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        indices = rng.integers(len(windows), size=config.batch)
        lengths = rng.integers(3, 2 * config.window, size=(config.batch, 1))
        batch = np.where(
            np.arange(config.window) < lengths, windows[indices], np.uint8(PADDING)
        )
        learning_rate = config.learning_rate * min(
            1.0, 2 * (1 - step / (config.steps + 1))
        )
        learning_rate *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        gradients = network.gradients(batch, labels[indices])
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - _MOMENTUM) * (gradient - m)
            v += (1 - _SQUARE_MOMENTUM) * (gradient**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network
