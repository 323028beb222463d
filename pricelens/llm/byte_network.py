"""A small convolutional classifier for byte windows (based on Kim 2014), in NumPy.

The network embeds bytes, applies convolution filters of several widths, max-pools each filter's
activations, and computes class probabilities with a softmax layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PADDING = ord(" ")
# Inference batch size, small enough for the filter activations to fit in the CPU cache.
_WINDOWS_PER_PASS = 32


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. More classes need more filters and steps."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.02

    def cut(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Extract a padded window at each start, plus the extra bytes the widest filter reads."""
        offsets = np.arange(self.window + max(self.widths) - 1)
        windows = data.take(starts[:, None] + offsets, mode="clip")
        windows[offsets >= (stops - starts)[:, None]] = _PADDING
        return windows


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Filters are columns of one matrix, zero-padded to the maximum width."""

    shape: NetworkConfig
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def train(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        config: NetworkConfig,
    ) -> ByteNetwork:
        """Fit with Adam on random text windows. Texts must be sorted by their zero-based ``labels``.

        Classes are sampled uniformly. Some windows are truncated to simulate the end of a text.
        """
        rng = np.random.default_rng(0)
        class_sizes = np.bincount(labels)
        class_starts = np.cumsum(class_sizes) - class_sizes
        fan_in = (
            np.repeat(config.widths, config.filters_per_width) * config.embedding_size
        )
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        initial_weights = (
            rng.normal(0, 0.5, (256, config.embedding_size)),
            rng.normal(0, fan_in**-0.5, filter_mask.shape) * filter_mask,
            np.zeros(len(fan_in)),
            rng.normal(0, 0.1, (len(fan_in), len(class_sizes))),
            np.zeros(len(class_sizes)),
        )
        weights = [param.astype(np.float32) for param in initial_weights]
        network = cls(config, *weights)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )

        for step in range(1, config.steps + 1):
            batch_labels = rng.integers(len(class_sizes), size=config.batch_size)
            text_ids = class_starts[batch_labels] + rng.integers(
                class_sizes[batch_labels]
            )
            max_offsets = np.maximum(
                bounds[text_ids + 1] - bounds[text_ids] - config.window, 0
            )
            starts = bounds[text_ids] + rng.integers(max_offsets + 1)
            random_stops = starts + rng.integers(4, 4 * config.window, size=len(starts))
            windows = config.cut(
                data, starts, np.minimum(random_stops, bounds[text_ids + 1])
            )

            gradients = network.gradients(windows, batch_labels)
            gradients[1] *= filter_mask
            step_size = config.learning_rate * (1 - (step - 1) / config.steps)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    def probabilities(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return class probabilities, one row per window. ``stops`` are the texts' end offsets."""
        pooled = np.empty((len(starts), len(self.filter_bias)), self.filters.dtype)
        for offset in range(0, len(starts), _WINDOWS_PER_PASS):
            batch = slice(offset, offset + _WINDOWS_PER_PASS)
            windows = self.shape.cut(data, starts[batch], stops[batch])
            self._responses(self._patches(windows)).max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of the weight fields."""
        patches = self._patches(windows)
        activations = self._responses(patches)
        features, d_logits = self._classify(activations.max(axis=0))
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_features = d_logits @ self.dense.T * (features > 0)

        # Max pooling propagates the gradient only to each filter's highest-activation patch.
        max_patches = patches[
            activations.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        inputs = self.embedding[max_patches].reshape(*d_features.shape, -1)
        d_inputs = d_features[:, :, None] * self.filters.T
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(
            d_embedding, max_patches.ravel(), d_inputs.reshape(max_patches.size, -1)
        )
        d_filters = np.einsum("wfi,wf->if", inputs, d_features)
        return [
            d_embedding,
            d_filters,
            d_features.sum(0),
            features.T @ d_logits,
            d_logits.sum(0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return byte patches the size of the widest filter, indexed by position and window."""
        return sliding_window_view(windows.T, max(self.shape.widths), axis=0)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.dense + self.dense_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
