"""A small convolutional network over byte windows (based on Kim 2014), implemented in NumPy.

The network embeds the bytes, applies convolution filters of several widths, max-pools each filter's output, and
computes class probabilities with a softmax layer.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Token used to pad a window past the end of its text.
PADDING = 256

_EMBEDDING_SIZE = 8
_WINDOWS_PER_MATMUL = 512


class ByteCnn:
    """A byte-level CNN classifier. Filters are stored as columns of one matrix, zero-padded to the maximum width."""

    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ):
        self.reach = max(widths)
        fan_in = np.repeat(widths, filters_per_width) * _EMBEDDING_SIZE
        self._within_width = np.arange(self.reach * _EMBEDDING_SIZE)[:, None] < fan_in
        self.embedding = rng.normal(size=(PADDING + 1, _EMBEDDING_SIZE)).astype(
            np.float32
        )
        self.filters = (
            rng.normal(size=self._within_width.shape)
            * self._within_width
            / np.sqrt(fan_in)
        ).astype("f")
        self.filter_bias = np.zeros(len(fan_in), np.float32)
        self.output = np.zeros((len(fan_in), n_classes), np.float32)
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.full((len(windows), len(self.filter_bias)), -np.inf, np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_MATMUL):
            rows = slice(start, start + _WINDOWS_PER_MATMUL)
            for patch in self._patches(windows[rows]):
                np.maximum(pooled[rows], patch @ self.filters, out=pooled[rows])
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `weights`."""
        patches = np.stack(list(self._patches(windows)))
        responses = patches @ self.filters
        max_indices = responses.argmax(axis=0)[None]
        features = np.maximum(
            np.take_along_axis(responses, max_indices, axis=0)[0] + self.filter_bias, 0
        )

        d_logits = self._classify(features)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_features = d_logits @ self.output.T * (features > 0)
        d_responses = np.zeros_like(responses)
        np.put_along_axis(d_responses, max_indices, d_features[None], axis=0)
        d_filters = (
            np.tensordot(patches, d_responses, axes=([0, 1], [0, 1]))
            * self._within_width
        )
        d_embedded = np.zeros((*windows.T.shape, _EMBEDDING_SIZE), np.float32)
        for shift, d_patch in enumerate(
            np.split(d_responses @ self.filters.T, self.reach, axis=2)
        ):
            d_embedded[shift : shift + len(patches)] += d_patch
        d_embedding = [
            np.bincount(windows.ravel(), d_channel.ravel(), PADDING + 1)
            for d_channel in d_embedded.T
        ]
        return [
            np.transpose(d_embedding),
            d_filters,
            d_features.sum(0),
            features.T @ d_logits,
            d_logits.sum(0),
        ]

    def train(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        n_steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Run `n_steps` of Adam (Kingma and Ba 2015) on batches of windows and labels, with learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step, batch in zip(range(1, n_steps + 1), batches, strict=False):
            step_size = (
                learning_rate
                * min(1, 2 - 2 * step / (n_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(*batch)
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _patches(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the embeddings in the filters' receptive field at each window position."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        for position in range(windows.shape[1] - self.reach + 1):
            yield embedded[
                :,
                position * _EMBEDDING_SIZE : (position + self.reach) * _EMBEDDING_SIZE,
            ]

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
