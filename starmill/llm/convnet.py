"""A small byte-level convolutional network for text classification (based on Kim, 2014).

Each text is split into overlapping chunks, which are embedded, convolved and max-pooled. A hidden
layer maps the pooled features to per-chunk logits, which are averaged to give the text's logit.
Pooling per chunk rather than over the whole text lets the network detect features missing from a
passage: for example, a chunk that repeats one word leaves most filters inactive.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmill.llm.arrays import lengths_to_offsets, concat_ranges

CHUNK_BYTES = 256
CHUNK_STRIDE = 224
FILTER_WIDTH = 4
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 32

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_CHUNK_BATCH_SIZE = 16
_TEXTS_PER_CLASS = 16
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02


class Chunks:
    """Overlapping chunks covering a batch of texts. Text ``i`` has ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
        bounds = lengths_to_offsets([len(text) for text in padded])
        last_starts = bounds[1:] - CHUNK_BYTES
        self.counts = -((bounds[:-1] - last_starts) // CHUNK_STRIDE) + 1
        self.offsets = lengths_to_offsets(self.counts)
        strided_starts = concat_ranges(bounds[:-1], self.counts, CHUNK_STRIDE)
        self._starts = np.minimum(strided_starts, np.repeat(last_starts, self.counts))
        self._windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
        )

    def __getitem__(self, index) -> np.ndarray:
        return self._windows[self._starts[index]]


class ByteConvNet(NamedTuple):
    """Network weights: about 4,000 parameters, regardless of the training set size."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> ByteConvNet:
        """Initialise random weights with a zeroed output layer, so every prediction is 0.5."""
        rng = np.random.default_rng(seed)
        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS))
        weights = (
            rng.normal(0, 1, (256, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            # Centre the weights: pooled inputs are positive, so a negative sum gives a dead ReLU.
            hidden - hidden.mean(axis=0),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def shifted(self, logit_offset: float) -> ByteConvNet:
        return self._replace(output_bias=self.output_bias + np.float32(logit_offset))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks = Chunks(texts)
        batch_starts = range(0, chunks.offsets[-1], _CHUNK_BATCH_SIZE)
        pooled = [
            self._responses(chunks[start : start + _CHUNK_BATCH_SIZE]).max(axis=0)
            for start in batch_starts
        ]
        logits = self._head(np.concatenate(pooled).astype(np.float64))[1]
        return _sigmoid(np.add.reduceat(logits, chunks.offsets[:-1]) / chunks.counts)

    def loss_gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteConvNet]:
        """Return the cross-entropy loss and gradients. All texts must have the same chunk count."""
        feature_maps = self._responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
        activations, logits = self._head(pooled)
        text_logits = logits.reshape(len(labels), -1).mean(axis=1)
        loss = np.mean(np.logaddexp(0, text_logits) - labels * text_logits)

        errors = (_sigmoid(text_logits) - labels).astype(pooled.dtype) / len(chunks)
        d_logits = np.repeat(errors, len(chunks) // len(labels))
        d_preactivations = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = d_preactivations @ self.hidden.T
        # Max pooling passes the gradient only to the window with the highest activation.
        windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1)
        max_windows = windows[np.arange(len(chunks))[:, None], max_positions]
        d_inputs = d_pooled[:, :, None] * self.filters.T
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(
            d_embedding, max_windows.ravel(), d_inputs.reshape(-1, EMBEDDING_SIZE)
        )
        inputs = self.embedding[max_windows].reshape(d_inputs.shape)
        return loss, ByteConvNet(
            d_embedding,
            np.einsum("cfi,cf->if", inputs, d_pooled),
            pooled.T @ d_preactivations,
            d_preactivations.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, chunk, filter)."""
        windows = sliding_window_view(chunks.T, FILTER_WIDTH, axis=0)
        inputs = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(-1, len(chunks), FILTERS)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias


def train(
    negatives: Sequence[bytes], positives: Sequence[bytes], steps: int, seed: int
) -> ByteConvNet:
    """Train a network with Adam (Kingma and Ba, 2015) on class-balanced mini-batches.

    Each step samples a few chunks per text to estimate the mean logit over all of its chunks.
    """
    network = ByteConvNet.untrained(seed)
    rng = np.random.default_rng(seed)
    chunks = Chunks([*negatives, *positives])
    labels = np.repeat([0, 1], _TEXTS_PER_CLASS)
    first_moments = [np.zeros_like(weight) for weight in network]
    second_moments = [np.zeros_like(weight) for weight in network]
    for step in range(1, steps + 1):
        text_indices = rng.integers(
            labels * len(negatives), len(negatives) + labels * len(positives)
        )
        text_indices = np.repeat(text_indices, _CHUNKS_PER_TEXT)
        batch = chunks[
            rng.integers(chunks.offsets[text_indices], chunks.offsets[text_indices + 1])
        ]
        gradients = network.loss_gradients(batch, labels)[1]
        decayed_lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        step_size = decayed_lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weight, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
