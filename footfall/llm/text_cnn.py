"""A convolutional text classifier in NumPy.

Filters of several widths slide over hashed word embeddings and are max-pooled into a logistic
output (Kim, "Convolutional Neural Networks for Sentence Classification", 2014). K-max pooling keeps
each filter's top activations, so the output can distinguish a single occurrence from repeated use.
Pooling ignores the rest of the text, so a phrase has the same weight regardless of document length,
and only the selected windows take part in backpropagation.

A text is an array with two hashes per word: one of the word and one of its stem. Their embeddings
are summed, which lets the model generalize to unseen forms of a word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

_WORDS_PER_BLOCK = 8_192
_TEXTS_PER_CHUNK = 2_000
_PRIOR_DOCUMENTS = 30.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    dimension: int = 8
    epochs: int = 3
    least_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.003
    embedding_rate: float = 1.0
    stems_only_share: float = 0.5


class TextCnn:
    """A text CNN with one embedding row for each hash in the training data.

    Out-of-vocabulary hashes and padding share a final row of zeros.
    """

    def __init__(
        self, vocabulary: np.ndarray, config: TrainingConfig, rng: np.random.Generator
    ):
        widths = np.repeat(config.widths, config.filters_per_width)
        self.vocabulary = pd.Index(vocabulary)
        self.embeddings = np.zeros((len(vocabulary) + 1, config.dimension), np.float32)
        # Pad every filter to the maximum width; taps beyond its own width are masked to zero.
        self.taps = (np.arange(widths.max()) < widths[:, None])[..., None]
        shape = (len(widths), widths.max(), config.dimension)
        self.kernels = (rng.normal(0, 0.3, shape) * self.taps).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros((config.maxima, len(widths)), np.float32)
        self.intercept = np.zeros(1, np.float32)

    def probabilities(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, as delimited by ``offsets``."""
        return self.forward(
            self.winning_windows(np.split(self.rows_of(hashes), offsets[1:-1]))
        )[0]

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each hash, or -1 if it is out of vocabulary."""
        return self.vocabulary.get_indexer(hashes.ravel()).reshape(hashes.shape)

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Sum the word and stem embeddings for each pair of row indices."""
        words, stems = (self.embeddings.take(rows[..., i], axis=0) for i in (0, 1))
        return words + stems

    def winning_windows(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the embedding row indices of the top-k windows, by text, rank and filter."""
        (n_filters, width, _), top_k = self.kernels.shape, len(self.weights)
        kernels = self.kernels.reshape(n_filters, -1)
        filter_ids = np.arange(n_filters)
        windows = np.empty((len(texts), top_k, n_filters, width, 2), np.int64)
        for rows, out in zip(texts, windows):
            padded = np.full((max(len(rows), top_k) + width - 1, 2), -1)
            padded[: len(rows)], maxima, positions = rows, [], []
            for start in range(0, len(padded) - width + 1, _WORDS_PER_BLOCK):
                vectors = self.embed(
                    padded[start : start + _WORDS_PER_BLOCK + width - 1]
                )
                count = len(vectors) - width + 1
                activations = (
                    kernels
                    @ np.hstack([vectors[i : i + count] for i in range(width)]).T
                )
                for _ in range(top_k):
                    max_idx = activations.argmax(axis=1)
                    maxima.append(activations[filter_ids, max_idx])
                    positions.append(start + max_idx)
                    activations[filter_ids, max_idx] = -np.inf
            top_idx = np.argsort(np.negative(maxima), axis=0, kind="stable")[:top_k]
            out[:] = padded[
                np.array(positions)[top_idx, filter_ids][..., None] + np.arange(width)
            ]
        return windows

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and pooled activations for the given top-k windows."""
        conv_output = (self.embed(windows) * self.kernels).sum(
            axis=(-2, -1)
        ) + self.biases
        pooled = np.maximum(conv_output, 0)
        logits = (pooled * self.weights).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.intercept
        return np.exp(-np.logaddexp(0, -logits)), pooled

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the mean log loss gradients for the ``dense_parameters`` and each word vector."""
        probabilities, pooled = self.forward(windows)
        d_logits = ((probabilities - labels) / len(labels))[:, None, None]
        d_conv = (d_logits * self.weights * (pooled > 0))[..., None, None]
        d_kernels = (d_conv * self.embed(windows)).sum(axis=(0, 1)) * self.taps
        d_biases = d_conv.sum(axis=(0, 1)).ravel()
        d_weights = (d_logits * pooled).sum(axis=0)
        return [d_kernels, d_biases, d_weights, d_logits.sum()], d_conv * self.kernels

    def dense_parameters(self) -> list[np.ndarray]:
        """Return all parameters except the embeddings."""
        return [self.kernels, self.biases, self.weights, self.intercept]


def train(
    texts: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> TextCnn:
    """Fit a model deterministically to texts with binary labels.

    If there are no positive examples, training is skipped and every probability is zero.
    """
    rng = np.random.default_rng(0)
    vocabulary = np.zeros(0, np.uint32)
    for start in range(0, len(texts), _TEXTS_PER_CHUNK):
        chunk = [text.ravel() for text in texts[start : start + _TEXTS_PER_CHUNK]]
        vocabulary = pd.unique(np.concatenate([vocabulary, *chunk]))
    model = TextCnn(vocabulary, config, rng)
    if not labels.any():
        model.intercept[:] = -np.inf
        return model
    _init_from_log_odds(model, texts, labels)

    params = model.dense_parameters()
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    n_steps = max(config.least_steps, config.epochs * len(texts) // config.batch_size)
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(texts), size=config.batch_size)
        # Mask the word hashes of some texts so the model learns to classify unseen forms by stem.
        stems_only = rng.random(len(batch)) < config.stems_only_share
        rows = [model.rows_of(texts[i]) for i in batch]
        inputs = [
            np.where([mask, False], -1, text) for text, mask in zip(rows, stems_only)
        ]
        windows = model.winning_windows(inputs)
        dense_grads, embedding_grads = model.gradients(windows, labels[batch])
        decay = min(1, 2 * (1 - step / n_steps) + 0.05)
        step_size = (
            decay * config.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            params, dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        # Use plain SGD for the embeddings: Adam would update rare words as much as frequent ones.
        update = decay * config.embedding_rate * embedding_grads[..., None, :]
        np.subtract.at(model.embeddings, windows, update.astype(np.float32))
        model.embeddings[-1] = 0
    return model


def _init_from_log_odds(
    model: TextCnn, texts: list[np.ndarray], labels: np.ndarray
) -> None:
    """Initialize embedding dimension 0 to smoothed log odds, and half the filters to average it.

    With random initialization, max pooling over thousands of words would rarely select an
    informative one. Document counts are discounted by one per label, so a word that occurs in only
    one document starts at zero.
    """
    vocab_size = len(model.vocabulary)
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    doc_counts = np.zeros((2, vocab_size), np.float32)
    for text, label in zip(texts, labels):
        doc_counts[label, model.rows_of(text)] += 1
    n_clean, n_toxic = np.maximum(doc_counts - 1, 0)
    prior_clean = _PRIOR_DOCUMENTS * (1 - positive_rate)
    prior_toxic = _PRIOR_DOCUMENTS * positive_rate
    log_odds = np.log1p(n_toxic / prior_toxic) - np.log1p(n_clean / prior_clean)
    model.embeddings[:vocab_size, 0] = log_odds
    model.kernels[::2, :, 0] = model.taps[::2, :, 0] / model.taps[::2].sum(axis=1)
    model.weights[:, ::2] = 0.1 / len(model.weights)
    model.intercept[:] = np.log(positive_rate / (1 - positive_rate))
