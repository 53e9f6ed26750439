"""A small convolutional network for binary text classification, implemented in NumPy.

Each word has two hashed input channels. One is an embedding trained with the network. The other
is a fixed evidence score: how much more often the word and its stems occur in positive texts.
Max pooling propagates gradients to only one position per filter, so without this prior the
network would need far more examples to identify the few informative words.

Filters of several widths are convolved over the whole text. The top activations of each filter
(k-max pooling) feed a logistic unit, which can therefore distinguish one match from several.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from threatsift.llm.arrays import sizes_to_offsets, concat_ranges
from threatsift.llm.tasks import chunk_texts
from threatsift.llm.words import PUNCTUATION_SPLIT_TABLE, Words

# Smoothing pseudo-count: each word is treated as also occurring in this many average texts.
_PRIOR_TEXTS = 4

# The forward pass uses a few hundred bytes of memory per word.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. Model size depends only on the architecture."""

    stem_bytes: tuple[int, ...] = (4, 5, 6)
    evidence_buckets: int = 1 << 22
    embedding_buckets: int = 1 << 18
    embedding_size: int = 4
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    maxima_per_filter: int = 3
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.1
    weight_decay: float = 0.001
    seed: int = 0


class TextCnn:
    """A CNN text classifier. Train with `fit` and predict with `probabilities`."""

    def __init__(self, settings: CnnSettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        n_features = 1 + len(settings.stem_bytes)
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        # All filters share one (position, filter, channel) tensor; narrow ones are zero-padded.
        self._in_filter = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        shape = (widths.max(), len(widths), n_features + settings.embedding_size)
        filters = rng.normal(0, 0.1, shape)
        filters[0, :, :n_features] += rng.uniform(0, 1, (len(widths), n_features))
        self.filters = (filters * self._in_filter).astype(np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.full(
            (settings.maxima_per_filter, len(widths)), 0.05, np.float32
        )
        self.output_bias = np.zeros(1, np.float32)
        self.evidence = np.zeros(settings.evidence_buckets, np.float16)
        embeddings = rng.normal(
            0, 0.01, (settings.embedding_buckets, settings.embedding_size)
        )
        self.embeddings = embeddings.astype(np.float32)

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: CnnSettings
    ) -> "TextCnn":
        """Train on binary labels. With one class, always predict it; with no labels, predict 0.

        Features use several times the memory of their texts, so only one batch is held at a time.
        """
        network = cls(settings)
        if labels.all() or not labels.any():
            network.output[:], network.output_bias[:] = 0, 20 if labels.any() else -20
            return network
        occurrences = _Occurrences(
            network._examples(texts), labels, settings.evidence_buckets
        )
        network.evidence = occurrences.evidence()
        network._train(texts, labels, occurrences)
        return network

    def shift_odds(self, factor: float) -> None:
        """Multiply the predicted odds by `factor`, e.g. to correct for class sampling rates."""
        self.output_bias += np.log(factor)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        result = np.empty(len(texts))
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            features, counts = self._features(texts[chunk])
            inputs, _, offsets = self._lay_out(
                features, self.evidence[features], counts
            )
            result[chunk] = self._decide(self._pool(self._convolve(inputs), offsets))[1]
        return result

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of each word and its stems, and the word count of each text."""
        words = Words.of(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)
        hashes = [words.hashes(), *map(words.stem_hashes, self.settings.stem_bytes)]
        buckets = [(h >> 32).astype(np.uint32) % len(self.evidence) for h in hashes]
        return np.stack(buckets, axis=1), words.counts

    def _examples(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the feature array of each text."""
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            features, counts = self._features(texts[chunk])
            yield from np.split(features, sizes_to_offsets(counts)[1:-1])

    def _lay_out(self, features: np.ndarray, evidence: np.ndarray, counts: np.ndarray):
        """Build one input row per word, zero-padding between texts so no filter spans two.

        Also return each row's embedding bucket (-1 for padding) and each text's row offsets.
        """
        padding = len(self.filters) - 1
        offsets = sizes_to_offsets(np.maximum(counts, 1) + padding)
        rows = concat_ranges(offsets[:-1] + padding, counts)
        buckets = np.full(offsets[-1] + padding, -1)
        buckets[rows] = features[:, 0] % len(self.embeddings)
        inputs = np.zeros((len(buckets), self.filters.shape[2]), np.float32)
        inputs[rows] = np.hstack(
            [evidence, self.embeddings.take(buckets[rows], axis=0)]
        )
        return inputs, buckets, offsets

    def _convolve(self, inputs: np.ndarray) -> np.ndarray:
        n_positions = len(inputs) - len(self.filters) + 1
        activations = self.filters[0] @ inputs[:n_positions].T
        for shift in range(1, len(self.filters)):
            activations += self.filters[shift] @ inputs[shift : shift + n_positions].T
        return activations

    def _pool(self, activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the top-k distinct activations, with shape (text, rank, filter)."""
        maxima = [np.maximum.reduceat(activations, offsets[:-1], axis=1)]
        while len(maxima) < len(self.output):
            is_lower = activations < np.repeat(maxima[-1], np.diff(offsets), axis=1)
            masked = np.where(is_lower, activations, -np.inf)
            maxima.append(np.maximum.reduceat(masked, offsets[:-1], axis=1))
        return np.transpose(maxima, (2, 0, 1))

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = (np.tensordot(hidden, self.output) + self.output_bias).astype(
            np.float64
        )
        return hidden, np.exp(-np.logaddexp(0, -logits))

    def _train(
        self, texts: pa.Array, labels: np.ndarray, occurrences: "_Occurrences"
    ) -> None:
        settings = self.settings
        rng = np.random.default_rng(settings.seed)
        optimizer = _Adam(
            [self.filters, self.filter_bias, self.output, self.output_bias]
        )
        for step in range(settings.steps):
            batch = rng.integers(len(texts), size=settings.batch_texts)
            features, counts = self._features(texts.take(batch))
            evidence = occurrences.evidence_without(
                features, np.repeat(labels[batch], counts)
            )
            inputs, buckets, offsets = self._lay_out(features, evidence, counts)
            gradients, rows, row_gradients = self._gradients(
                inputs, offsets, labels[batch]
            )
            lr_decay = 1 - step / settings.steps
            optimizer.step(gradients, settings.learning_rate * lr_decay)
            is_word = buckets[rows] >= 0
            embedding_grads = row_gradients[is_word][:, -settings.embedding_size :]
            embedding_lr = settings.embedding_rate * lr_decay
            np.subtract.at(
                self.embeddings, buckets[rows][is_word], embedding_lr * embedding_grads
            )

    def _gradients(self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        """Compute mean log loss gradients for the weights and the rows selected by pooling."""
        activations = self._convolve(inputs)
        pooled = self._pool(activations, offsets)
        max_positions = [
            start + (activations[:, start:end] == maxima[..., None]).argmax(axis=2)
            for maxima, (start, end) in zip(pooled, pairwise(offsets))
        ]
        hidden, probabilities = self._decide(pooled)
        logit_grads = (probabilities - labels) / len(labels)
        pooled_grads = logit_grads[:, None, None] * self.output * (hidden > 0)
        rows = np.add.outer(np.arange(len(self.filters)), max_positions)
        decay = self.settings.weight_decay
        filter_grads = (
            np.einsum("tkf,ptkfc->pfc", pooled_grads, inputs[rows]) * self._in_filter
        )
        gradients = [
            filter_grads + decay * self.filters,
            pooled_grads.sum(axis=(0, 1)),
            np.tensordot(logit_grads, hidden, 1) + decay * self.output,
            logit_grads.sum(keepdims=True),
        ]
        return gradients, rows, np.einsum("tkf,pfc->ptkfc", pooled_grads, self.filters)


class _Occurrences:
    """Per-class document frequencies of each hash bucket in the training set."""

    def __init__(
        self, examples: Iterable[np.ndarray], labels: np.ndarray, buckets: int
    ):
        self._texts = np.zeros((2, buckets), np.min_scalar_type(len(labels)))
        for features, label in zip(examples, labels):
            self._texts[label, features] += 1
        self._usual_share = float((self._texts[1].sum() + 1) / (self._texts.sum() + 2))

    def evidence(self) -> np.ndarray:
        chunks = np.array_split(self._texts, 64, axis=1)
        return np.concatenate(
            [self._excess(*chunk.astype(np.float32)) for chunk in chunks]
        )

    def evidence_without(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return leave-one-out evidence for training words, given their texts' labels."""
        negative, positive = self._texts.take(features, axis=1).astype(np.float32)
        return self._excess(
            negative - (labels == 0)[:, None], positive - (labels == 1)[:, None]
        )

    def _excess(self, negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
        """Score words from 0 (at or below the positive base rate) up to 1 (always positive)."""
        excess = positive - negative * (self._usual_share / (1 - self._usual_share))
        return (np.maximum(excess, 0) / (positive + negative + _PRIOR_TEXTS)).astype(
            np.float16
        )


class _Adam:
    def __init__(self, weights: list[np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]

    def step(self, gradients: list[np.ndarray], lr: float) -> None:
        self._steps += 1
        lr *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for param, grad, mean, mean_sq in zip(
            self._weights, gradients, self._means, self._squares
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= lr * mean / (np.sqrt(mean_sq) + 1e-8)
