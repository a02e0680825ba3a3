"""A convolutional text classifier in numpy (Kim 2014): hashed word embeddings, several filter widths, max pooling.

A word's vector is the sum of the embedding rows that the word and its stems hash to. The table has 2^32 rows so that
neutral words do not collide with predictive ones; only rows seen in training are stored, and the rest are zero.
"""

import io
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablehaul.llm.arrays import (
    sort_and_deduplicate_lists,
    list_parent_indices,
    lengths_to_offsets,
    concat_ranges,
)
from tablehaul.llm.words import (
    PUNCTUATION_TRANSLATION,
    hash_substrings,
    split_words,
    iter_text_chunks,
)

_ZERO_ROW = -1


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_bytes: tuple[int, ...] = (5,)
    min_texts_per_row: int = 2
    epochs: int = 4
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 0.02
    seed: int = 0


def hash_words(texts: pa.Array, settings: CnnSettings) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hashes of each word and its stems, one row per word, and the text offsets."""
    words = split_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)
    stem_hashes = (
        hash_substrings(words.data, words.starts, np.minimum(words.lengths, size))
        >> size
        for size in settings.stem_bytes
    )
    return (
        np.stack([words.hashes(), *stem_hashes], axis=1).astype(np.uint32),
        words.offsets,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))


@dataclass
class TextCnn:
    """A trained network. ``filters[tap]`` holds the weights at window offset ``tap``; narrow filters are zero-padded."""

    settings: CnnSettings
    stored_rows: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the weights to an ``.npz`` archive."""
        np.savez(
            archive := io.BytesIO(),
            **{name: value for name, value in vars(self).items() if name != "settings"},
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes, settings: CnnSettings) -> Self:
        weights = dict(np.load(io.BytesIO(archive)))
        return cls(settings, pd.Index(weights.pop("stored_rows")), **weights)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        hashes, offsets = hash_words(texts, self.settings)
        token_ids, offsets = self.padded(self.rows_of(hashes), offsets)
        max_activations = np.maximum.reduceat(
            self.convolve(self.embed(token_ids), offsets), offsets[:-1], axis=1
        )
        return self.classify(np.maximum(max_activations.T + self.filter_bias, 0))

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.stored_rows.get_indexer(hashes.ravel())
            .astype(np.int32)
            .reshape(hashes.shape)
        )

    def padded(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Right-pad each text with one window width of zero rows, so that even an empty text has a window."""
        padded_offsets = offsets + len(self.filters) * np.arange(len(offsets))
        padded_ids = np.full(
            (padded_offsets[-1], token_ids.shape[1]), _ZERO_ROW, np.int32
        )
        padded_ids[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = token_ids
        return padded_ids, padded_offsets

    def embed(self, token_ids: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(token_ids[:, 0], axis=0)
        for stem_ids in token_ids.T[1:]:
            vectors += self.embeddings.take(stem_ids, axis=0)
        return vectors

    def convolve(self, vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each filter's feature map, masking windows that cross into the next text with ``-inf``."""
        feature_maps = self.filters[0] @ vectors.T
        for tap in range(1, len(self.filters)):
            feature_maps[:, :-tap] += self.filters[tap] @ vectors[tap:].T
            feature_maps[:, offsets[1:] - tap] = -np.inf
        return feature_maps

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(pooled @ self.output + self.output_bias)


def train(texts: pa.Array, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
    """Fit the network to texts labelled 0 or 1. If either class is missing, the model scores every text near 0."""
    rng = np.random.default_rng(settings.seed)
    if len(np.unique(labels)) < 2:
        return _init_network(np.empty(0, np.uint32), np.empty(0), settings, rng)
    hashed_chunks = [
        hash_words(texts[chunk], settings) for chunk in iter_text_chunks(texts)
    ]
    model = _init_network(
        *_compute_feature_priors(hashed_chunks, labels, settings), settings, rng
    )
    token_ids = np.concatenate([model.rows_of(hashes) for hashes, _ in hashed_chunks])
    lengths = np.concatenate([np.diff(offsets) for _, offsets in hashed_chunks])
    starts = lengths_to_offsets(lengths)[:-1]

    weights = [model.filters, model.filter_bias, model.output, model.output_bias]
    squared_grad_sums = [np.full_like(weight, 1e-2) for weight in weights]
    num_batches = -(-len(labels) // settings.batch_texts)
    for _ in range(max(settings.epochs, -(-settings.min_steps // num_batches))):
        for batch in np.array_split(rng.permutation(len(labels)), num_batches):
            batch_token_ids = token_ids[concat_ranges(starts[batch], lengths[batch])]
            grads, embedding_ids, embedding_grads = compute_gradients(
                model,
                batch_token_ids,
                lengths_to_offsets(lengths[batch]),
                labels[batch],
            )
            for weight, squared_grad_sum, grad in zip(
                weights, squared_grad_sums, grads, strict=True
            ):
                squared_grad_sum += grad**2
                weight -= settings.learning_rate * grad / np.sqrt(squared_grad_sum)
            # Use plain SGD for embeddings: Adagrad would update a word seen only twice as much as a frequent one.
            np.subtract.at(
                model.embeddings,
                embedding_ids,
                (settings.embedding_rate * embedding_grads).astype(np.float32),
            )
            model.embeddings[_ZERO_ROW] = 0
    return model


def compute_gradients(
    model: TextCnn, token_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the dense gradients, embedding indices and embedding gradients for a batch's summed log loss."""
    token_ids, offsets = model.padded(token_ids, offsets)
    vectors = model.embed(token_ids)
    feature_maps = model.convolve(vectors, offsets)
    max_positions = np.stack(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    pooled = np.maximum(
        feature_maps[np.arange(len(feature_maps)), max_positions] + model.filter_bias, 0
    )
    errors = model.classify(pooled) - labels
    conv_grads = errors[:, None] * model.output * (pooled > 0)
    windows = max_positions + np.arange(len(model.filters))[:, None, None]
    filter_grads = np.einsum(
        "bf,tbfd->tfd", conv_grads, vectors[windows]
    ) * _build_tap_mask(model.settings)
    embedding_grads = np.einsum("bf,tfd->tbfd", conv_grads, model.filters)[..., None, :]
    grads = [
        filter_grads,
        conv_grads.sum(axis=0),
        errors @ pooled,
        errors.sum(keepdims=True),
    ]
    return grads, token_ids[windows], embedding_grads


def _build_tap_mask(settings: CnnSettings) -> np.ndarray:
    """Return a mask of the positions each filter covers within the widest window."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return (np.arange(widths.max())[:, None] < widths)[..., None]


def _compute_feature_priors(
    hashed_chunks: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    settings: CnnSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that meet the minimum document frequency, and the probability that each alone yields label 1.

    Max pooling passes the gradient to one window per filter, so with random initialization a few predictive words in
    long texts are learned late or never. These priors, fitted as a noisy-OR model with EM, provide a warm start.
    """
    feature_sets = [
        sort_and_deduplicate_lists(hashes.ravel(), offsets * hashes.shape[1])
        for hashes, offsets in hashed_chunks
    ]
    values = np.concatenate([values for values, _ in feature_sets])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in feature_sets])
    hashes, doc_freqs = np.unique(values, return_counts=True)
    feature_indices = np.searchsorted(hashes, values[np.repeat(labels == 1, sizes)])
    text_indices = list_parent_indices(lengths_to_offsets(sizes[labels == 1]))
    priors = np.full(len(hashes), 0.01)
    for _ in range(30):
        negative_probs = 0.99 * np.exp(
            np.bincount(text_indices, np.log1p(-priors[feature_indices]))
        )
        expected_counts = np.bincount(
            feature_indices,
            priors[feature_indices] / (1 - negative_probs[text_indices]),
            len(hashes),
        )
        priors = expected_counts * (1 - 1 / doc_freqs) / (doc_freqs + 1)
    is_frequent = doc_freqs >= settings.min_texts_per_row
    return hashes[is_frequent], priors[is_frequent]


def _init_network(
    hashes: np.ndarray,
    priors: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize weights randomly, except that embedding dimension 0 encodes the priors and the first filter reads it."""
    tap_mask = _build_tap_mask(settings)
    embeddings = rng.normal(0, 0.05, (len(hashes) + 1, settings.dimensions))
    embeddings[:_ZERO_ROW, 0], embeddings[_ZERO_ROW] = 3 * np.sqrt(priors), 0
    filters = rng.normal(0, 0.3, (*tap_mask.shape[:2], settings.dimensions)) * tap_mask
    filters[:, :, 0], filters[0, 0] = 0, np.eye(settings.dimensions)[0]
    output_weights = np.full(tap_mask.shape[1], 0.5)
    output_weights[0] = 4
    weights = (
        embeddings,
        filters,
        np.zeros(len(output_weights)),
        output_weights,
        np.array([-5.0]),
    )
    return TextCnn(
        settings, pd.Index(hashes), *(weight.astype(np.float32) for weight in weights)
    )
