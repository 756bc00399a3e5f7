"""A small convolutional text classifier in NumPy (based on Kim, 2014).

Each word and its stem are hashed into an embedding table. Filters of several widths are convolved over
the whole text, followed by global max pooling and a logistic output unit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from worksledger.llm.words import bare_words, distinct, hash_words, mix64

HASH_BUCKETS = 2**19
STEM_BYTES = 6
# Each embedding has fixed channels for evidence from word counts, followed by learned channels.
FIXED_CHANNELS = 4
LEARNED_CHANNELS = 4
CHANNELS = FIXED_CHANNELS + LEARNED_CHANNELS
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Embedding row 0 is always zero and is used to pad both ends of a text.
PADDING = 0
SLAB_WORDS = 16_384
# Slope for negative activations, so that weak evidence can still rank texts.
LEAKY_RELU_SLOPE = 0.1
# Evidence row for texts not seen in training. Rows 0 and 1 hold leave-one-out evidence for texts of that label.
UNSEEN = 2

EPOCHS = 3
MIN_TRAINING_STEPS = 500
BATCH_SIZE = 32
ADAM_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-4


def word_ids(text: str | None) -> np.ndarray:
    """Return the embedding indices of each word and its stem, padded so that every filter fits even an empty text."""
    words = bare_words(text)
    stem_hashes = mix64(np.array(words, f"S{STEM_BYTES}").astype("S8").view(np.uint64))
    ids = np.full((len(words) + 2 * MAX_FILTER_WIDTH, 2), PADDING, np.int32)
    ids[MAX_FILTER_WIDTH:-MAX_FILTER_WIDTH] = (
        np.column_stack([hash_words(words), stem_hashes]) % (HASH_BUCKETS - 1) + 1
    )
    return ids


@dataclass
class TextCnn:
    """A binary CNN text classifier.

    ``filters`` has one row per filter and columns for ``MAX_FILTER_WIDTH`` words. Columns beyond a
    filter's width are zero.
    """

    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def train(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
    ) -> TextCnn:
        """Train by minimising the log loss on texts encoded with ``word_ids`` and labelled 0 or 1.

        Max pooling propagates gradients only to the selected words, so with random initialisation a
        predictive word might never be learned. Each word therefore carries its count-based evidence in one
        of the fixed channels. Using several channels lets pooling distinguish one such word from many.
        To avoid label leakage, each training text is left out of the counts used for its own evidence.

        Unless both labels are present, the model predicts the smoothed base rate for every text.
        """
        rng = np.random.default_rng(seed)
        filter_mask = (
            np.arange(MAX_FILTER_WIDTH * 2 * CHANNELS)
            < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * 2 * CHANNELS
        )
        model = cls(
            np.zeros((3, HASH_BUCKETS), np.float32),
            np.zeros((HASH_BUCKETS, LEARNED_CHANNELS), np.float32),
            (rng.normal(0, 0.1, filter_mask.shape) * filter_mask).astype(np.float32),
            np.zeros(len(filter_mask), np.float32),
            np.zeros(len(filter_mask), np.float32),
            np.array(
                [math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))], np.float32
            ),
        )
        if labels.all() or not labels.any():
            return model

        doc_counts = np.zeros((2, HASH_BUCKETS), np.float32)
        for ids, label in zip(texts, labels):
            doc_counts[label, distinct(ids.ravel())[1:]] += 1
        model.evidence = np.stack(
            [
                _marker_posterior(doc_counts, held_out)
                for held_out in np.eye(3, 2, dtype=np.float32)
            ]
        )
        model.embeddings[1:] = rng.normal(0, 0.01, (HASH_BUCKETS - 1, LEARNED_CHANNELS))
        for index, kernel in enumerate(model.filters):
            kernel[index % FIXED_CHANNELS : 2 * CHANNELS : CHANNELS] += 1
        model.weights += 0.1

        dense_params = [model.filters, model.biases, model.weights, model.intercept]
        moments = [
            np.zeros((2, *parameter.shape), np.float32) for parameter in dense_params
        ]
        num_steps = max(MIN_TRAINING_STEPS, EPOCHS * len(texts) // BATCH_SIZE)
        for step in range(1, num_steps + 1):
            batch_indices = rng.integers(len(texts), size=BATCH_SIZE)
            pooled_ids, windows = zip(
                *(model.pool(texts[i], labels[i]) for i in batch_indices)
            )
            filter_grads, *other_grads, window_grads = model.gradients(
                np.stack(windows), labels[batch_indices]
            )
            lr_scale = 1 - (step - 1) / num_steps
            for parameter, gradient, moment in zip(
                dense_params, [filter_grads * filter_mask, *other_grads], moments
            ):
                parameter -= (
                    lr_scale
                    * ADAM_LEARNING_RATE
                    * _adam_step(moment, gradient + WEIGHT_DECAY * parameter, step)
                )
            # Plain SGD updates a word in proportion to how often pooling selects it, to avoid overfitting rare words.
            embedding_grads = window_grads.reshape(-1, CHANNELS)[
                :, FIXED_CHANNELS:
            ].astype(np.float32)
            np.subtract.at(
                model.embeddings,
                np.ravel(pooled_ids),
                lr_scale * EMBEDDING_LEARNING_RATE * embedding_grads,
            )
            model.embeddings[PADDING] = 0
        return model

    def score(self, ids: np.ndarray, training_label: int = UNSEEN) -> float:
        """Return the probability of label 1. For a training text, pass its label to use leave-one-out evidence."""
        return float(self.predict(self.pool(ids, training_label)[1]))

    def pool(
        self, ids: np.ndarray, training_label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and embeddings of the window with the highest activation for each filter."""
        evidence = self.evidence[training_label]
        running_max = np.full(len(self.filters), -np.inf)
        positions = np.zeros(len(self.filters), np.intp)
        taps = np.hsplit(self.filters, MAX_FILTER_WIDTH)
        for start in range(0, len(ids) - MAX_FILTER_WIDTH + 1, SLAB_WORDS):
            vectors = self._embed(
                ids[start : start + SLAB_WORDS + MAX_FILTER_WIDTH - 1], evidence
            )
            num_windows = len(vectors) - MAX_FILTER_WIDTH + 1
            activations = sum(
                tap @ vectors[offset : offset + num_windows].T
                for offset, tap in enumerate(taps)
            )
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(len(chunk_argmax)), chunk_argmax]
            running_max, positions = np.maximum(running_max, chunk_max), np.where(
                chunk_max > running_max, start + chunk_argmax, positions
            )
        pooled_ids = ids[positions[:, None] + np.arange(MAX_FILTER_WIDTH)]
        return pooled_ids, self._embed(pooled_ids, evidence)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Score texts from the embedded windows selected by max pooling."""
        return _sigmoid(
            (self._features(windows) @ self.weights + self.intercept[0]).astype(float)
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to filters, biases, weights, intercept and windows."""
        features = self._features(windows)
        errors = (self.predict(windows) - labels) / len(labels)
        preactivation_grads = (
            errors[:, None] * self.weights * np.where(features > 0, 1, LEAKY_RELU_SLOPE)
        )
        filter_grads = np.einsum("tf,tfc->fc", preactivation_grads, windows)
        return [
            filter_grads,
            preactivation_grads.sum(0),
            errors @ features,
            errors.sum(),
            preactivation_grads[..., None] * self.filters,
        ]

    def _features(self, windows: np.ndarray) -> np.ndarray:
        preactivations = (windows * self.filters).sum(-1) + self.biases
        return np.maximum(preactivations, LEAKY_RELU_SLOPE * preactivations)

    def _embed(self, ids: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        flat_ids = ids.ravel()
        vectors = np.zeros((len(flat_ids), CHANNELS), np.float32)
        vectors[np.arange(len(flat_ids)), flat_ids % FIXED_CHANNELS] = evidence.take(
            flat_ids
        )
        vectors[:, FIXED_CHANNELS:] = self.embeddings.take(flat_ids, axis=0)
        return vectors.reshape(len(ids), -1)


def _marker_posterior(
    doc_counts: np.ndarray,
    held_out: np.ndarray,
    prior: float = 0.002,
    purity: float = 0.8,
) -> np.ndarray:
    """Return the posterior probability that each word is a marker of label 1, given per-label document counts.

    Assumes that a fraction ``prior`` of all words occurs under label 1 with the given ``purity``, and
    that all other words are independent of the label.
    """
    base_rates = (doc_counts.sum(axis=1) + 1) / (doc_counts.sum() + 2)
    marker_rates = (1 - purity) * base_rates + [0, purity]
    evidence = _sigmoid(
        math.log(prior)
        + np.log(marker_rates / base_rates)
        @ np.maximum(doc_counts - held_out[:, None], 0)
    )
    evidence[PADDING] = 0
    # Round to eliminate denormal numbers, which are slow to multiply.
    return evidence.round(6).astype(np.float32)


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update the gradient's running moments in place and return the Adam update direction."""
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.001 * (gradient**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
