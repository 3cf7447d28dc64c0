"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from pitchmart.llm.arrays import run_offsets, segment_sums
from pitchmart.llm.texts import Texts, Words

BUCKET_BITS = 18
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 4)
# Knuth's multiplicative hash constant for 32-bit integers.
MULTIPLIER = np.uint32(2654435761)

PENALTY = 0.01
STEPS = 600
BATCH_SIZE = 16
LEARNING_RATE = 8.0
# Hold out every Nth row of each class for calibration.
CALIBRATION_EVERY = 4


@dataclass
class Features:
    """Sparse, L2-normalised rows. Each value is the square root of a hash bucket's relative frequency in a text."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], words: Words) -> Features:
        """Extract features from whole texts. Case is preserved because all-caps text is a quality signal."""
        row_keys = np.arange(len(texts) + 1) << BUCKET_BITS
        row_keys = row_keys.astype(
            np.promote_types(np.uint32, np.min_scalar_type(row_keys[-1]))
        )
        keys = []
        for order in WORD_ORDERS:
            starts, hashes = words.windows(order)
            keys.append(
                row_keys[words.owners[starts]]
                | (hashes >> 64 - BUCKET_BITS).astype(np.uint32)
            )

        decoded = [text.decode() for text in texts]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        char_row_keys = np.repeat(row_keys[:-1], [len(text) for text in decoded])
        hashes = code_points * MULTIPLIER
        for order in range(2, max(CHARACTER_ORDERS) + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[order - 1 :]
            ) * MULTIPLIER
            if order in CHARACTER_ORDERS:
                end_row_keys = char_row_keys[order - 1 :]
                keys.append(
                    (end_row_keys | hashes >> 32 - BUCKET_BITS)[
                        char_row_keys[: len(hashes)] == end_row_keys
                    ]
                )

        sorted_keys = np.sort(np.concatenate(keys))
        runs = run_offsets(sorted_keys)
        unique_keys = sorted_keys[runs[:-1]]
        offsets = np.searchsorted(unique_keys, row_keys)
        totals = np.repeat(np.diff(runs[offsets]).astype(np.float32), np.diff(offsets))
        return cls(
            offsets,
            unique_keys & (1 << BUCKET_BITS) - 1,
            np.sqrt(np.diff(runs).astype(np.float32) / totals),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the weights."""
        return segment_sums(
            weights.take(self.buckets) * self.values, self.offsets, np.float64
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.buckets,
            self.values * np.repeat(row_weights, np.diff(self.offsets)),
            1 << BUCKET_BITS,
        )


@dataclass
class TextClassifier:
    """A linear model of calibrated log-odds with one weight per hash bucket and an intercept. Fixed size of 1 MiB."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, texts: Sequence[bytes], labels: np.ndarray) -> TextClassifier:
        """Train on pre-shuffled texts. If either class is missing, the model always predicts 0.5."""
        if labels.all() or not labels.any():
            return cls(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        held_out = rank_in_class % CALIBRATION_EVERY == 0
        weights, intercept = _fit_sgd(_build_minibatches(texts, labels, ~held_out))
        slope, bias = 1.0, 0.0
        if len(set(labels[held_out])) == 2:
            margins = [
                features.times(weights) + intercept
                for features, _ in _build_minibatches(texts, labels, held_out)
            ]
            slope, bias = platt_scaling(np.concatenate(margins), labels[held_out])
        return cls((slope * weights).astype(np.float32), slope * intercept + bias)

    def probabilities(self, texts: Sequence[bytes], words: Words) -> np.ndarray:
        """Predict the positive-class probability of each text."""
        return _sigmoid(Features.of(texts, words).times(self.weights) + self.intercept)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log-odds. Platt's smoothed targets keep both finite."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    # The curvature of the log loss is bounded by 1/4, so steps based on that bound cannot overshoot.
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def _build_minibatches(
    texts: Sequence[bytes], labels: np.ndarray, mask: np.ndarray
) -> list[tuple[Features, np.ndarray]]:
    batches = []
    for indices in batched(np.flatnonzero(mask), BATCH_SIZE):
        batch_texts = [texts[i] for i in indices]
        batches.append(
            (
                Features.of(batch_texts, Texts(batch_texts).words()),
                labels[list(indices)],
            )
        )
    return batches


def _fit_sgd(batches: list[tuple[Features, np.ndarray]]) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised log loss with mini-batch SGD, decaying the learning rate linearly to zero."""
    weights = np.zeros(1 << BUCKET_BITS)
    intercept = 0.0
    weight_decay = PENALTY / sum(len(labels) for _, labels in batches)
    for step, lr in enumerate(
        np.linspace(LEARNING_RATE, 0, max(STEPS, 4 * len(batches)), endpoint=False)
    ):
        features, labels = batches[step % len(batches)]
        errors = (_sigmoid(features.times(weights) + intercept) - labels) / BATCH_SIZE
        weights *= 1 - lr * weight_decay
        weights -= features.weighted_sum(lr * errors)
        intercept -= lr / LEARNING_RATE * errors.sum()
    return weights, intercept


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
