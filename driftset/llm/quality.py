"""Grade text quality using ordinal regression with a cumulative logit link.

A single weight vector over hashed features scores each text, and ordered thresholds divide the
score range into grades (McCullagh, "Regression Models for Ordinal Data", 1980):

    P(grade >= k) = sigmoid(score - threshold[k])

Use the expected grade to rank documents and the tail probability of a grade to filter them.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from driftset.llm.hashing import hash_ngrams, run_starts, hash_words
from driftset.llm.learning import (
    CsrMatrix,
    collect_sorted,
    sigmoid,
    sample_training_set,
)
from driftset.llm.steps import with_text_columns
from driftset.runtime import repartition_if_small

# Each feature family is hashed into its own range of this many buckets.
_NUM_HASH_BUCKETS = 1 << 14
_NUM_FEATURE_FAMILIES = 3
# Maps bytes to character shapes: lowercase and non-ASCII to "a", uppercase to "A", digits to "0".
# Other ASCII characters are unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    starts = np.flatnonzero(run_starts(values))
    return values[starts], np.diff(starts, append=len(values))


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's word, character shape and repetition features.

    Each value is the square root of the feature's relative frequency within its family, which
    normalises for text length.
    """
    word_hashes = hash_words(text.lower().split())
    _, trigram_counts = _value_counts(hash_ngrams(word_hashes, 3))
    families = (
        word_hashes,
        hash_ngrams(np.frombuffer(text.translate(_CHAR_SHAPE_TABLE), np.uint8), 3),
        np.minimum(trigram_counts, 8).repeat(trigram_counts),
    )
    indices, values = [], []
    for family_index, features in enumerate(families):
        buckets, counts = _value_counts(
            features.astype(np.int32) & (_NUM_HASH_BUCKETS - 1)
        )
        indices.append(buckets + family_index * _NUM_HASH_BUCKETS)
        values.append(np.sqrt(counts / max(len(features), 1), dtype=np.float32))
    return np.concatenate(indices), np.concatenate(values)


def _compute_feature_columns(texts: Sequence[bytes]) -> list[list[np.ndarray]]:
    return [list(column) for column in zip(*map(text_features, texts))]


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with weights, ascending grades, and a threshold per grade above the lowest."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        ratings_df: DataFrame,
        examples_per_grade: int = 4000,
        l2_penalty: float = 0.05,
    ) -> QualityModel:
        """Fit the model on ``ratings_df``, which maps ``doc_id`` values to a numeric ``grade``.

        Null ratings and ratings of unknown documents are ignored. A document rated with several
        grades counts once per grade.

        Args:
            examples_per_grade: Limits the sample, whose features are collected to the driver.
            l2_penalty: Strength of the L2 regularisation relative to the log-likelihood.
        """
        sample_df = sample_training_set(
            documents_df, ratings_df.select("doc_id", "grade"), examples_per_grade
        )
        feature_schema = "slots array<int>, values array<float>"
        table = collect_sorted(
            with_text_columns(sample_df, _compute_feature_columns, feature_schema)
        )
        grades, labels = np.unique(
            table["label"].to_numpy().astype(float), return_inverse=True
        )
        num_features = _NUM_FEATURE_FAMILIES * _NUM_HASH_BUCKETS
        params = np.zeros(num_features + max(len(grades) - 1, 0))
        if len(grades) > 1:
            features = CsrMatrix.from_arrow(table["slots"], table["values"])
            params = _minimise_lbfgs(
                partial(ordinal_loss, features, labels, l2_penalty), params
            )
        return cls(
            params[:num_features], grades, _to_ordered_thresholds(params[num_features:])
        )

    def grade(self, documents_df: DataFrame, at_least: float) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, which is P(grade >= ``at_least``).

        Null or blank texts get the lowest grade. A model fitted on no ratings returns a null
        expected grade and a probability of 1. Rows are graded independently, including duplicates.
        Input columns are preserved, except that the two new ones overwrite any of the same name.
        """
        output_schema = "expected_grade double, tail_probability double"
        return with_text_columns(
            repartition_if_small(documents_df),
            partial(self._predict, at_least),
            output_schema,
        )

    def select(
        self, documents_df: DataFrame, at_least: float, confidence: float = 0.5
    ) -> DataFrame:
        """Filter to rows where P(grade >= ``at_least``) >= ``confidence``, keeping the schema."""
        graded_df = self.grade(
            documents_df.select("text", struct("*").alias("document")), at_least
        )
        return graded_df.filter(col("tail_probability") >= confidence).select(
            "document.*"
        )

    def _predict(
        self, at_least: float, texts: Sequence[bytes]
    ) -> tuple[Sequence, Sequence]:
        if not len(self.grades):
            return [None] * len(texts), np.ones(len(texts))
        scores = CsrMatrix.stack(*_compute_feature_columns(texts)) @ self.weights
        scores[[not text.strip() for text in texts]] = -np.inf
        tail_probs = sigmoid(scores[:, None] - self.thresholds)
        tail_probs = np.pad(
            tail_probs, [(0, 0), (1, 1)], constant_values=[(0, 0), (1, 0)]
        )
        return (
            -np.diff(tail_probs) @ self.grades,
            tail_probs[:, self.grades.searchsorted(at_least)],
        )


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Build thresholds from the first threshold and the log gaps, which keeps them ordered."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def ordinal_loss(
    features: CsrMatrix, labels: np.ndarray, l2_penalty: float, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient for 0-based labels."""
    num_thresholds = labels.max()
    weights = params[:-num_thresholds]
    raw_thresholds = params[-num_thresholds:]
    scores = features @ weights
    cutpoints = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    prob_at_least = sigmoid(scores - cutpoints[labels])
    prob_above = sigmoid(scores - cutpoints[labels + 1])
    likelihood = np.maximum(prob_at_least - prob_above, 1e-12)
    loss = -np.log(likelihood).sum() + l2_penalty / 2 * weights @ weights

    grad_weights = (
        features.weigh_rows(prob_at_least + prob_above - 1, len(weights))
        + l2_penalty * weights
    )
    lower_cutpoint_terms = np.bincount(
        labels, prob_at_least * (1 - prob_at_least) / likelihood
    )[1:]
    upper_cutpoint_terms = np.bincount(
        labels, prob_above * (1 - prob_above) / likelihood
    )[:-1]
    grad_raw_thresholds = np.cumsum(
        (lower_cutpoint_terms - upper_cutpoint_terms)[::-1]
    )[::-1]
    grad_raw_thresholds[1:] *= np.exp(raw_thresholds[1:])
    return loss, np.concatenate([grad_weights, grad_raw_thresholds])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for step in (direction / 2**halvings for halvings in range(20)):
            new_loss, new_gradient = objective(params + step)
            if new_loss < loss + 1e-4 * (gradient @ step):
                break
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
