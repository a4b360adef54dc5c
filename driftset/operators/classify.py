"""Baseline classifier and evaluation metrics for checking that a dataset is learnable."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from driftset.batches import BatchStep, Columns, apply_steps
from driftset.functions.cells import identifier
from driftset.operators.points import ScatterStats, Standardiser

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Classifier:
    """Linear discriminant analysis (LDA): Gaussian classes with a shared covariance.

    The closed-form solution needs two passes over the data, versus dozens for logistic regression,
    and is stable for classes with a single object.
    """

    standardiser: Standardiser
    classes: list[str]
    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], ridge: float = 0.01
    ) -> Classifier:
        """Fit a model of ``taxon`` on numeric columns, applying ``asinh`` to compress long tails.

        Args:
            ridge: Regularisation added to the covariance diagonal to handle collinear features.
        """
        standardiser = Standardiser.fit(
            train, [f"asinh({identifier(c)})" for c in columns]
        )
        scatter = ScatterStats.of(train, col("taxon"), standardiser)
        if not scatter.groups:
            logger.warning(
                "there are no labelled objects to learn from; predictions will be null"
            )
            return cls(standardiser, [], [], [])
        n_objects = scatter.counts.sum()
        class_means = scatter.sums / scatter.counts[:, None]
        pooled_cov = (scatter.products - scatter.sums.T @ class_means) / n_objects
        weights = np.linalg.solve(
            pooled_cov + ridge * np.eye(len(pooled_cov)), class_means.T
        ).T
        intercepts = (
            np.log(scatter.counts / n_objects) - (weights * class_means).sum(axis=1) / 2
        )
        return cls(standardiser, scatter.groups, weights.tolist(), intercepts.tolist())

    @classmethod
    def from_json(cls, text: bytes | str) -> Classifier:
        params = json.loads(text)
        return cls(**params | {"standardiser": Standardiser(**params["standardiser"])})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def predict(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` with the most likely class ``predicted`` and its ``confidence``."""
        if not self.classes:
            return df.selectExpr(
                *keep_columns, "string(null) as predicted", "double(null) as confidence"
            )

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            features = self.standardiser.points(batch["vector"])
            scores = features @ np.transpose(self.weights) + self.intercepts
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            return {
                "predicted": pa.array(self.classes).take(scores.argmax(axis=1)),
                # Round off floating-point noise caused by the summation order during fitting.
                "confidence": np.round(1 / exp_scores.sum(axis=1), 6),
            }

        vectors = df.select(*keep_columns, self.standardiser.vector())
        prediction_schema = "predicted string, confidence double"
        return apply_steps(
            vectors, BatchStep(predict_batch, prediction_schema, drop=["vector"])
        )


def confusion_counts(predictions: DataFrame, *group_columns: str) -> DataFrame:
    """Count objects by true ``taxon`` and predicted class for each held-out set."""
    held_out = predictions.filter("set != 'train'")
    return held_out.groupBy("set", *group_columns, "taxon", "predicted").agg(
        count("*").alias("n")
    )


def class_scores(confusion: DataFrame) -> DataFrame:
    """Compute precision and recall per set and class; null when the denominator is zero."""
    return (
        confusion.withColumn(
            "class", expr("explode(array_distinct(array(taxon, predicted)))")
        )
        .groupBy("set", "class")
        .agg(
            expr("sum(if(taxon = class, n, 0)) as n_true"),
            expr("sum(if(predicted = class, n, 0)) as n_predicted"),
            expr("sum(if(taxon = predicted, n, 0)) as n_correct"),
        )
        .withColumnRenamed("class", "taxon")
        .selectExpr(
            "*",
            "try_divide(n_correct, n_predicted) as precision",
            "try_divide(n_correct, n_true) as recall",
        )
    )


def accuracy(confusion: DataFrame, group_column: str) -> DataFrame:
    """Compute accuracy per set and value of ``group_column``."""
    return confusion.groupBy("set", group_column).agg(
        expr("sum(n) as n"),
        expr("sum(if(taxon = predicted, n, 0)) / sum(n) as accuracy"),
    )
