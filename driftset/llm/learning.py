"""Shared utilities for text classifiers: bounded training samples and sparse feature matrices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, row_number, when, xxhash64

from driftset.llm.steps import materialize, text_or_empty
from driftset.runtime import repartition_if_small

MAX_CLASSES = 256


def assign_fold(num_folds: int) -> Column:
    """Assign each document to one of ``num_folds`` folds by the CRC-32 of its id as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def sample_training_set(
    documents: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``rank`` for at most ``max_per_class`` documents per label.

    Documents are sampled and ranked, from 1, by a hash of the id, so the result is independent of
    row order. Null ids and labels are dropped, and ids are deduplicated within each label.

    Args:
        labels_df: Two columns: a document's id and its label.
    """
    labels_df = labels_df.toDF("doc_id", "label").dropna().distinct()
    class_counts = labels_df.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    # Downsample each class to about twice its quota first, to bound the number of rows ranked.
    sample_rate = lit(1.0)
    for label, class_size in class_counts:
        sample_rate = when(
            col("label") == label, (2 * max_per_class + 20) / class_size
        ).otherwise(sample_rate)
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    rank = row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
    )
    sampled_ids_df = (
        labels_df.filter(uniform_hash <= sample_rate)
        .withColumn("rank", rank)
        .filter(col("rank") <= max_per_class)
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    grouped = texts_df.join(broadcast(sampled_ids_df), "doc_id").groupBy(
        "label", "rank"
    )
    return repartition_if_small(materialize(grouped.agg(F.min("text").alias("text"))))


def collect_sorted(sample_df: DataFrame) -> pa.Table:
    """Collect a :func:`sample_training_set` result without ``text``, sorted by label and rank."""
    return (
        sample_df.drop("text")
        .toArrow()
        .sort_by([("label", "ascending"), ("rank", "ascending")])
    )


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row matrix, stored as row lengths, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    @classmethod
    def stack(
        cls, columns: Sequence[np.ndarray], values: Sequence[np.ndarray] | None = None
    ) -> CsrMatrix:
        lengths = np.array([len(row) for row in columns])
        return cls(
            lengths, np.concatenate(columns), np.concatenate(values) if values else 1.0
        )

    @classmethod
    def from_arrow(
        cls, columns: pa.ChunkedArray, *values: pa.ChunkedArray
    ) -> CsrMatrix:
        list_arrays = [array.combine_chunks() for array in (columns, *values)]
        flat_arrays = (array.flatten().to_numpy() for array in list_arrays)
        return cls(list_arrays[0].value_lengths().to_numpy(), *flat_arrays)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix."""
        product = np.zeros((len(self.lengths), *weights.shape[1:]))
        non_empty = self.lengths > 0
        terms = (weights.take(self.columns, axis=0).T * self.values).T
        product[non_empty] = np.add.reduceat(
            terms, (self.lengths.cumsum() - self.lengths)[non_empty]
        )
        return product

    def weigh_rows(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows, equivalent to ``X.T @ row_weights``."""
        return np.bincount(
            self.columns, row_weights.repeat(self.lengths) * self.values, num_columns
        )
