"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended spectrum presence kernel (Ionescu, Popescu and Cahill, "Can characters
reveal your native language?", 2014): the number of character n-grams of length one to four that
two texts share, divided by the geometric mean of their n-gram counts. The Nystroem method limits
the regression to a few *landmark* texts, and each language is fitted one-vs-rest.

Executors compute the kernel and sum the normal equations, whose size is independent of the number
of examples. Because the kernel is a dot product of presence vectors, the landmarks and their
coefficients are precomputed into a weight matrix, so scoring a batch is a single matrix product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, posexplode

from driftset.batches import batch_by_size
from driftset.llm.hashing import code_points, distinct, hash_ngrams, run_starts
from driftset.llm.learning import CsrMatrix, collect_sorted, sample_training_set
from driftset.llm.steps import map_rows, text_bytes, with_text_columns
from driftset.runtime import repartition_if_small

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NUM_HASH_BUCKETS = 1 << 17
_SPACE = ord(" ")
# Scales the regression outputs, whose targets are 0 and 1, before the softmax.
_SCORE_SCALE = 8.0


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and all else to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.full(len(characters), _SPACE, np.uint32)
    is_letter = np.strings.isalpha(characters)
    table[is_letter] = np.strings.lower(characters[is_letter]).view("<u4")
    return table


def extract_ngram_buckets(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of a text's n-grams; empty if the text has no letters."""
    letters = _build_lowercase_table()[code_points(b" " + text + b" ")]
    letters = letters[(letters != _SPACE) | run_starts(letters)]
    if len(letters) == 1:
        return np.empty(0, np.int32)
    ngram_hashes = np.concatenate(
        [hash_ngrams(letters, n + 1) for n in range(_MAX_NGRAM_LENGTH)]
    )
    return distinct(ngram_hashes.astype(np.int32) & (_NUM_HASH_BUCKETS - 1))


def _to_bitmaps(features: Sequence[np.ndarray]) -> np.ndarray:
    presence = np.zeros((len(features), _NUM_HASH_BUCKETS), bool)
    for row, buckets in zip(presence, features):
        row[buckets] = True
    return np.packbits(presence, axis=1).view(np.uint64)


def presence_kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between texts and landmarks, both given as n-gram bitmaps."""
    overlaps = np.array(
        [np.bitwise_count(text & landmarks).sum(axis=1) for text in texts]
    )
    sizes = (np.bitwise_count(bitmaps).sum(axis=1) for bitmaps in (texts, landmarks))
    return overlaps / np.sqrt(np.maximum(np.outer(*sizes), 1))


def _partial_normal_equations(
    landmarks: np.ndarray, languages: np.ndarray, examples: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield one task's partial sums of K'K and K'Y, concatenated, with one row per landmark."""
    sums = None
    for batch in batch_by_size(examples, lambda _: 1, 64):
        labels, texts = zip(*batch)
        kernel = presence_kernel(
            _to_bitmaps([extract_ngram_buckets(text) for text in texts]), landmarks
        )
        products = kernel.T @ np.hstack(
            [kernel, np.array(labels)[:, None] == languages]
        )
        sums = products if sums is None else sums + products
    if sums is not None:
        yield from enumerate(sums)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one weight per n-gram hash bucket and language."""

    languages: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        examples_per_language: int = 1500,
        num_landmarks: int = 256,
        ridge: float = 1e-2,
    ) -> LanguageModel:
        """Train on the documents that have an id, a ``lang`` and at least one letter in ``text``.

        Args:
            examples_per_language: The maximum number of training examples per language.
            num_landmarks: The number of examples used as landmarks, balanced across languages.
        """
        valid_df = documents.filter(col("text").rlike(r"\p{L}"))
        sample_df = sample_training_set(
            valid_df, documents.select("doc_id", "lang"), examples_per_language
        )
        languages = np.sort(
            [label for (label,) in sample_df.select("label").distinct().collect()]
        )
        if not len(languages):
            return cls(languages, np.zeros((_NUM_HASH_BUCKETS, 0), np.float32))

        landmarks = (
            sample_df.select("label", "rank")
            .orderBy("rank", "label")
            .limit(num_landmarks)
        )
        landmarks = sample_df.join(broadcast(landmarks), ["label", "rank"])
        landmarks = collect_sorted(
            with_text_columns(landmarks, _extract_ngram_features, "slots array<int>")
        )
        features = [buckets.values.to_numpy() for buckets in landmarks["slots"]]
        bitmaps = _to_bitmaps(features)
        size = len(features)

        sums = _sum_normal_equations(sample_df, bitmaps, languages)
        regularizer = presence_kernel(bitmaps, bitmaps) + 1e-6 * np.eye(size)
        coefficients = np.linalg.solve(
            sums[:, :size] + ridge * regularizer, sums[:, size:]
        )
        weights = np.zeros((_NUM_HASH_BUCKETS, len(languages)))
        for buckets, row in zip(features, coefficients):
            weights[buckets] += row / np.sqrt(max(len(buckets), 1))
        return cls(languages, weights.astype(np.float32))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, from 0 to 1, computed from the full text only.

        Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
        model had no training data. Rows are processed independently, including duplicates. Existing
        columns are preserved unless they have one of the two output names. Ties go to the language
        that sorts first.
        """
        output_schema = "lang_pred string, score double"
        return with_text_columns(
            repartition_if_small(documents), self._predict, output_schema
        )

    def _predict(self, texts: Sequence[bytes]) -> tuple[Sequence, Sequence]:
        if not len(self.languages):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        presence = CsrMatrix.stack(*_extract_ngram_features(texts))
        has_letters = presence.lengths > 0
        scores = (presence @ self.weights) / np.sqrt(np.maximum(presence.lengths, 1))[
            :, None
        ]
        exp_scores = np.exp(_SCORE_SCALE * (scores - scores.max(axis=1, keepdims=True)))
        predictions = np.where(
            has_letters, self.languages[scores.argmax(axis=1)], UNDETERMINED
        )
        return predictions.tolist(), has_letters / exp_scores.sum(axis=1)


def _extract_ngram_features(texts: Sequence[bytes]) -> list[list[np.ndarray]]:
    return [[extract_ngram_buckets(text) for text in texts]]


def _sum_normal_equations(
    sample_df: DataFrame, bitmaps: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    compute_partial_sums = partial(_partial_normal_equations, bitmaps, languages)
    partial_sums_df = map_rows(
        sample_df.select("label", text_bytes()),
        compute_partial_sums,
        "row int, sums array<double>",
    )
    cells_df = partial_sums_df.select(
        "row", posexplode("sums").alias("column", "value")
    )
    rows, columns, values = (
        cells_df.groupBy("row", "column").sum("value").toArrow().columns
    )
    sums = np.zeros((len(bitmaps), len(bitmaps) + len(languages)))
    sums[rows.to_numpy(), columns.to_numpy()] = values.to_numpy()
    return sums
