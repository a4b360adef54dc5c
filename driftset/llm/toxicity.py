"""Toxicity scoring with a positive-unlabelled (PU) classifier.

Moderation provides confirmed positives but few confirmed negatives. Unlabelled text contains both
classes, so given the toxic fraction ``prior``, the negative-class risk is estimated by subtracting
the positive part (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017):

    risk = prior * FNR(P) + max(0, positive_rate(U) - prior * positive_rate(P))

The features, called *cues*, are words and character n-grams that are strongly overrepresented in
the confirmed positives. Features are binary and weights are non-negative, so padding an insult
with non-toxic text cannot lower its score.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from driftset.batches import map_batches
from driftset.llm.hashing import distinct, find_in_sorted, hash_ngrams, hash_words
from driftset.llm.learning import (
    CsrMatrix,
    collect_sorted,
    sigmoid,
    sample_training_set,
)
from driftset.llm.steps import materialize, text_bytes, with_text_columns
from driftset.operators.joins import LookupTable
from driftset.runtime import repartition_if_small

_NGRAM_SIZES = (4, 5, 6)
_NON_LETTERS = (string.punctuation + string.digits).encode()
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_SPACE = ord(" ")
# Feature selection thresholds: a cue needs an estimated precision of at least 50%, and log-odds
# high enough that only a few of the thousands of candidate n-grams pass by chance.
_MIN_PRECISION = 0.5
_MIN_EVIDENCE = 9
# Fixed intercept (the logit of a text with no cues). Sets the weight scale, which the loss does not.
_BASELINE_LOGIT = -3.0


def hash_word_ngrams(text: bytes) -> np.ndarray:
    """Return distinct hashes of the lowercased words and their space-padded character n-grams."""
    words = list(
        set(
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_LETTERS_ONLY_TABLE)
            .split()
        )
    )
    chars = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    cumulative_spaces = np.cumsum(chars == _SPACE)
    ngrams = [hash_words(words)]
    for n in _NGRAM_SIZES:
        hashes = hash_ngrams(chars, n)
        is_within_word = (
            cumulative_spaces[: len(hashes)]
            == cumulative_spaces[n - 2 :][: len(hashes)]
        )
        ngrams.append(hashes[is_within_word])
    return distinct(np.concatenate(ngrams).view(np.int64))


def _match_cues(cues: np.ndarray, texts: Sequence[bytes]) -> list[list[np.ndarray]]:
    return [
        [
            np.flatnonzero(find_in_sorted(cues, hash_word_ngrams(text))[0])
            for text in texts
        ]
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity model holding cue hashes in ascending order and their weights."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        positives: DataFrame,
        prior: float,
        max_examples: int = 20_000,
        max_cues: int = 2000,
    ) -> ToxicityModel:
        """Train on the ``doc_id`` values in ``positives``, using all documents as the unlabelled set.

        Null and unknown ids are ignored, and duplicate texts count once. With no positives, the
        model has no cues and flags nothing.

        Args:
            prior: Fraction of the documents that are toxic.
            max_examples: Maximum number of positives, and of unlabelled documents, used to fit the
                weights. Cue selection uses counts from the full corpus.
            max_cues: Maximum number of features in the model.
        """
        if not 0 <= prior <= 1:
            raise ValueError("prior must lie between 0 and 1")
        labels = positives.select("doc_id", lit(True)).union(
            documents.select("doc_id", lit(False))
        )
        sample = _deduplicate_by_minhash(
            sample_training_set(documents, labels, max_examples)
        )
        label_counts = dict(sample.groupBy("label").count().collect())
        if len(label_counts) < 2 or not prior:
            return cls(np.empty(0, np.int64), np.empty(0))

        counts, n_texts = _count_in_corpus(
            _find_candidate_ngrams(sample.filter("label"), prior), documents
        )
        cues, precisions = _select_cues(
            counts, prior * n_texts / label_counts[True], prior, max_cues
        )
        featurized = with_text_columns(
            sample, partial(_match_cues, cues), "cues array<long>"
        )
        table = collect_sorted(featurized)
        features = CsrMatrix.from_arrow(table["cues"])
        is_positive = table["label"].to_numpy()
        weights = minimise_risk(
            features, is_positive, prior, start=4 * (precisions - 0.5)
        )
        return cls(cues[weights > 0], weights[weights > 0])

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] based only on the full text; 0.5 or higher means toxic.

        Null or empty text matches no cues and gets the minimum score. Rows are scored independently,
        including duplicates. Input columns are preserved, but an existing ``score`` is replaced.
        """
        return with_text_columns(
            repartition_if_small(documents), self._predict, "score double"
        )

    def _predict(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return [
            sigmoid(
                CsrMatrix.stack(*_match_cues(self.cues, texts)) @ self.weights
                + _BASELINE_LOGIT
            )
        ]


def _minhash_signatures(texts: Sequence[bytes]) -> list[list[int]]:
    shingles = (hash_ngrams(hash_words(text.lower().split()), 5) for text in texts)
    return [[int(hashes.min() >> 1) if len(hashes) else None for hashes in shingles]]


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so rare words in near-duplicates do not become cues."""
    signatures = with_text_columns(sample, _minhash_signatures, "signature long")
    groups = signatures.groupBy("label", coalesce("signature", xxhash64("text")))
    representatives = groups.agg(F.min("rank").alias("rank")).select("label", "rank")
    return sample.join(broadcast(materialize(representatives)), ["label", "rank"])


def _with_dedup_weights(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``text`` with its deduplication weight ``share``, and the total weight.

    Each MinHash group has one representative text, whose exact duplicates split a weight of 1
    evenly. Only hashes are shuffled to select the representative.
    """
    texts = repartition_if_small(
        documents.select(xxhash64("doc_id").alias("draw"), text_bytes())
    )
    texts = texts.withColumn("digest", xxhash64("text"))
    signatures = materialize(
        with_text_columns(texts, _minhash_signatures, "signature long").drop("text")
    )
    groups = signatures.groupBy(coalesce("signature", "digest"))
    representatives = groups.agg(
        F.min(struct("draw", "digest"))["digest"].alias("digest")
    )
    representatives = representatives.select("digest", lit(1).alias("stands"))
    digest_counts = (
        signatures.groupBy("digest").count().join(representatives, "digest", "left")
    )
    weights = digest_counts.selectExpr("digest", "coalesce(stands, 0) / count as share")
    weighted = LookupTable(weights.filter("share < 1"), ["digest"]).join_to(
        texts, spread_by="draw"
    )
    return (
        weighted.select("text", "share").fillna({"share": 1}).filter("share > 0"),
        representatives.count(),
    )


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 1000):
        ngrams = [
            hash_word_ngrams(text.as_py())
            for text in batch["text"][start : start + 1000]
        ]
        ngrams, counts = np.unique(np.concatenate(ngrams), return_counts=True)
        yield {"gram": ngrams, "cases": counts}


def _evidence_score(precision: Column, prior: float) -> Column:
    return col("cases") * log(precision / prior)


def _find_candidate_ngrams(positives: DataFrame, prior: float) -> DataFrame:
    """Return the n-grams that occur in enough positives to qualify as cues at 100% precision."""
    counts = map_batches(
        positives.select(text_bytes()), _count_ngrams, "gram long, cases long"
    )
    counts = counts.groupBy("gram").agg(F.sum("cases").alias("cases"))
    return materialize(counts.filter(_evidence_score(lit(1.0), prior) >= _MIN_EVIDENCE))


def _sum_ngram_weights(
    ngrams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the text weights for each of the sorted ``ngrams`` that occurs in this partition."""
    sums = np.zeros(len(ngrams))
    for batch in batches:
        for text, weight in zip(batch["text"], batch["share"].to_pylist()):
            sums[find_in_sorted(hash_word_ngrams(text.as_py()), ngrams)[1]] += weight
    yield pa.record_batch({"gram": ngrams[sums > 0], "share": sums[sums > 0]})


def _count_in_corpus(
    candidates: DataFrame, documents: DataFrame
) -> tuple[DataFrame, int]:
    """Return candidates with document frequency ``unlabelled``, and the corpus size, both deduplicated."""
    ngrams = np.sort(candidates.select("gram").toArrow()["gram"].to_numpy())
    texts, n_texts = _with_dedup_weights(documents)
    partial_sums = texts.mapInArrow(
        partial(_sum_ngram_weights, ngrams), "gram long, share double"
    )
    counts = partial_sums.groupBy("gram").agg(
        F.round(F.sum("share")).alias("unlabelled")
    )
    return candidates.join(counts, "gram", "left").fillna({"unlabelled": 0}), n_texts


def _select_cues(
    counts: DataFrame, toxic_per_positive: float, prior: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with the highest evidence scores and their estimated precisions.

    Args:
        toxic_per_positive: Expected number of toxic unlabelled texts per confirmed positive.
    """
    precision = least(
        col("cases") * toxic_per_positive / (col("unlabelled") + toxic_per_positive),
        lit(1.0),
    )
    evidence = _evidence_score(precision, prior)
    eligible = counts.filter(
        (precision >= _MIN_PRECISION) & (evidence >= _MIN_EVIDENCE)
    )
    top_ngrams = (
        eligible.orderBy(evidence.desc(), "gram")
        .limit(max_cues)
        .select("gram", precision)
    )
    cues, precisions = top_ngrams.toArrow().sort_by("gram").columns
    return cues.to_numpy(), precisions.to_numpy()


def minimise_risk(
    features: CsrMatrix,
    is_positive: np.ndarray,
    prior: float,
    start: np.ndarray,
    steps: int = 300,
    learning_rate: float = 0.05,
) -> np.ndarray:
    """Fit non-negative weights that minimise the non-negative PU risk under the sigmoid loss.

    The estimated negative-class risk is clipped at zero, because a lower value means that toxic
    unlabelled texts are being fitted as negatives. Uses Adam with an L2 penalty towards the initial
    weights ``start``, so a weight only moves if that improves the fit on several texts.
    """
    positive_coeffs = is_positive * prior / is_positive.sum()
    negative_coeffs = ~is_positive / (~is_positive).sum() - positive_coeffs
    l2_penalty = 0.1 * positive_coeffs.max()
    weights, moment1, moment2 = start, 0.0, 0.0
    for step in range(1, steps + 1):
        probs = sigmoid(features @ weights + _BASELINE_LOGIT)
        logit_grads = (
            (negative_coeffs * (negative_coeffs @ probs >= 0) - positive_coeffs)
            * probs
            * (1 - probs)
        )
        gradient = features.weigh_rows(logit_grads, len(start)) + l2_penalty * (
            weights - start
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        weights = np.maximum(weights - learning_rate * update, 0)
    return weights
