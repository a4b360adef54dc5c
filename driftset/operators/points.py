"""Feature standardisation and distributed sufficient statistics for fitting linear models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, posexplode

from driftset.batches import Columns, map_batches


def _feature_vector(features: Sequence[str]) -> Column:
    return F.expr(f"cast(array({', '.join(features)}) as array<double>)")


@dataclass(frozen=True)
class Standardiser:
    """Scales SQL expressions to zero mean and unit variance.

    Missing values and constant features become 0.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Standardiser:
        means = [0.0] * len(features)
        stddevs = [0.0] * len(features)
        feature_stats = (
            df.select(posexplode(_feature_vector(features)).alias("at", "x"))
            .dropna()
            .groupBy("at")
            .agg(avg("x"), F.expr("if(min(x) < max(x), stddev_pop(x), 0d)"))
        )
        for index, mean, stddev in feature_stats.collect():
            means[index], stddevs[index] = mean, stddev
        return cls(list(features), means, stddevs)

    def coordinates(self, df: DataFrame) -> DataFrame:
        """Return ``objid`` and the standardised features as columns ``x0``, ``x1``, ..."""
        scaled_exprs = (
            f"coalesce(({feature} - {mean!r}d) / {stddev!r}d, 0d)" if stddev else "0d"
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return df.selectExpr(
            "objid", *(f"{expr} as x{i}" for i, expr in enumerate(scaled_exprs))
        )

    def vector(self) -> Column:
        """Pack the raw features into a ``vector`` column for tasks to pass to :meth:`points`."""
        return _feature_vector(self.features).alias("vector")

    def points(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert a batch of feature vectors to a standardised matrix."""
        values = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
        scales = [1 / stddev if stddev else 0.0 for stddev in self.deviations]
        return np.where(np.isnan(values), 0.0, (values - self.means) * scales)


@dataclass(frozen=True)
class ScatterStats:
    """Per-group point counts and sums, and the sum of outer products over all points."""

    groups: list[str]
    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, group_col: Column, standardiser: Standardiser
    ) -> ScatterStats:
        """Compute the statistics with map-side aggregation, so skewed groups are not a problem.

        The driver collects only one value per group and feature, and one per pair of features.
        """
        n_features = len(standardiser.features)

        def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[Columns]:
            points = standardiser.points(batch["vector"])
            groups = batch["group"].dictionary_encode()
            group_ids = groups.indices.to_numpy()
            sums = [
                np.bincount(group_ids),
                *(np.bincount(group_ids, values) for values in points.T),
            ]
            yield {
                "group": groups.dictionary,
                "sums": list(np.array(sums, np.float64).T),
            }
            yield {"group": [None], "sums": [(points.T @ points).ravel()]}

        vectors = df.select(group_col.alias("group"), standardiser.vector())
        totals = (
            map_batches(
                vectors, compute_partial_sums, "group string, sums array<double>"
            )
            .selectExpr("group", "posexplode(sums) as (at, value)")
            .groupBy("group", "at")
            .sum("value")
            .collect()
        )
        groups = sorted({name for name, _, _ in totals} - {None})
        by_group = {name: np.zeros(1 + n_features) for name in groups} | {
            None: np.zeros(n_features**2)
        }
        for name, index, value in totals:
            by_group[name][index] = value
        sums = np.array([by_group[name] for name in groups]).reshape(
            len(groups), 1 + n_features
        )
        return cls(
            groups,
            sums[:, 0],
            sums[:, 1:],
            by_group[None].reshape(n_features, n_features),
        )
