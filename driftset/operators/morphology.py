"""How particle shapes vary, without labels: their types and their main axes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from driftset.operators.points import ScatterStats, Standardiser

_MIN_TASKS = 8
_POINTS_PER_TASK = 500_000


@dataclass(frozen=True)
class KMeansClusters:
    """The centres of k-means in standardised coordinates, numbered in ascending order."""

    standardiser: Standardiser
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], k: int, seed: int = 1
    ) -> KMeansClusters:
        """Fewer than ``k`` distinct points give fewer centres.

        The seeded start samples by position in a partition. The points are therefore laid out by
        ``objid`` alone, which makes the result independent of the cluster and the input's files.
        """
        standardiser = Standardiser.fit(rows, features)
        if not (n_rows := rows.count()):
            return cls(standardiser, [[0.0] * len(features)])
        points = (
            standardiser.coordinates(rows)
            .repartition(max(_MIN_TASKS, n_rows // _POINTS_PER_TASK), "objid")
            .sortWithinPartitions("objid")
        )
        assembler = VectorAssembler(inputCols=points.columns[1:], outputCol="features")
        model = KMeans(k=k, seed=seed, tol=0.02).fit(assembler.transform(points))
        return cls(
            standardiser, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Each ``objid`` with its nearest ``cluster`` and the ``distance`` to that centre."""
        candidates = ", ".join(
            "struct({} as squared, {} as cluster)".format(
                " + ".join(
                    f"pow(x{i} - {value!r}d, 2)" for i, value in enumerate(centre)
                ),
                number,
            )
            for number, centre in enumerate(self.centres)
        )
        return (
            self.standardiser.coordinates(rows)
            .withColumn("nearest", expr(f"array_min(array({candidates}))"))
            .selectExpr("objid", "nearest.cluster", "sqrt(nearest.squared) as distance")
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """The directions of greatest variance, each signed so that its largest loading is positive."""

    standardiser: Standardiser
    loadings: list[list[float]]
    variance_shares: list[float]

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], k: int
    ) -> PrincipalComponents:
        standardiser = Standardiser.fit(rows, features)
        products = ScatterStats.of(rows, lit("all"), standardiser).products
        variances, vectors = np.linalg.eigh(products)
        axes = [
            axis * np.sign(axis[np.abs(axis).argmax()]) for axis in vectors.T[::-1][:k]
        ]
        shares = variances[::-1][:k].clip(0) / (np.trace(products) or 1)
        return cls(standardiser, [axis.tolist() for axis in axes], shares.tolist())

    def project(self, rows: DataFrame) -> DataFrame:
        """Each ``objid`` with its coordinates ``pc1``, ``pc2``, ... on the axes."""
        scores = (
            " + ".join(f"{weight!r}d * x{i}" for i, weight in enumerate(axis))
            + f" as pc{number}"
            for number, axis in enumerate(self.loadings, 1)
        )
        return self.standardiser.coordinates(rows).selectExpr("objid", *scores)
