"""Input tables for the text processing jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from driftset.sources.folders import Folder

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and every task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(4 << 20))


class Corpus:
    """A directory of tables, each stored as a ``<name>.parquet`` file or directory.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
    - ``labels``: ``doc_id``, with ``quality`` and ``toxic`` as 0 or 1, for a subset of documents.
    - ``pages``: ``page_id``, ``url`` and ``html``.
    """

    # Values of the ``grade`` column returned by :meth:`ratings`.
    JUNK, WELL_FORMED, WHOLESOME = range(3)

    def __init__(self, spark: SparkSession, location: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.folder = Folder(location)
        use_small_batches(spark)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name).pattern)

    def location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def ratings(self) -> DataFrame:
        """Map labels to a ``grade``: junk, well formed but toxic, or well formed and non-toxic."""
        grade = (
            when(col("quality") == 0, self.JUNK)
            .when(expr("quality = 1 and toxic = 1"), self.WELL_FORMED)
            .when(col("quality") == 1, self.WHOLESOME)
        )
        return self["labels"].select("doc_id", grade.alias("grade"))
