"""Predefined jobs and reports over a folder of catalogue tables.

Each public function takes a session and that folder, ``(spark, sf_dir)``, and returns a
DataFrame. Queries that write output use a new folder in the shared scratch space and return the
data read back from it. Where a result can be expressed in SQL, the ``sql`` folder holds an
independent DuckDB implementation that the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftset.queries import (
    catalogue,
    classes,
    features,
    folder,
    images,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (catalogue, classes, folder, images, features, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
