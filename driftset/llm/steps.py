"""Shared helpers for the text operators: materialization, row keys and Arrow UDF wrappers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from fnmatch import fnmatchcase
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftset.batches import batch_by_size
from driftset.runtime import configured, materialise, ship_package
from driftset.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Texts are processed in batches of about this size so that working arrays fit in the CPU cache.
_TEXT_BATCH_BYTES = 256 << 10
_OUTPUT_BATCH_BYTES = 4 << 20


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary").alias(col_name)


def row_key(*columns: str) -> Column:
    """Return a non-null hash key that distinguishes rows even with null or duplicate ids."""
    return xxhash64(*(expr for name in columns for expr in (col(name), isnull(name))))


def materialize(df: DataFrame, scratch_folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch space and clean up its shuffle files.

    A multi-step job then only needs enough local disk for its largest shuffle.
    """
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(df, scratch_folder)


def get_scan_folder(df: DataFrame) -> Folder | None:
    """Return the source Parquet folder if ``df`` is a plain, up-to-date scan of it, else None."""
    input_files = set(df.inputFiles())
    parent, _, file_name = unquote(min(input_files, default="")).rpartition("/")
    if not fnmatchcase(file_name, "part-*.parquet"):
        return None
    folder = Folder(parent)
    # Spark treats two scans as equivalent only if their path strings match, so try both forms.
    for path in {folder.pattern, folder.pattern.removeprefix("file://")}:
        # A path without a scheme resolves against the default file system, where it may not exist.
        with suppress(AnalysisException):
            scan_df = df.sparkSession.read.parquet(path)
            if scan_df.sameSemantics(df) and scan_df.schema == df.schema:
                return folder if set(scan_df.inputFiles()) == input_files else None
    return None


class AppendOnlyTable:
    """An append-only Parquet table for data that tolerates duplicate rows from retried writes."""

    def __init__(self, spark: SparkSession, folder: Folder, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        spark.range(0).select(*null_columns).write.mode("ignore").parquet(folder.uri)

    def append(self, df: DataFrame) -> None:
        df.select(self._schema.names).write.mode("append").parquet(self._folder.uri)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder.pattern)


def with_text_columns(
    df: DataFrame,
    compute_fn: Callable[[list[bytes]], Sequence],
    output_schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Add columns computed from each full text. Only the text column is sent to Python workers.

    Args:
        compute_fn: Takes UTF-8 texts, with null as empty, and returns one sequence per new column.
        output_schema: DDL schema of the new columns. They overwrite columns of the same name.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        text_batches = batch_by_size(
            (text.as_py() for text in texts), len, _TEXT_BATCH_BYTES
        )
        record_batches = [
            pa.record_batch(list(compute_fn(text_batch)), arrow_schema)
            for text_batch in text_batches
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in record_batches])

    result_struct = arrow_udf(compute_columns, schema)(text_bytes(text_col))
    return df.withColumns({name: result_struct[name] for name in schema.names})


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator, buffering only a few MB of output."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            transform(_iter_tuples(batches)), _estimate_row_bytes, _OUTPUT_BATCH_BYTES
        ):
            yield pa.record_batch([list(column) for column in zip(*rows)], arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _iter_tuples(
    batches: Iterable[pa.RecordBatch], at_once: int = 256
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        len(value) if type(value) is bytes else getattr(value, "nbytes", 64)
        for value in row
    )
