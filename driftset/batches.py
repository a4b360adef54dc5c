"""Helpers for running Python image and file processing on a DataFrame's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftset.runtime import ship_package

Columns = Mapping[str, Any]


class Step(Protocol):
    """A transformation that :func:`apply_steps` applies to a task's record batches."""

    def schema_after(self, input_schema: StructType) -> StructType: ...

    def run(
        self, batches: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]: ...


@dataclass(frozen=True)
class BatchStep:
    """A step that adds computed columns to each record batch.

    Attributes:
        compute: Returns a batch's new columns as a mapping of name to array. To bound memory use,
            it may process only the leading rows; it is then called again with the remainder.
        added: DDL schema of the new columns. They replace existing columns with the same name.
        drop: Columns to drop from the output.
        regroup: Optionally splits a batch into the chunks passed to ``compute``.
    """

    compute: Callable[[pa.RecordBatch], Columns]
    added: str
    drop: Sequence[str] = ()
    regroup: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] | None = None

    def schema_after(self, input_schema: StructType) -> StructType:
        added_schema = StructType.fromDDL(self.added)
        excluded = {*self.drop, *added_schema.names}
        return StructType(
            [field for field in input_schema if field.name not in excluded]
            + added_schema.fields
        )

    def run(
        self, batches: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in self.regroup(batch) if self.regroup else [batch]:
                yield from self._extend(chunk, schema)

    def _extend(
        self, rows: pa.RecordBatch, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        while len(rows):
            new_columns = self.compute(rows)
            n_processed = min(map(len, new_columns.values()))
            input_columns = dict(
                zip(rows.schema.names, rows.slice(0, n_processed).columns)
            )
            yield pa.RecordBatch.from_pydict(
                {**input_columns, **new_columns}, schema=schema
            )
            rows = rows.slice(n_processed)


def apply_steps(rows: DataFrame, *steps: Step) -> DataFrame:
    """Run steps sequentially in a single Python worker per task.

    Otherwise Spark would use one worker per step and pass the data through the JVM between steps.
    All columns of ``rows`` are serialized to Python, so select only the required ones first.
    """
    ship_package(rows.sparkSession)
    schema, arrow_schemas = rows.schema, []
    for step in steps:
        schema = step.schema_after(schema)
        arrow_schemas.append(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for step, arrow_schema in zip(steps, arrow_schemas):
            batches = step.run(batches, arrow_schema)
        return batches

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Flat-map each non-empty batch to zero or more output batches with the given schema."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in transform(batch):
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def batch_by_size(
    items: Iterable, size_fn: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
