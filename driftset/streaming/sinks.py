"""Sinks and checkpointing for the streaming jobs.

Each job has one folder containing its checkpoint and output tables. A job restarted with the same
folder resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from driftset.runtime import empty_dataframe, run_folder, get_scratch_folder
from driftset.sources.folders import Folder, RunFolder
from driftset.sources.formats import PARQUET
from driftset.sources.versions import VersionedTable, Versions


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a function that reads its current output."""

    writer: DataStreamWriter
    folder: Folder
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._checkpointed().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored output."""
        self._checkpointed().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _checkpointed(self) -> DataStreamWriter:
        return self.writer.option(
            "checkpointLocation", (self.folder / "checkpoint").uri
        )


def append_sink(df: DataFrame, folder: Folder) -> StreamJob:
    """Append to Parquet. The file sink's metadata log provides exactly-once semantics."""
    spark = df.sparkSession
    output_folder = folder / "rows.parquet"
    writer = df.writeStream.format("parquet").option("path", output_folder.uri)
    return StreamJob(
        writer,
        folder,
        lambda: spark.read.schema(df.schema).parquet(output_folder.pattern),
    )


def foreach_batch_sink(
    df: DataFrame,
    transform: Callable[[DataFrame, RunFolder], DataFrame],
    folder: Folder,
) -> StreamJob:
    """Append the result of a multi-step ``transform``, giving each batch its own scratch folder.

    Each batch is written to a separate table that a replay replaces, so writes are idempotent.
    """
    spark = df.sparkSession
    output_folder = folder / "rows"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with RunFolder(get_scratch_folder(spark), "batch") as scratch:
            batch_table = VersionedTable(
                spark, output_folder / f"batch-{batch_id:09d}.parquet"
            )
            batch_table.write(transform(batch_df, scratch))

    def read_output() -> DataFrame:
        batch_tables = (
            Versions(output_folder / name) for name, _ in output_folder.entries()
        )
        if committed_versions := [
            table.current() for table in batch_tables if table.exists()
        ]:
            return PARQUET.read(spark, committed_versions)
        return transform(empty_dataframe(spark, df.schema), run_folder(spark, "batch"))

    return StreamJob(df.writeStream.foreachBatch(process_batch), folder, read_output)


def read_or_empty(table: VersionedTable, schema: StructType | str) -> DataFrame:
    return table.read() if table.exists() else empty_dataframe(table.spark, schema)
