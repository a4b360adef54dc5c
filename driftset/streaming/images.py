"""Streaming jobs that process new files in the vault."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftset.functions.paths import original_path
from driftset.operators.joins import semi_join, union_by_name
from driftset.operators.objects import validated
from driftset.plans.fetch import copy_originals
from driftset.plans.originals import measure_files
from driftset.settings import ImageSettings
from driftset.sources.folders import Folder
from driftset.sources.vault import TableVault, file_positions
from driftset.sources.versions import KeyedTable
from driftset.streaming.sinks import StreamJob, foreach_batch_sink, read_or_empty

_ORIGINALS_SCHEMA = (
    "objid bigint, img_file_name string, source string, length bigint, sha256 string"
)


def measure_images_job(
    files: DataFrame, folder: Folder, settings: ImageSettings = ImageSettings()
) -> StreamJob:
    """Build a stateless job that appends each new file's shape features, or its ``error``."""
    return foreach_batch_sink(
        files.select("path", "content"),
        lambda batch_df, scratch: measure_files(batch_df, settings, scratch=scratch),
        folder,
    )


def fetch_originals_job(
    objects: DataFrame, files: DataFrame, folder: Folder
) -> StreamJob:
    """Copy each validated object's original to ``folder`` once both object and file have arrived.

    The delay between the two is unbounded, so a stream-stream join could never evict a file and
    would hold the whole vault in state. This job maintains two narrow tables instead: the position
    of each received file, and each object with its stored file or still pending. Each micro-batch
    joins new files to pending objects and new objects to known files, and upserts only those rows.

    Args:
        files: A stream over the vault's Parquet files, with ``path`` and ``content``.
    """
    spark = objects.sparkSession
    file_index = KeyedTable(spark, folder / "arrived.parquet", ["img_file_name"])
    originals = KeyedTable(spark, folder / "originals.parquet", ["objid"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_files = batch_df.filter("part is not null").drop("objid")
        file_index.upsert(new_files)
        candidate_dfs = [batch_df.filter("part is null")]
        if originals.exists():
            pending_df = originals.read().filter("length is null")
            candidate_dfs.append(semi_join(pending_df, new_files, file_index.keys))
        to_fetch_df = (
            union_by_name(candidate_dfs).select("objid", "img_file_name").distinct()
        )
        vault = TableVault(semi_join(file_index.read(), to_fetch_df, file_index.keys))
        copied_df = copy_originals(
            to_fetch_df.withColumn("source", original_path()), vault, folder
        )
        originals.upsert(copied_df.select(StructType.fromDDL(_ORIGINALS_SCHEMA).names))

    def read_output() -> DataFrame:
        stored_df = read_or_empty(originals, _ORIGINALS_SCHEMA).filter(
            "length is not null"
        )
        return stored_df.drop("img_file_name")

    file_refs = (
        validated(objects)
        .filter("img_file_name is not null")
        .select("objid", "img_file_name")
    )
    combined_stream = union_by_name([file_refs, file_positions(files)])
    return StreamJob(
        combined_stream.writeStream.foreachBatch(process_batch), folder, read_output
    )
