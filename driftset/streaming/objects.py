"""Streaming jobs that process new catalogue objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from driftset.operators.grouping import build_class_lookup
from driftset.operators.inventory import class_inventory, sort_by_lineage
from driftset.operators.objects import validated
from driftset.operators.taxonomy import build_lineage_lookup
from driftset.sources.folders import Folder
from driftset.sources.versions import VersionedTable
from driftset.streaming.sinks import StreamJob, append_sink, read_or_empty


def extraction_job(
    objects: DataFrame,
    sheet: DataFrame,
    taxonomy: DataFrame,
    folder: Folder,
    level: str = "level1",
) -> StreamJob:
    """Build a stateless job that appends validated objects with their lineage and class, if any."""
    with_lineage = build_lineage_lookup(taxonomy).join_to(validated(objects))
    with_class = build_class_lookup(sheet, level).join_to(with_lineage)
    return append_sink(
        with_class.select(
            "objid", "project_id", "txo_id", "img_file_name", "lineage", "taxon"
        ),
        folder,
    )


def class_inventory_job(
    objects: DataFrame,
    sheet: DataFrame,
    taxonomy: DataFrame,
    folder: Folder,
    level: str = "level1",
) -> StreamJob:
    """Maintain a table of each class's object count and lineage.

    The state is one count per taxon, and the inventory is recomputed from it after every
    micro-batch. A late-arriving member can therefore shorten its class's lineage, and restarting
    the job with an edited sheet regroups all existing counts.
    """
    class_lookup = build_class_lookup(sheet, level)
    lineage_lookup = build_lineage_lookup(taxonomy)
    table = VersionedTable(objects.sparkSession, folder / "inventory.parquet")

    def process_batch(counts_df: DataFrame, _batch_id: int) -> None:
        # State is committed as the batch is consumed, so force a full scan that joins might skip.
        counts_df.persist().count()
        members = counts_df.join(class_lookup.rows, "txo_id").join(
            lineage_lookup.rows, "txo_id", "left"
        )
        table.write(
            sort_by_lineage(class_inventory(members)).select("taxon", "lineage", "n")
        )
        counts_df.unpersist()

    taxon_counts = validated(objects).groupBy("txo_id").agg(count("*").alias("n"))
    return StreamJob(
        taxon_counts.writeStream.outputMode("complete").foreachBatch(process_batch),
        folder,
        lambda: read_or_empty(table, "taxon string, lineage string, n bigint"),
    )
