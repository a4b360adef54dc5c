"""Streaming jobs that process the label change feed.

Changes can arrive arbitrarily late and be delivered more than once, so there is no watermark. Each
micro-batch is deduplicated with a partial aggregate, which limits skew by collapsing repeats of a
change within each task, and is then anti-joined against a table of previously seen change ids.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from driftset.operators.changes import VERSION_COLUMNS
from driftset.operators.grouping import build_class_lookup
from driftset.operators.joins import semi_join
from driftset.operators.objects import VALIDATED, validated
from driftset.runtime import empty_dataframe
from driftset.sources.folders import Folder
from driftset.sources.versions import KeyedTable
from driftset.streaming.sinks import StreamJob


def _running_totals_job(
    changes: DataFrame,
    folder: Folder,
    keys: Sequence[str],
    compute_deltas: Callable[[DataFrame], DataFrame],
    merge: Mapping[str, Callable[[str], Column]],
    shown: Sequence[str],
) -> StreamJob:
    """Maintain totals per key, counting each change exactly once and upserting only affected keys.

    Each total stores the id of the batch that last wrote it, and change ids are recorded only after
    the totals. Replaying a batch after a failure therefore neither double-counts nor loses changes.

    Args:
        compute_deltas: Maps changes to rows with the ``keys`` columns and the columns in ``merge``.
        merge: The aggregate function for each value column.
    """
    spark = changes.sparkSession
    totals = KeyedTable(spark, folder / "rows.parquet", keys)
    seen_ids = KeyedTable(spark, folder / "seen.parquet", ["change_id"])
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in merge.items()]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if seen_ids.exists():
            new_df = new_df.join(
                semi_join(seen_ids.read(), new_df, seen_ids.keys),
                seen_ids.keys,
                "left_anti",
            )
        deltas_df = compute_deltas(new_df)
        stored_df = totals.read() if totals.exists() else None
        if stored_df is None or stored_df.filter(col("batch") == batch_id).isEmpty():
            if stored_df is not None:
                deltas_df = deltas_df.unionByName(
                    semi_join(stored_df, deltas_df, keys).drop("batch")
                )
            updated_df = deltas_df.groupBy(*keys).agg(*agg_exprs)
            totals.upsert(updated_df.withColumn("batch", lit(batch_id).cast("bigint")))
        seen_ids.upsert(new_df.select(seen_ids.keys))

    def read_output() -> DataFrame:
        stored_df = (
            totals.read()
            if totals.exists()
            else compute_deltas(empty_dataframe(spark, changes.schema))
        )
        return stored_df.select(*keys, *shown)

    return StreamJob(
        changes.writeStream.foreachBatch(process_batch), folder, read_output
    )


def current_labels_job(
    changes: DataFrame, sheet: DataFrame, folder: Folder, level: str = "level1"
) -> StreamJob:
    """Maintain each object's latest label, its class if validated, and its change count."""
    class_lookup = build_class_lookup(sheet, level)
    version_sql = ", ".join(VERSION_COLUMNS)
    taxon_sql = f"if(status = '{VALIDATED}', taxon, null) as taxon"

    def compute_label_deltas(new_df: DataFrame) -> DataFrame:
        return class_lookup.join_to(new_df, spread_by="change_id").selectExpr(
            "objid",
            f"struct({version_sql}, status, txo_id, {taxon_sql}) as last",
            "1L as n_changes",
        )

    return _running_totals_job(
        changes.select("objid", *VERSION_COLUMNS, "status", "txo_id"),
        folder,
        ["objid"],
        compute_label_deltas,
        merge={"last": F.max, "n_changes": F.sum},
        shown=[
            "last.change_id",
            "last.status",
            "last.txo_id",
            "last.taxon",
            "n_changes",
        ],
    )


def daily_validations_job(
    changes: DataFrame, sheet: DataFrame, folder: Folder, level: str = "level1"
) -> StreamJob:
    """Count validations by event date (UTC) and class.

    ``n_late`` counts those that arrived more than an hour late. They update their event date's row.
    """
    class_lookup = build_class_lookup(sheet, level)

    def compute_count_deltas(new_df: DataFrame) -> DataFrame:
        return class_lookup.join_to(new_df, "inner", spread_by="change_id").selectExpr(
            "cast(changed_at as date) as day",
            "taxon",
            "1L as n",
            "bigint(received_at > changed_at + interval 1 hour) as n_late",
        )

    return _running_totals_job(
        validated(changes).select(*VERSION_COLUMNS, "received_at", "txo_id"),
        folder,
        ["day", "taxon"],
        compute_count_deltas,
        merge={"n": F.sum, "n_late": F.sum},
        shown=["n", "n_late"],
    )
