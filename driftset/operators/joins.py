"""Skew-tolerant joins for data dominated by a single taxon, sample or file name."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, when
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from driftset.functions.cells import identifier
from driftset.runtime import materialise, task_count

# Session config key for the broadcast threshold in bytes, and its default.
BROADCAST_BYTES_KEY = "spark.driftset.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
# Per-row hash table overhead, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48
# Lookup tables up to this many rows are collected to the driver instead of being materialised.
_MAX_LOCAL_ROWS = 16_384
# Keys with at most this many rows are not worth salting.
_HOT_KEY_MIN_ROWS = 1_000
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
# Streaming joins salt every key, so each salt adds a full copy of the right side.
_STREAM_SALTS = 16


def _get_broadcast_threshold(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes when broadcast."""
    terms = [f"{_ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            terms.append(
                f"coalesce(octet_length(cast({identifier(field.name)} as string)), 0)"
            )
    return expr(" + ".join(terms))


def _fits_broadcast(table: DataFrame) -> bool:
    return (
        table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
    ) <= _get_broadcast_threshold(table)


def _to_local_if_small(table: DataFrame) -> DataFrame | None:
    """Return the table as a local relation, or ``None`` if it has too many or oversized rows.

    Oversized rows are nulled out on the executors, so the collected data stays within the
    broadcast threshold.
    """
    row_fits = (
        _estimate_row_bytes(table) <= _get_broadcast_threshold(table) // _MAX_LOCAL_ROWS
    )
    masked_cols = (
        when(row_fits, col(identifier(name))).alias(name) for name in table.columns
    )
    head = (
        table.select(when(row_fits, True), *masked_cols)
        .limit(_MAX_LOCAL_ROWS + 1)
        .toArrow()
    )
    if len(head) > _MAX_LOCAL_ROWS or head.column(0).null_count:
        return None
    return table.sparkSession.createDataFrame(head.remove_column(0), table.schema)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise a table and add a broadcast hint if it is within the broadcast threshold."""
    materialised = materialise(table)
    return broadcast(materialised) if _fits_broadcast(materialised) else materialised


class LookupTable:
    """A table with one row per key, materialised and sized once for joins to large DataFrames.

    A table within the broadcast threshold is broadcast, so the large side is not shuffled. A
    larger table is first filtered to the keys in use, since a project uses only a few of all known
    taxa. If it still exceeds the threshold, the join falls back to :func:`join_salted`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        local_df = _to_local_if_small(table)
        self.rows = materialise(table) if local_df is None else local_df
        self._is_small = local_df is not None or _fits_broadcast(self.rows)

    def join_to(
        self, df: DataFrame, how: str = "left", spread_by: str = "objid"
    ) -> DataFrame:
        table, is_small = self.rows, self._is_small
        if not is_small and not df.isStreaming:
            used_keys = df.select(self.keys).distinct()
            table = materialise(table.join(used_keys, self.keys, "left_semi"))
            is_small = _fits_broadcast(table)
        if is_small:
            return df.join(broadcast(table), self.keys, how)
        return join_salted(df, table, self.keys, how, spread_by)

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows ahead of expensive work, but only if no shuffle is needed."""
        if not self._is_small:
            return df
        return df.join(broadcast(self.rows), self.keys, "left_semi")


def semi_join(table: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to the keys in ``filter_df``, avoiding a shuffle if there are few."""
    lookup = LookupTable(filter_df.select(*keys).distinct(), keys)
    return lookup.join_to(table, "left_semi", spread_by="struct(*)")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "objid",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join of ``left`` to a table of any size with few rows per key.

    The hot keys of ``left``, including null, are identified first. Their rows are salted by a hash
    of ``spread_by``, and only the matching rows of ``right`` are replicated for each salt. Up to
    one hot key per task is selected, so no remaining key exceeds one task's share of the rows.
    A stream cannot be counted in advance, so all of its keys get a small, fixed number of salts.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        counts: The precomputed ``count`` per key of ``left``, if available.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    if left.isStreaming:
        n_salts = f"{_STREAM_SALTS}L"
    else:
        n_salts = _salt_count_sql(
            left.groupBy(*keys).count() if counts is None else counts, keys
        )
    if n_salts is None:
        return left.join(right, list(keys), how)
    left = left.withColumn("_salt", expr(f"pmod(xxhash64({spread_by}), {n_salts})"))
    right = right.withColumn("_salt", expr(f"explode(sequence(0L, {n_salts} - 1))"))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _salt_count_sql(counts: DataFrame, keys: Sequence[str]) -> str | None:
    """Return SQL for the number of salts for a row's key, or ``None`` if there are no hot keys.

    Salts are allocated to hot keys in proportion to their row counts, within a factor of two. This
    limits right-side replication to a few copies per task in total, however many keys are hot.
    """
    n_tasks = task_count(counts.sparkSession)
    key_hash = "xxhash64({})".format(
        ", ".join(f"cast({key} as string)" for key in keys)
    )
    frequent_keys = counts.filter(col("count") > _HOT_KEY_MIN_ROWS).selectExpr(
        key_hash, "count"
    )
    hot_keys = frequent_keys.orderBy(desc("count")).take(n_tasks)
    n_hot_rows = sum(count for _, count in hot_keys)
    keys_by_salt_count = defaultdict(list)
    for key, count in hot_keys:
        shift = (n_hot_rows // count).bit_length() - 1
        keys_by_salt_count[max((_SALTS_PER_TASK * n_tasks) >> shift, 1)].append(
            f"{key}L"
        )
    cases = (
        f"when {key_hash} in ({', '.join(hashes)}) then {n}L"
        for n, hashes in keys_by_salt_count.items()
    )
    return f"(case {' '.join(cases)} else 1L end)" if hot_keys else None


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
