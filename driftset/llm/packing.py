"""Pack document pieces into training sequences with minimal padding.

Packing is planned on the driver from the length histogram, which has at most ``window`` entries.
The plan maps the n-th piece of each length to a position, so each piece can look up its sequence
by its rank within that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
)

from driftset.llm.packing_plan import Layout, plan_layouts
from driftset.llm.steps import materialize
from driftset.llm.tokens import ID_BYTES
from driftset.runtime import task_count

_SHARDS_PER_TASK = 4


def pack_pieces(
    pieces_df: DataFrame, window: int = 4096, max_depth: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces of equal length are ordered by a hash of ``doc_id`` and ``start``, so the result does
    not depend on input order. Duplicate rows each get their own position. All input columns are
    preserved, except that the two new columns overwrite any of the same name. Empty input yields
    no sequences. Sequence ids are assigned layout by layout, so shuffle them before training.

    Args:
        pieces_df: Rows with ``doc_id``, ``start`` and a ``length`` from 1 to ``window``.
    """
    spark = pieces_df.sparkSession
    piece_struct = struct("*").alias("piece")
    nested_df = pieces_df.drop("sequence_id", "offset").select(piece_struct)
    indexed_df = materialize(
        nested_df.withColumn("number", monotonically_increasing_id())
    )
    lengths_df = indexed_df.selectExpr(
        "number",
        "bigint(piece.length) as length",
        "xxhash64(piece.doc_id, piece.start) as draw",
    )
    histogram = dict(lengths_df.groupBy("length").count().take(window + 1))
    slots_df = _create_broadcast_table(
        spark,
        _expand_layout_slots(plan_layouts(histogram, window, max_depth)),
        "length first_rank end_rank per_sequence first_sequence first_offset",
    )
    positions_df = (
        _rank_within_length(lengths_df, histogram)
        .join(slots_df, "length")
        .filter("first_rank <= rank and rank < end_rank")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length as offset",
        )
    )
    return indexed_df.join(positions_df, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences.

    Each sequence is padded to ``window`` tokens, unless its length is a power of two.

    Returns:
        ``sequence_id``, ``tokens`` (the count before padding), ``ids``, and ``pieces``: each
        piece's ``offset``, ``length``, ``doc_id`` and ``start``, used to build attention masks.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids")))["ids"].alias("parts"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "start"))).alias(
            "pieces"
        ),
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    num_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(window) * ID_BYTES
    )
    padded_ids = rpad(
        ids, num_bytes.cast("int"), lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences_df.select(
        "sequence_id", "tokens", padded_ids.alias("ids"), "pieces"
    )


def _expand_layout_slots(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each piece length in each layout."""
    next_rank, sequence_id = Counter(), 0
    for pieces, repeats in layouts:
        offset = 0
        for length, count in pieces.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(
    lengths_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Rank the pieces of each length from 0, sharding frequent lengths to avoid skew.

    There is at most one shard per distinct length plus a few per task, regardless of row count.
    """
    spark = lengths_df.sparkSession
    rows_per_shard = 1 + sum(histogram.values()) // (
        _SHARDS_PER_TASK * task_count(spark)
    )
    shard_counts = (
        (length, 1 + count // rows_per_shard) for length, count in histogram.items()
    )
    sharded_df = lengths_df.join(
        _create_broadcast_table(spark, shard_counts, "length shards"), "length"
    )
    # Range-partition on the hash (`draw`) so that ranks do not depend on the number of shards.
    sharded_df = sharded_df.withColumn(
        "shard", expr("shiftright(shiftright(draw, 32) * shards, 32)")
    )

    shard_offsets, running_counts = [], Counter()
    for length, shard, count in sorted(
        sharded_df.groupBy("length", "shard").count().collect()
    ):
        shard_offsets.append((length, shard, running_counts[length]))
        running_counts[length] += count
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw", "number")
    )
    sharded_df = sharded_df.join(
        _create_broadcast_table(spark, shard_offsets, "length shard before"),
        ["length", "shard"],
    )
    return sharded_df.select(
        "number", "length", (col("before") + rank_in_shard - 1).alias("rank")
    )


def _create_broadcast_table(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], column_names: str
) -> DataFrame:
    """Create a broadcast table of int64 columns for plan data, whose size the window bounds."""
    schema = pa.schema((name, pa.int64()) for name in column_names.split())
    table = pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))
    return broadcast(spark.createDataFrame(table))
