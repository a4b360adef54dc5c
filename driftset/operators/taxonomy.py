"""Taxonomy tree operations: lineages, count rollups and suggested class groupings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    size,
    try_element_at,
    when,
    zeroifnull,
)

from driftset.functions.lineage import lineage_prefixes, lineage_path, to_root_first
from driftset.operators.joins import LookupTable, join_salted
from driftset.runtime import checkpoint, materialise


def build_lineages(taxonomy: DataFrame) -> DataFrame:
    """Return the ``lineage`` path and ``depth`` of each taxon."""
    names = to_root_first("ancestors")
    return taxonomy.select(
        "txo_id", lineage_path(names).alias("lineage"), size(names).alias("depth")
    )


def build_lineage_lookup(taxonomy: DataFrame) -> LookupTable:
    """Build a lookup table from ``txo_id`` to ``lineage``. Unknown taxa resolve to null."""
    return LookupTable(build_lineages(taxonomy).drop("depth"), ["txo_id"])


def taxon_lineages(objects_df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the lineage of each taxon the objects reference, null if it is not in the taxonomy."""
    taxon_ids_df = objects_df.select("txo_id").dropna().distinct()
    return taxon_ids_df.join(build_lineages(taxonomy), "txo_id", "left")


def taxon_counts(
    objects_df: DataFrame, taxonomy: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the object count ``n`` and ``lineage``, grouped by taxon and ``group_cols``.

    Most reports only need this small aggregate. Aggregating before the join avoids skew: a
    dominant taxon is partially aggregated in each task instead of being shuffled to one partition.
    """
    counts_df = objects_df.groupBy("txo_id", *group_cols).agg(count("*").alias("n"))
    return counts_df.join(build_lineages(taxonomy).drop("depth"), "txo_id", "left")


def lineage_rollup(counts_df: DataFrame) -> DataFrame:
    """Roll up :func:`taxon_counts` into direct and subtree object counts for every tree node."""
    nodes_df = counts_df.select(
        "*", posexplode(lineage_prefixes("lineage")).alias("index", "node")
    )
    return nodes_df.groupBy("node", expr("index + 1 as depth")).agg(
        expr("sum(if(node = lineage, n, 0))").alias("n_own"),
        F.sum("n").alias("n_total"),
        count("*").alias("n_taxa"),
    )


def suggest_grouping(
    counts_df: DataFrame, min_size: int = 7, max_groups: int = 100
) -> DataFrame:
    """Merge rare taxa from :func:`taxon_counts` into ancestors until each group is large enough.

    A node becomes a group if its subtree, excluding descendant groups, holds at least ``min_size``
    objects and at least ``1 / max_groups`` of the total. Remaining objects are assigned to the root.

    Only nodes whose subtree total meets that threshold can qualify. There are at most
    ``max_groups`` of them per depth, regardless of tree size, so they are collected and resolved
    on the driver in one pass instead of with a shuffle per depth.
    """
    counts_df = checkpoint(counts_df.filter("lineage is not null"))
    n_objects = counts_df.agg(zeroifnull(F.sum("n"))).first()[0]
    threshold = max(min_size, -(-n_objects // max_groups))
    candidates = (
        lineage_rollup(counts_df)
        .filter(f"n_total >= {threshold} and node != '/'")
        .collect()
    )

    group_sizes: dict[str, int] = {}
    for row in sorted(candidates, key=lambda candidate: -candidate.depth):
        n_assigned = sum(
            n for group, n in group_sizes.items() if group.startswith(row.node + "/")
        )
        if row.n_total - n_assigned >= threshold:
            group_sizes[row.node] = row.n_total - n_assigned
    group_sizes["/"] = n_objects - sum(group_sizes.values())

    size_map = map_from_arrays(lit(list(group_sizes)), lit(list(group_sizes.values())))
    ancestor_groups = F.filter(
        lineage_prefixes("lineage"), lambda node: node.isin(*group_sizes)
    )
    group = coalesce(try_element_at(ancestor_groups, lit(-1)), lit("/"))
    grouped_df = counts_df.select("txo_id", "n", group.alias("group_lineage"))
    return grouped_df.withColumn(
        "group_size", size_map[col("group_lineage")].cast("bigint")
    )


def resolve_linked_taxa(
    links_df: DataFrame, taxonomy: DataFrame, salt_above: int = 50_000
) -> DataFrame:
    """Build lineages for taxa defined only by ``parent_id``, following chains of any depth.

    ``outcome`` records how each chain ends: ``anchored`` in the taxonomy, at a new ``root``,
    ``dangling`` at an unknown id, or ``cycle`` if it never terminates.

    Uses pointer jumping: each iteration joins every unresolved walk to the walk starting at its
    current endpoint, doubling its length, so a chain of d links takes about log2(d) iterations.
    While a terminating chain is unresolved, at least one of its walks resolves per iteration. Once
    an iteration makes no progress, all remaining walks are cycles.

    Args:
        salt_above: Use a salted join when more than this many walks are unresolved. Walks converge
            on common ancestors, which skews the join key.
    """
    anchors_df = taxonomy.select(
        col("txo_id").alias("parent_id"), to_root_first("ancestors").alias("above")
    )
    initial_df = LookupTable(anchors_df, ["parent_id"]).join_to(
        links_df, spread_by="txo_id"
    )
    walks_df, n_unresolved = _materialize_walks(
        initial_df.selectExpr(
            "txo_id",
            "case when parent_id is null then 'root' when above is not null then 'anchored' end"
            " as outcome",
            "parent_id as reached",
            "txo_id as lowest_id",
            "array_append(coalesce(above, array()), name) as names",
        )
    )
    resolved_dfs: list[DataFrame] = []
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        all_walks_df = reduce(DataFrame.union, resolved_dfs, walks_df)
        resolved_dfs.append(walks_df.filter("outcome is not null"))
        extended_df = _pointer_jump(
            walks_df.filter("outcome is null"), all_walks_df, n_unresolved > salt_above
        )
        prev_n_unresolved, (walks_df, n_unresolved) = n_unresolved, _materialize_walks(
            extended_df
        )

    names = when(col("outcome").isin("anchored", "root"), col("names"))
    return reduce(DataFrame.union, resolved_dfs, walks_df).select(
        "txo_id",
        expr("coalesce(outcome, 'cycle') as outcome"),
        expr("if(outcome = 'anchored', reached, null) as anchor_id"),
        lineage_path(names).alias("lineage"),
        array_size(names).alias("depth"),
    )


def _pointer_jump(
    walks_df: DataFrame, all_walks_df: DataFrame, use_salting: bool
) -> DataFrame:
    """Extend each walk with the walk that starts at its ``reached`` taxon.

    If both halves have the same ``lowest_id``, they visited the same taxon. This detects short
    cycles early, before their ``names`` arrays grow large.
    """
    next_walks_df = all_walks_df.selectExpr("txo_id as reached", "struct(*) as ahead")
    if use_salting:
        joined_df = join_salted(
            walks_df, next_walks_df, ["reached"], spread_by="txo_id"
        )
    else:
        joined_df = walks_df.join(next_walks_df, "reached", "left")
    return joined_df.selectExpr(
        "txo_id",
        "case when ahead is null then 'dangling' when ahead.lowest_id = lowest_id then 'cycle'"
        " else ahead.outcome end as outcome",
        "ahead.reached",
        "least(ahead.lowest_id, lowest_id) as lowest_id",
        "concat(ahead.names, names) as names",
    )


def _materialize_walks(walks_df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialise(
        walks_df.observe(observation, expr("count_if(outcome is null) as n"))
    )
    return materialized_df, observation.get["n"]
