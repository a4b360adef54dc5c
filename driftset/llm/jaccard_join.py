"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

This is a prefix-filter join with the two skipping techniques from Wang et al., "Leveraging Set
Relations in Exact Set Similarity Join" (2017):

1. Identical sets are deduplicated, and sets with too many unique shingles to match are pruned.
2. The remaining sets order their shingles by ascending frequency. Two sets can only match if their
   first few shingles, their prefixes, overlap.
3. Each set is compared with one *pivot*, the most typical set that shares a prefix shingle with it,
   and is then delta-encoded against it. Sets with the same pivot form bundles of bounded size.
4. *Index skipping.* Each shingle's posting list is split into blocks by set size and position. A
   probe skips a block if even the block's first position leaves too little overlap for a match.
5. *Answer skipping.* The overlaps between two bundles' members are derived from the overlap of
   their pivots; see :mod:`driftset.llm.set_relations`.

Sets that match the same pivot are already connected and are never compared with each other, so the
cost of a large near-duplicate cluster is linear in its size. Nothing is sampled or capped.
Shingles and sets are identified by 64-bit hashes, so collisions are the only source of error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    log,
    row_number,
    struct,
)
from xxhash import xxh3_64_digest

from driftset.batches import map_batches
from driftset.llm.components import connected_components
from driftset.llm.hashing import distinct, hash_ngrams, hash_words
from driftset.llm.set_relations import (
    Bundle,
    build_adjacency_matrix,
    spanning_forest_edges,
)
from driftset.llm.steps import map_rows, row_key, materialize, text_bytes
from driftset.operators.joins import join_salted, broadcast_if_small
from driftset.runtime import repartition_if_small, run_folder

_SHINGLE_SET_SCHEMA = (
    "doc_id long, row long, set_id long, size long, shingles array<long>"
)
# The prefilter inspects this multiple of the fraction of shingles in which a match may differ.
_PREFILTER_MARGIN = 1.6
_MAX_BUNDLE_SETS = 256
_MAX_BUNDLE_SHINGLES = 500_000
_BLOCK_POSITIONS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings that define when two texts are near-duplicates.

    A text's shingle set holds its distinct n-grams of ``words`` words, after ASCII lowercasing and
    splitting on ASCII whitespace. A shorter text is a single shingle. Two sets match if their
    Jaccard similarity is at least ``threshold``; an empty set matches nothing.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly on it is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text.lower().split())
        return distinct(
            hash_ngrams(word_hashes, max(min(self.words, len(word_hashes)), 1)).view(
                np.int64
            )
        )

    def enough(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether two sets sharing ``overlap`` shingles match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator}L >= ({size} + {other_size}) * {numerator}L"

    def enough_alone(self, overlap: str, size: str) -> str:
        """Return a SQL predicate for whether ``overlap`` shared shingles allow any match at all."""
        return self.enough(overlap, size, overlap)


def jaccard_components(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Returns one row per input row. A null or blank text forms its own component. Rows are matched on
    text only, so duplicate rows match each other. A row with a null id is clustered like any other,
    but a non-null id always takes precedence as the component id. Other columns are ignored, and
    empty input gives an empty result.

    Args:
        count_links: Also return ``n_links``, the number of other rows each row matches. Pairs are
            still not materialized, but runtime becomes quadratic in the size of a cluster.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    """
    components_df = _assign_components(documents, settings, count_links)
    columns = [
        "doc_id",
        "size as n_shingles",
        "if(size = 0, doc_id, first.doc_id) as component_id",
    ]
    if count_links:
        columns.append("if(size = 0, 0L, n_links) as n_links")
    return components_df.selectExpr(*columns)


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`jaccard_components`.

    All columns are preserved. Null and blank texts match nothing, so they are always kept.
    """
    components_df = _assign_components(documents, settings, count_links=False).filter(
        "size > 0"
    )
    counts_df = components_df.groupBy(
        "row", expr("row = first.row").alias("stays")
    ).count()
    duplicates_df = broadcast_if_small(
        counts_df.filter("not stays or count > 1").select("row", "stays")
    )
    join_key = row_key("doc_id", "text").alias("row")
    keyed_df = documents.select(join_key, struct("*").alias("document"))
    deduped_df = keyed_df.join(duplicates_df, "row", "left_anti")
    if not (repeated_keys_df := duplicates_df.filter("stays")).isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(repeated_keys_df, "row", "left_semi").dropDuplicates(["row"])
        )
    return deduped_df.select("document.*")


def _assign_components(
    documents: DataFrame, settings: SimilaritySettings, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_id``, ``row`` and ``size``, with its component's ``first`` row."""
    texts_df = repartition_if_small(documents.select("doc_id", "text")).select(
        col("doc_id").cast("long"), row_key("doc_id", "text").alias("row"), text_bytes()
    )
    share = min(_PREFILTER_MARGIN * (1 - settings.threshold), 1)
    with run_folder(documents.sparkSession, "shingles") as scratch_dir:
        partial_sets_df = materialize(
            map_rows(
                texts_df,
                partial(_build_shingle_sets, settings, share),
                _SHINGLE_SET_SCHEMA,
            ),
            scratch_dir,
        )
        rows_df = materialize(partial_sets_df.drop("shingles"))
        all_sets_df = _prefilter_sets(partial_sets_df, settings)

    candidate_keys_df = broadcast_if_small(
        all_sets_df.filter("may_match").select("first.row")
    )
    sets_df = map_rows(
        texts_df.join(candidate_keys_df, "row", "left_semi").select(texts_df.columns),
        partial(_build_shingle_sets, settings, 1),
        _SHINGLE_SET_SCHEMA,
    )
    sets_df = sets_df.select("set_id", "size", "shingles").dropDuplicates(["set_id"])
    sets_df = materialize(
        sets_df.join(all_sets_df.selectExpr("set_id", "count as copies"), "set_id")
    )

    prefixes_df = _build_prefix_index(sets_df, settings)
    bundles_df = _build_bundles(
        sets_df, _select_pivots(prefixes_df, settings), settings
    )
    members_df = bundles_df.selectExpr(
        "bundle", "clique", "explode(members.set_id) as set_id"
    )
    # Sets in a clique are already connected, so only compare them when counting links.
    probe_members_df = (
        members_df.withColumn("clique", lit(None).cast("long"))
        if count_links
        else members_df
    )
    verified_df = _verify_candidates(
        _find_candidate_pairs(prefixes_df, probe_members_df, settings),
        bundles_df,
        settings,
    )

    clique_edges_df = members_df.filter("clique is not null").select("set_id", "clique")
    roots_df = connected_components(
        clique_edges_df.union(verified_df.select("set_id", "reaches").dropna())
    )
    components_df = all_sets_df.join(roots_df.toDF("set_id", "root"), "set_id", "left")
    components_df = components_df.withColumn("root", coalesce("root", "set_id"))
    first_rows_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    components_df = components_df.select("set_id", "root", "count")
    sizes_df = roots_df.groupBy("root").count()
    components_df = join_salted(
        components_df, first_rows_df, ["root"], spread_by="set_id", counts=sizes_df
    )
    if count_links:
        match_counts_df = verified_df.groupBy("set_id").agg(
            F.sum("matches").alias("matches")
        )
        components_df = components_df.join(match_counts_df, "set_id", "left")
        components_df = components_df.withColumn(
            "n_links", expr("count - 1 + coalesce(matches, 0)")
        )
    return join_salted(
        rows_df, components_df, ["set_id"], spread_by="row", counts=all_sets_df
    )


def _build_shingle_sets(
    settings: SimilaritySettings, share: float, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each text's set, including only shingles in the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    for doc_id, key, text in rows:
        shingles = settings.shingles(text)
        set_id = int.from_bytes(xxh3_64_digest(shingles.tobytes()), signed=True)
        yield doc_id, key, set_id, len(shingles), shingles[shingles <= max_hash]


def _prefilter_sets(
    partial_sets_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the distinct sets with their row ``count``, ``first`` row and ``may_match`` flag.

    All sets cover the same hash range, so a shingle found in only one set is in no intersection.
    Most texts have so many unique shingles that the rest cannot reach the threshold.
    """
    shingle_owners_df = (
        partial_sets_df.select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    )
    unique_counts_df = (
        shingle_owners_df.filter("set_id = other")
        .groupBy("set_id")
        .agg(count("*").alias("own"))
    )
    first_row = F.min(struct(isnull("doc_id").alias("has_no_id"), "doc_id", "row"))
    sets_df = partial_sets_df.groupBy("set_id").agg(
        first("size").alias("size"), count("*").alias("count"), first_row.alias("first")
    )
    may_match = "size > 0 and " + settings.enough_alone(
        "size - coalesce(own, 0)", "size"
    )
    joined_df = sets_df.join(unique_counts_df, "set_id", "left")
    return materialize(
        joined_df.selectExpr("set_id", "count", "first", f"{may_match} as may_match")
    )


def _build_prefix_index(sets_df: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the shingles in each set's prefix that also occur in another set.

    ``rest`` is the suffix length from this shingle on, ordered rarest first: an upper bound on the
    overlap with any set whose first common shingle is this one. ``typical`` is high if the set's
    shingles occur in many sets.
    """
    postings_df = sets_df.select("set_id", explode("shingles").alias("shingle"))
    counts_df = materialize(postings_df.groupBy("shingle").count().filter("count > 1"))
    shared_df = join_salted(
        postings_df, counts_df, ["shingle"], "inner", "set_id", counts_df
    )
    rank_window = Window.partitionBy("set_id").orderBy(desc("count"), desc("shingle"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = shared_df.select(
        "shingle",
        "set_id",
        row_number().over(rank_window).alias("rest"),
        F.sum(log("count")).over(full_window).alias("typical"),
    )
    with_size_df = ranked_df.join(sets_df.select("set_id", "size"), "set_id")
    prefixes_df = with_size_df.filter(settings.enough_alone("rest", "size"))
    return materialize(prefixes_df.withColumn("typical", col("typical") / col("size")))


def _select_pivots(prefixes_df: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Pick each set's pivot: the most typical head of its posting lists, possibly the set itself."""
    head = F.max(struct("typical", "set_id", "size", "rest")).alias("head")
    heads_df = prefixes_df.groupBy("shingle").agg(head, count("*").alias("count"))
    heads_df = materialize(heads_df.filter("count > 1"))
    candidates_df = join_salted(
        prefixes_df, heads_df, ["shingle"], "inner", "set_id", heads_df
    )
    may_match = expr(settings.enough("least(rest, head.rest)", "size", "head.size"))
    best_pivot = F.max(struct(may_match, "head.typical", "head.set_id"))["set_id"]
    return materialize(
        candidates_df.groupBy("set_id", "size").agg(best_pivot.alias("pivot"))
    )


def _build_bundles(
    sets_df: DataFrame, pivots_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Delta-encode sets against their pivots, with a bounded number of sets per row.

    Either all members of a bundle match its pivot, whose id is then their ``clique``, or none do.
    A set that has little overlap with its pivot becomes its own pivot.
    """
    num_parts = greatest(
        count("*") / _MAX_BUNDLE_SETS, F.sum("size") / _MAX_BUNDLE_SHINGLES
    )
    pivot_counts_df = pivots_df.groupBy("pivot").agg(
        count("*").alias("count"), ceil(num_parts).alias("parts")
    )
    pivot_sets_df = pivot_counts_df.join(
        sets_df.selectExpr("set_id as pivot", "shingles as base"), "pivot"
    )
    assigned_df = sets_df.join(pivots_df.drop("size"), "set_id")
    deltas_df = join_salted(
        assigned_df, pivot_sets_df, ["pivot"], "inner", "set_id", pivot_counts_df
    ).selectExpr(
        "*",
        "array_except(shingles, base) as added",
        "array_except(base, shingles) as removed",
    )
    delta_expr = "struct(pivot, pmod(set_id, parts) as part, base, added, removed)"
    self_pivot_expr = (
        "struct(set_id as pivot, 0L as part, shingles as base, "
        "slice(added, 1, 0) as added, slice(removed, 1, 0) as removed)"
    )
    encoding_expr = f"inline(array(if(size(added) + size(removed) < size, {delta_expr}, {self_pivot_expr})))"
    matches_pivot = settings.enough("size - size(added)", "size", "size(base)")
    members_df = deltas_df.selectExpr(
        "set_id", "size", "copies", encoding_expr
    ).selectExpr(
        f"xxhash64(pivot, part, {matches_pivot}) as bundle",
        f"if({matches_pivot}, pivot, null) as clique",
        "base",
        "struct(set_id, size, copies, added, removed) as member",
    )
    return materialize(
        members_df.groupBy("bundle", "clique").agg(
            first("base").alias("base"), collect_list("member").alias("members")
        )
    )


def _find_candidate_pairs(
    prefixes_df: DataFrame, members_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the bundle pairs, ``left`` and ``right``, that may contain a new match.

    A bundle appears in a posting list once per member size, at the earliest position among those
    members. The larger set of a pair is the probe side, so the index only needs the entries that
    could match a set of their own size.
    """
    entries_df = prefixes_df.join(members_df, "set_id").groupBy(
        "shingle", "clique", "size", "bundle"
    )
    entries_df = materialize(entries_df.agg(F.max("rest").alias("rest")))
    block_expr = f"xxhash64(shingle, clique, size, (size - rest) div {_BLOCK_POSITIONS}) as block"
    index_df = entries_df.filter(settings.enough("rest", "size", "size")).selectExpr(
        "*", block_expr
    )
    blocks_df = index_df.groupBy("shingle", "block", "clique", "size").agg(
        F.max("rest")
    )
    blocks_df = blocks_df.toDF(
        "shingle", "block", "block_clique", "block_size", "block_rest"
    )

    def build_position_filter(rest_col: str) -> str:
        return settings.enough(f"least(rest, {rest_col})", "size", "block_size")

    probes_df = (
        join_salted(entries_df, blocks_df, ["shingle"], "inner", spread_by="bundle")
        .filter("block_size <= size and (clique = block_clique) is not true")
        .filter(build_position_filter("block_rest"))
    )
    postings_df = index_df.selectExpr(
        "block", "bundle as listed", "rest as listed_rest"
    )
    hits_df = probes_df.join(postings_df, "block").filter(
        build_position_filter("listed_rest")
    )
    pairs_df = hits_df.selectExpr(
        "least(bundle, listed) as left", "greatest(bundle, listed) as right"
    )
    return materialize(pairs_df.distinct())


def _verify_candidates(
    candidates_df: DataFrame, bundles_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return rows of ``set_id`` with a connected set (``reaches``) or a row count (``matches``)."""
    pairs_df = candidates_df
    for side, other_side in (("left", "right"), ("right", "left")):
        side_sets_df = bundles_df.selectExpr(
            f"bundle as {side}", f"struct(base, members) as {side}_sets"
        )
        pair_counts_df = candidates_df.groupBy(side).count()
        pairs_df = join_salted(
            pairs_df,
            side_sets_df,
            [side],
            "inner",
            spread_by=other_side,
            counts=pair_counts_df,
        )
    pairs_df = pairs_df.selectExpr("left = right", "left_sets", "right_sets")
    verify_batch = partial(_verify_bundle_pairs, settings.ratio)
    return materialize(
        map_batches(pairs_df, verify_batch, "set_id long, reaches long, matches long")
    )


def _verify_bundle_pairs(threshold: Fraction, batch: pa.RecordBatch) -> Iterator[dict]:
    edges, counts = [], []
    for is_self_pair, *sides in zip(*batch.columns):
        left, right = (
            Bundle.from_arrow(side["base"], side["members"]) for side in sides
        )
        adjacency = build_adjacency_matrix(left, right, threshold)
        if adjacency.any():
            edges.append(spanning_forest_edges(left.ids, right.ids, adjacency))
            counts.append([left.ids, adjacency @ right.copies])
            if not is_self_pair.as_py():
                counts.append([right.ids, left.copies @ adjacency])
    if edges:
        (src_ids, dst_ids), (set_ids, match_counts) = np.hstack(edges), np.hstack(
            counts
        )
        yield {"set_id": src_ids, "reaches": dst_ids, "matches": np.zeros_like(src_ids)}
        yield {
            "set_id": set_ids,
            "reaches": pa.nulls(len(set_ids)),
            "matches": match_counts,
        }
