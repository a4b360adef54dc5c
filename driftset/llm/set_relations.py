"""Compute intersection sizes for sets that are delta-encoded against similar pivot sets.

Write each set as its pivot plus a signed delta: R = P + dR and S = Q + dS. Then

    |R & S| = P.Q + dR.Q + P.dS + dR.dS

Only the first term compares two full sets, and it is shared by all pairs with these two pivots.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from driftset.llm.hashing import find_in_sorted

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Bundle:
    """A group of sets stored as deltas from a common pivot set.

    Attributes:
        pivot: The pivot's shingles, sorted ascending.
        owners, shingles, signs: Parallel arrays with one entry per delta: the member index, the
            shingle, and 1 if the member adds it or -1 if the member removes it.
    """

    pivot: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    @classmethod
    def from_arrow(cls, pivot: pa.ListScalar, members: pa.ListScalar) -> Bundle:
        get_field = members.values.field
        deltas = pa.concat_arrays([get_field("added"), get_field("removed")])
        is_removed, member_indices = np.divmod(
            deltas.value_parent_indices().to_numpy(), len(members)
        )
        return cls(
            pivot.values.to_numpy(),
            *(get_field(name).to_numpy() for name in ("set_id", "size", "copies")),
            member_indices,
            deltas.flatten().to_numpy(),
            1 - 2 * is_removed,
        )

    def gains_on(self, other_pivot: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_pivot`` minus this pivot's overlap with it."""
        found, _ = find_in_sorted(self.shingles, other_pivot)
        return np.bincount(self.owners[found], self.signs[found], len(self.ids))

    def differences_at(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signed deltas as a member-by-shingle matrix; ``shingles`` must be sorted."""
        found, columns = find_in_sorted(self.shingles, shingles)
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        matrix[self.owners[found], columns] = self.signs[found]
        return matrix


def intersection_sizes(left: Bundle, right: Bundle) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right members."""
    pivot_overlap = float(find_in_sorted(left.pivot, right.pivot)[0].sum())
    overlaps = (
        pivot_overlap + left.gains_on(right.pivot)[:, None] + right.gains_on(left.pivot)
    )
    common_shingles = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(common_shingles), _SHINGLE_BATCH_SIZE):
        batch = common_shingles[start : start + _SHINGLE_BATCH_SIZE]
        overlaps += left.differences_at(batch) @ right.differences_at(batch).T
    return overlaps.astype(np.int64)


def build_adjacency_matrix(
    left: Bundle, right: Bundle, threshold: Fraction
) -> np.ndarray:
    """Return a mask of pairs with Jaccard similarity >= ``threshold``, excluding self-pairs."""
    intersection = intersection_sizes(left, right)
    union = left.sizes[:, None] + right.sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    return is_similar & (left.ids[:, None] != right.ids)


def spanning_forest_edges(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return a 2 x N array of at most one edge per set, preserving the connected components."""
    sentinel = np.iinfo(np.int64).max
    left_roots = left_ids
    while True:
        right_roots = np.minimum(
            right_ids, np.where(adjacency, left_roots[:, None], sentinel).min(0)
        )
        new_left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, sentinel).min(1)
        )
        if (new_left_roots == left_roots).all():
            edges = np.block([[left_ids, right_ids], [left_roots, right_roots]])
            return edges[:, edges[0] != edges[1]]
        left_roots = new_left_roots
