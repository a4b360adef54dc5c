"""Plan sequence packing from a length histogram: which lengths to combine, and how often.

Implements the non-negative least squares (NNLS) packing of Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its cost depends on window size, not corpus size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many buckets for the solver, which wastes 0.3% of a window.
_NUM_LENGTH_BUCKETS = 512


class Layout(NamedTuple):
    """A packing pattern for ``repeats`` sequences, with ``pieces[length]`` pieces per length."""

    pieces: Counter
    repeats: int


class RemainingPieces:
    """Tracks unassigned pieces: ``counts`` per length and the remaining ``lengths``, ascending."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, capacity: int, reserved: Counter) -> int:
        """Return the longest length up to ``capacity`` that is not fully ``reserved``, or 0."""
        for i in reversed(range(bisect_right(self.lengths, capacity))):
            if self.counts[self.lengths[i]] > reserved[self.lengths[i]]:
                return self.lengths[i]
        return 0

    def take(self, pieces: Counter, window: int, max_repeats: float = np.inf) -> Layout:
        """Fill a layout with the longest pieces that fit and allocate it as often as possible."""
        capacity = window - sum(length * count for length, count in pieces.items())
        while length := self.longest(capacity, pieces):
            count = min(self.counts[length] - pieces[length], capacity // length)
            pieces[length] += count
            capacity -= length * count
        repeats = min(
            max_repeats,
            *(self.counts[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self.lengths.remove(length)
        return Layout(pieces, repeats)


def plan_layouts(
    histogram: Mapping[int, int], window: int, max_depth: int = 3
) -> list[Layout]:
    """Assign every piece in the histogram to a sequence of at most ``window`` tokens.

    The first plan is solved against the full histogram. Least squares can pair all complementary
    pieces with one dominant length whose surplus could be packed on its own, so a second plan
    clips such surpluses and leaves them to the greedy pass. The second plan is used only if it
    needs fewer sequences.

    Args:
        max_depth: Maximum number of pieces per combination considered by the solver. Leftover
            pieces, mostly short ones, are packed greedily with no depth limit.
    """
    if not all(1 <= (length or 0) <= window for length in histogram):
        raise ValueError(f"every piece must have between 1 and {window} tokens")
    plans = []
    for clip in (False, True):
        remaining = RemainingPieces(histogram)
        plans.append(
            [
                *solve_nnls_layouts(remaining, window, max_depth, clip),
                *build_greedy_layouts(remaining, window),
            ]
        )
    return min(plans, key=lambda plan: sum(layout.repeats for layout in plan))


def integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into ``num_parts`` descending parts, padded with zeros."""
    if total == 0:
        yield (0,) * num_parts
    elif num_parts:
        for part in range(min(total, max_part), (total - 1) // num_parts, -1):
            for rest in integer_partitions(total - part, num_parts - 1, part):
                yield part, *rest


def solve_nnls_layouts(
    remaining: RemainingPieces, window: int, max_depth: int, clip: bool = False
) -> Iterator[Layout]:
    """Yield the depth-limited combinations that best fit ``remaining``, consuming their pieces.

    Args:
        clip: Cap each length bucket's demand at three times the mean of the non-empty buckets.
    """
    bucket_width = -(-window // _NUM_LENGTH_BUCKETS)
    num_buckets = window // bucket_width
    demand = np.zeros(num_buckets + 1)
    for length, count in remaining.counts.items():
        demand[min(-(-length // bucket_width), num_buckets)] += count
    if clip:
        demand = np.minimum(demand, 3 * demand.sum() / max(np.count_nonzero(demand), 1))

    patterns = np.array(list(integer_partitions(num_buckets, max_depth, num_buckets)))
    patterns = patterns[((patterns == 0) | (demand[patterns] > 0)).all(axis=1)]
    # Weight residuals by token count: short pieces are cheap to leave to the greedy pass.
    repeats = np.rint(
        non_negative_least_squares(
            patterns, demand, np.arange(num_buckets + 1) / num_buckets
        )
    )

    # The solution may need more pieces than exist. Patterns are ordered longest piece first, so the
    # hardest pieces to place are matched first, and other lengths substitute for exhausted ones.
    for pattern, pending_repeats in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].astype(int).tolist()
    ):
        while pending_repeats:
            pieces = Counter()
            for bucket in filter(None, pattern):
                if (length := remaining.longest(bucket * bucket_width, pieces)) <= (
                    bucket - 1
                ) * bucket_width:
                    break
                pieces[length] += 1
            if not pieces:
                break
            layout = remaining.take(pieces, window, pending_repeats)
            pending_repeats -= layout.repeats
            yield layout


def build_greedy_layouts(remaining: RemainingPieces, window: int) -> Iterator[Layout]:
    """Pack all ``remaining`` pieces greedily, always adding the longest piece that fits."""
    while remaining.lengths:
        yield remaining.take(Counter(), window)


def non_negative_least_squares(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the repeat counts x >= 0 per pattern that minimise ``|weights * (A x - demand)|``.

    ``A`` counts the occurrences of each bucket in each pattern. Uses the Lawson-Hanson active-set
    method, which selects no more patterns than there are buckets, so rounding error stays small.
    """
    num_buckets = len(demand)
    squared_weights = weights**2
    rhs = (squared_weights * demand)[patterns].sum(axis=1)
    active = np.empty(0, int)
    coefs = np.empty(0)
    gram = np.empty((0, 0))
    for _ in range(3 * num_buckets * bool(len(patterns))):
        supply = np.bincount(
            patterns[active].ravel(), coefs.repeat(patterns.shape[1]), num_buckets
        )
        neg_gradient = (squared_weights * (demand - supply))[patterns].sum(axis=1)
        neg_gradient[active] = 0
        best = neg_gradient.argmax()
        if neg_gradient[best] <= 1e-9 * rhs.max():
            break
        active = np.append(active, best)
        coefs = np.append(coefs, 0.0)
        gram_row = (
            squared_weights * np.bincount(patterns[best], minlength=num_buckets)
        )[patterns[active]].sum(axis=1)
        gram = np.block([[gram, gram_row[:-1, None]], [gram_row]])
        while ((unconstrained := np.linalg.solve(gram, rhs[active])) < 0).any():
            # Step towards the unconstrained solution until a coefficient hits zero, then drop it.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coefs[infeasible] / (
                coefs[infeasible] - unconstrained[infeasible]
            )
            coefs = coefs + step_sizes.min() * (unconstrained - coefs)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            coefs = coefs[keep_mask]
            gram = gram[np.ix_(keep_mask, keep_mask)]
        coefs = unconstrained
    return np.bincount(active, coefs, len(patterns))
