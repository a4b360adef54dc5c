"""Run-length encoded masks, which reduce connectivity analysis to a few small arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` over all pairs."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class Runs:
    """Half-open index ranges into a flattened mask, in row-major order."""

    starts: np.ndarray
    stops: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, mask: np.ndarray) -> Runs:
        """Run-length encode a mask. Its outermost rows and columns must be unset."""
        flat = mask.ravel()
        edges = np.flatnonzero(flat[1:] != flat[:-1]) + 1
        return cls(edges[::2], edges[1::2], mask.shape)

    def __getitem__(self, indices: np.ndarray) -> Runs:
        return Runs(self.starts[indices], self.stops[indices], self.shape)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    @cached_property
    def rows(self) -> np.ndarray:
        return self.starts // self.shape[1]

    @cached_property
    def columns(self) -> np.ndarray:
        return self.starts - self.rows * self.shape[1]

    def mask(self) -> np.ndarray:
        edges = np.column_stack([self.starts, self.stops]).ravel()
        spans = np.diff(edges, prepend=0, append=self.shape[0] * self.shape[1])
        return np.repeat((np.arange(len(spans)) & 1).astype(bool), spans).reshape(
            self.shape
        )

    def gaps(self) -> Runs:
        """Return the complement of the runs. A gap that reaches the margin wraps to the next row."""
        size = self.shape[0] * self.shape[1]
        return Runs(np.append(0, self.stops), np.append(self.starts, size), self.shape)

    def contacts(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run, return the first index and the count of adjacent runs in the row above."""
        first = np.searchsorted(self.stops, self.starts - self.shape[1], "left")
        return (
            first,
            np.searchsorted(self.starts, self.stops - self.shape[1], "right") - first,
        )

    def components(self) -> np.ndarray:
        """For each run, return the index of the first run of its 8-connected component."""
        first, count = self.contacts()
        root = np.where(count > 0, first, np.arange(len(first)))
        n_extra = np.maximum(count - 1, 0)
        lower = np.repeat(np.arange(len(first)), n_extra)
        upper = concat_ranges(first + 1, n_extra)
        while True:
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            is_unmerged = root[lower] != root[upper]
            if not is_unmerged.any():
                return root
            lower = root[lower[is_unmerged]]
            upper = root[upper[is_unmerged]]
            np.minimum.at(root, np.maximum(lower, upper), np.minimum(lower, upper))
