"""Document fingerprints by locally consistent parsing.

A text is split into phrases and each phrase is hashed. The hashes are then parsed in the same way,
level by level, until a single root hash remains. Phrase boundaries come from deterministic coin
tossing (Cole and Vishkin, 1986; Mehlhorn, Sundar and Uhrig, 1997) and depend on only five symbols
to the left and one to the right. Identical passages therefore get the same interior phrases,
regardless of their offset.

A fingerprint is ``<root hash>:<smallest phrase hashes>``. The second part is a bottom-k sketch,
used to estimate the Jaccard similarity of two texts' phrase sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_union,
    arrays_zip,
    col,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    substring_index,
)

from driftset.llm.hashing import GOLDEN_GAMMA, code_points, distinct, run_starts, mix64
from driftset.llm.steps import map_rows, text_bytes, with_text_columns

SKETCH_SIZE = 64
# Level 1 phrases are only a few characters long, so even unrelated texts share them.
_MIN_SKETCH_LEVEL = 2
# Four rounds reduce 64-bit hashes to six labels, so no phrase is longer than twelve symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(
    np.arange(1, 17, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)


class ParseLevel(NamedTuple):
    """The phrases at one level, for the texts in a batch not yet reduced to a single hash.

    Attributes:
        texts: The batch index of each such text.
        firsts: The index of each such text's first phrase.
        starts: The start offset of each phrase, in code points of the concatenated texts.
    """

    number: int
    names: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray


def _deterministic_coin_tossing(
    symbols: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Reduce symbols to labels below 6, keeping adjacent labels distinct."""
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = symbols ^ np.roll(symbols, 1)
        diff_bits[text_offsets] = 1
        lowest_bit = diff_bits & -diff_bits
        symbols = 2 * np.bitwise_count(lowest_bit - 1) + (symbols & lowest_bit != 0)
    return symbols


def parse_phrases(texts: Sequence[bytes]) -> Iterator[ParseLevel]:
    """Parse a batch of texts, yielding each level from 1 upwards. Empty texts have no phrases."""
    decoded = [code_points(text) for text in texts]
    lengths = np.array([len(text) for text in decoded])
    symbols = np.concatenate(decoded).astype(np.uint64) + 1
    starts = np.arange(len(symbols))
    active = np.flatnonzero(lengths)
    lengths = lengths[lengths > 0]
    for level in count(1):
        if not len(active):
            return
        text_offsets = np.cumsum(lengths) - lengths

        # Collapse runs of the same symbol, as coin tossing requires adjacent symbols to differ.
        is_run_start = run_starts(symbols)
        is_run_start[text_offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        repeats = np.diff(run_offsets, append=len(symbols)) - 1
        symbols = symbols[run_offsets] + repeats.view(np.uint64) * GOLDEN_GAMMA
        text_offsets = run_offsets.searchsorted(text_offsets)

        labels = _deterministic_coin_tossing(symbols, text_offsets)
        is_boundary = (labels < np.roll(labels, 1)) & (labels < np.roll(labels, -1))
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        positions = np.arange(len(symbols)) - boundaries.repeat(
            np.diff(boundaries, append=len(symbols))
        )
        symbols = mix64(
            np.add.reduceat(symbols * _POSITION_MULTIPLIERS[positions & 15], boundaries)
        )
        starts = starts[run_offsets[boundaries]]
        text_offsets = boundaries.searchsorted(text_offsets)
        yield ParseLevel(level, symbols, starts, active, text_offsets)

        lengths = np.diff(text_offsets, append=len(symbols))
        if not (is_active := lengths > 1).all():
            symbol_mask = is_active.repeat(lengths)
            symbols = symbols[symbol_mask]
            starts = starts[symbol_mask]
            active = active[is_active]
            lengths = lengths[is_active]


def _compute_fingerprints(texts: Sequence[bytes]) -> list[list[str]]:
    roots = np.zeros(len(texts), np.uint64)
    keys = [np.empty(0, np.uint64)]
    for level in parse_phrases(texts):
        roots[level.texts] = level.names[level.firsts]
        if level.number >= _MIN_SKETCH_LEVEL:
            text_indices = level.texts.repeat(
                np.diff(level.firsts, append=len(level.names))
            )
            keys.append(text_indices.view(np.uint64) << 32 | level.names >> 32)
    keys = distinct(np.concatenate(keys))
    bounds = keys.searchsorted(np.arange(len(texts) + 1, dtype=np.uint64) << 32)
    hashes = keys.astype(">u4")
    sketches = (
        hashes[start:end][:SKETCH_SIZE] for start, end in zip(bounds, bounds[1:])
    )
    return [
        [
            f"{root:016x}:{sketch.tobytes().hex('.', 4)}"
            for root, sketch in zip(roots, sketches)
        ]
    ]


def with_fingerprint(
    df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add each full text's fingerprint as ``output_col``, replacing any column of that name.

    The fingerprint depends only on the text, and null is treated as the empty string. Rows are
    processed independently, without a shuffle, so duplicates and nulls elsewhere are preserved.
    """
    return with_text_columns(
        df, _compute_fingerprints, f"{output_col} string", text_col
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two fingerprints: 1 for identical texts, 0 for unrelated.

    The result is exact when the two texts have at most ``SKETCH_SIZE`` phrases combined.
    """
    left_sketch, right_sketch = (
        array_remove(split(substring_index(fingerprint, ":", -1), r"\."), "")
        for fingerprint in (left, right)
    )
    union_sketch = F.slice(
        sort_array(array_union(left_sketch, right_sketch)), 1, SKETCH_SIZE
    )
    overlap = size(
        array_intersect(union_sketch, array_intersect(left_sketch, right_sketch))
    )
    estimate = overlap / greatest(size(union_sketch), lit(1))
    return greatest((left == right).cast("double"), estimate)


def compare_texts(df: DataFrame, other_cols: Mapping[str, str]) -> DataFrame:
    """Compare each row's ``text`` with other text columns of the same row, such as its revisions.

    Args:
        other_cols: Text columns keyed by label. Each adds ``<label>_fingerprint`` and
            ``near_<label>``.
    """
    df = with_fingerprint(df)
    for label, column in other_cols.items():
        df = with_fingerprint(df, column, f"{label}_fingerprint")
    fingerprint = col("fingerprint")
    return df.withColumns(
        {
            f"near_{label}": estimate_jaccard(fingerprint, col(f"{label}_fingerprint"))
            for label in other_cols
        }
    )


def _extract_phrases(min_level: int, documents: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, text in documents:
        for level in parse_phrases([text]):
            if level.number >= min_level:
                ends = np.append(level.starts[1:], len(code_points(text)))
                yield doc_id, level.number, level.starts, ends, level.names.view(
                    np.int64
                )


def build_phrase_table(documents: DataFrame, min_level: int = 4) -> DataFrame:
    """Return all phrases at ``min_level`` and above. Join on ``name`` to find shared passages.

    A level n phrase spans about 3 ** n code points. Null and empty texts produce no rows.

    Returns:
        ``doc_id``, ``level``, ``start`` and ``end`` (code point offsets, end exclusive), and
        ``name`` (the phrase hash).
    """
    texts_df = documents.select(col("doc_id").cast("long"), text_bytes())
    schema = (
        "doc_id long, level int, start array<long>, end array<long>, name array<long>"
    )
    levels_df = map_rows(texts_df, partial(_extract_phrases, min_level), schema)
    return levels_df.select(
        "doc_id", "level", inline(arrays_zip("start", "end", "name"))
    )
