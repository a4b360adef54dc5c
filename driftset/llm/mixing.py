"""Temperature-based sampling of data sources.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent
of 1 leaves the mix unchanged and 0 makes it uniform. The exponent is lowered until the mix reaches
the target entropy, or until the smallest source would exceed the epoch limit.

Each source is then read epoch by epoch until its token budget is exhausted. Its documents are
hashed into blocks, and each epoch is a new permutation of those blocks. A source of n documents has
about sqrt(n) blocks of sqrt(n) documents, so no task ever sorts an entire source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sqrt,
    struct,
    xxhash64,
)

from driftset.llm.steps import row_key, materialize, text_or_empty
from driftset.operators.joins import join_salted, broadcast_if_small

_ROW_KEY_COLUMNS = ("doc_id", "source", "text")


@dataclass(frozen=True)
class MixSettings:
    """Settings for the target source mix.

    Attributes:
        target_entropy: The entropy of the weights, as a fraction of that of a uniform mix.
        max_epochs: The maximum number of passes over a source. Overrides ``target_entropy``.
        budget: The number of tokens to sample, as a multiple of the corpus size.
    """

    target_entropy: float = 0.97
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and no more than max_epochs")


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] satisfying a monotonic predicate; 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def choose_exponent(
    token_counts: np.ndarray, source_counts: np.ndarray, settings: MixSettings
) -> float:
    """Choose the exponent, given ``source_counts[i]`` sources of ``token_counts[i]`` tokens each."""
    if source_counts.sum() < 2:
        return 1.0
    shares = token_counts / (token_counts @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy < settings.target_entropy * np.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            settings.budget * (compute_weights(exponent) / shares).max()
            <= settings.max_epochs
        )

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def compute_source_budgets(sizes_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``exponent``, ``weight`` and the token ``budget`` to rows with ``source_tokens``.

    Only the distinct sizes are collected to the driver: at most sqrt(2 T) for T total tokens.
    """
    size_histogram = (
        sizes_df.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    token_counts, source_counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = choose_exponent(token_counts, source_counts, settings)
    weight = F.pow("source_tokens", exponent) / float(
        token_counts**exponent @ source_counts
    )
    budget = F.round(
        weight * settings.budget * float(token_counts @ source_counts)
    ).cast("long")
    return sizes_df.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def word_count() -> Column:
    """Count the words in ``text``, plus one for the end-of-document token."""
    return regexp_count(text_or_empty(), lit(r"\S+")) + 1


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], *order_cols: Column | str
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)


def _key_columns() -> list[Column]:
    return [row_key(*_ROW_KEY_COLUMNS).alias("row"), row_key("source").alias("origin")]


def _block_id(seed: int) -> Column:
    return pmod(xxhash64("row", lit(seed)), "blocks")


def _block_sort_key(seed: int) -> Column:
    """Return the sort key that orders a source's blocks within an epoch."""
    return xxhash64("origin", "epoch", "block", lit(seed))


def _sample_draws(
    documents: DataFrame, settings: MixSettings, token_count: Column | None
) -> DataFrame:
    """Return one row per draw of a distinct input row, with its multiplicity in ``count``."""
    token_counts_df = documents.select(
        *_key_columns(),
        "doc_id",
        "source",
        greatest(word_count() if token_count is None else token_count, lit(1))
        .cast("long")
        .alias("tokens"),
    )
    distinct_df = materialize(token_counts_df.groupBy(token_counts_df.columns).count())
    rows_df = distinct_df.selectExpr("*", "tokens * count as cost")
    sizes_df = rows_df.groupBy("origin").agg(
        F.sum("cost").alias("source_tokens"), ceil(sqrt(count("*"))).alias("blocks")
    )
    budgets_df = broadcast_if_small(compute_source_budgets(sizes_df, settings))
    rows_df = join_salted(rows_df, budgets_df, ["origin"], "inner", spread_by="row")
    rows_df = rows_df.withColumn("block", _block_id(settings.seed))

    blocks_df = (
        rows_df.groupBy("origin", "source_tokens", "budget", "block")
        .agg(F.sum("cost").alias("cost"))
        .withColumn("epoch", expr("explode(sequence(0L, budget div source_tokens))"))
    )
    offset_in_epoch = _exclusive_cumsum(
        "cost", ["origin", "epoch"], _block_sort_key(settings.seed), "block"
    )
    block_start = col("epoch") * col("source_tokens") + offset_in_epoch
    blocks_df = blocks_df.withColumn("block_start", block_start).filter(
        "block_start < budget"
    )

    return (
        rows_df.withColumn(
            "in_block", _exclusive_cumsum("cost", ["origin", "block"], "row")
        )
        .join(
            blocks_df.select("origin", "block", "epoch", "block_start"),
            ["origin", "block"],
        )
        .withColumn(
            "position", expr("try_divide(block_start + in_block + cost / 2, budget)")
        )
        .filter("position < 1")
    )


def build_mix_schedule(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build the sampling schedule: which documents are drawn, and in what order.

    Each source meets its budget to within half a document, and no document is repeated until every
    document in its source has been drawn. Documents with a null ``source`` form their own source. A
    null or empty text counts as one token. Rows with the same id, source and text are drawn
    together. Other columns are ignored, and empty input gives an empty schedule.

    Args:
        token_count: The number of tokens in a document. Defaults to :func:`word_count`.

    Returns:
        One row per draw: ``doc_id``, ``source``, ``tokens``, ``epoch``, ``position``, and the
        source's ``weight`` and the ``exponent``. ``position`` runs from 0 to 1 in every source, so
        any contiguous range of rows in that order has the target mix.
    """
    draws_df = _sample_draws(documents, settings, token_count)
    draws_df = draws_df.withColumn("repeat", expr("explode(sequence(1L, count))"))
    return draws_df.select(
        "doc_id", "source", "tokens", "epoch", "position", "weight", "exponent"
    )


def mix_documents(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each document, with all its columns, once per draw in :func:`build_mix_schedule`.

    A document's sort key within its source is derived from hashes, so only each source's cutoff is
    needed. The texts are joined to one row per source, which avoids shuffling them.
    """
    sort_key = struct(
        "epoch", _block_sort_key(settings.seed).alias("turn"), "block", "row"
    )
    draws_df = _sample_draws(documents, settings, token_count)
    cutoffs_df = broadcast_if_small(
        draws_df.groupBy("origin", "blocks").agg(F.max(sort_key).alias("last"))
    )
    keyed_df = documents.select(*_key_columns(), struct("*").alias("document"))
    return (
        join_salted(keyed_df, cutoffs_df, ["origin"], "inner", spread_by="row")
        .withColumn("block", _block_id(settings.seed))
        .withColumn("epoch", expr("explode(sequence(0L, last.epoch))"))
        .filter(sort_key <= col("last"))
        .select("document.*")
    )
