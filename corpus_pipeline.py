"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return rows of ``docs`` with their columns unchanged, regardless of column
names. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftset.llm.corpus import Corpus, use_small_batches
from driftset.llm.exact_dedup import drop_exact_duplicates
from driftset.llm.jaccard_join import drop_near_duplicates
from driftset.llm.mixing import mix_documents
from driftset.llm.packing import assemble_sequences, pack_pieces
from driftset.llm.quality import QualityModel
from driftset.llm.steps import materialize
from driftset.llm.tokens import tokenize_documents
from driftset.runtime import tidying_up
from driftset.session import get_session


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality texts, using a model fit on the corpus labels, and texts with no words."""
    corpus = Corpus(spark, sf_dir)
    model = QualityModel.fit(corpus["documents"], corpus.ratings())
    return model.select(docs, at_least=Corpus.WELL_FORMED)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalised text (null equals empty), keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, treating null as a separate source."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and empty texts, and assign sequence positions."""
    use_small_batches(spark)
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("quality", keep_well_formed),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage."""
    docs = Corpus(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    with tidying_up():
        assemble_sequences(run(get_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
