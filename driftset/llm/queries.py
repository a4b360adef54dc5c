"""Predefined jobs over a directory of text tables; see :class:`driftset.llm.corpus.Corpus`.

Each query takes a session and that directory, ``(spark, sf_dir)``, applies one operator to a full
table, and returns a report DataFrame. Any files are written to the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, lower

from driftset.llm import warc
from driftset.llm.corpus import Corpus
from driftset.llm.exact_dedup import StreamingDeduplicator
from driftset.llm.jaccard_join import SimilaritySettings, jaccard_components
from driftset.llm.language import LanguageModel
from driftset.llm.learning import assign_fold
from driftset.llm.mixing import build_mix_schedule
from driftset.llm.packing import pack_pieces
from driftset.llm.quality import QualityModel
from driftset.llm.tokens import tokenize_documents
from driftset.llm.toxicity import ToxicityModel
from driftset.runtime import run_folder


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(holdout_fold).alias("held_out")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    table_location = Corpus(spark, sf_dir).location("documents")
    decisions_df = StreamingDeduplicator(
        spark, table_location, run_folder(spark, "duplicates")
    ).catch_up()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return decisions_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each piece."""
    pieces_df = tokenize_documents(Corpus(spark, sf_dir)["documents"])
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.85."""
    return jaccard_components(
        Corpus(spark, sf_dir)["documents"], SimilaritySettings(4, 0.85)
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade and keep flag; a fifth is held out from training."""
    corpus = Corpus(spark, sf_dir)
    is_held_out = _is_held_out(5, 0)
    documents_df = corpus["documents"].select("doc_id", "text")
    model = QualityModel.fit(documents_df, corpus.ratings().filter(~is_held_out))
    is_kept = (col("tail_probability") >= 0.5).alias("kept")
    graded_df = model.grade(documents_df, at_least=Corpus.WELL_FORMED)
    return graded_df.select(
        "doc_id", is_held_out, "expected_grade", "tail_probability", is_kept
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document; a third is held out from training."""
    documents_df = Corpus(spark, sf_dir)["documents"]
    is_held_out = _is_held_out(3, 1)
    model = LanguageModel.fit(documents_df.filter(~is_held_out))
    predictions_df = model.identify(documents_df.select("doc_id", "text"))
    return predictions_df.select("doc_id", is_held_out, "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mix that is more balanced across sources."""
    return build_mix_schedule(Corpus(spark, sf_dir)["documents"])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the toxicity of each document; a fifth is held out from training.

    Non-toxic labels are used only to estimate the class prior.
    """
    corpus = Corpus(spark, sf_dir)
    is_held_out = _is_held_out(5, 0)
    documents_df = corpus["documents"].select("doc_id", "text")
    labels_df = corpus["labels"]
    labels_df = labels_df.filter(~is_held_out)
    prior = labels_df.agg(avg("toxic")).first()[0] or 0.0
    model = ToxicityModel.fit(
        documents_df.filter(~is_held_out), labels_df.filter("toxic = 1"), prior
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents_df).select("doc_id", is_held_out, "score", predicted)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and index them."""
    output_folder = run_folder(spark, "archives")
    chunks_df = warc.chunk_records(
        warc.build_page_records(Corpus(spark, sf_dir)["pages"])
    )
    return warc.index_records(
        warc.read_chunks(warc.write_archives(chunks_df, output_folder), output_folder)
    )
