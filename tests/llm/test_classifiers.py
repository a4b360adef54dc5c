"""The junk, the insults and the languages in this file are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from driftset.llm import language, queries, toxicity
from driftset.llm.language import LanguageModel
from driftset.llm.learning import CsrMatrix, sample_training_set
from driftset.llm.quality import QualityModel, ordinal_loss
from driftset.llm.toxicity import ToxicityModel, minimise_risk, hash_word_ngrams
from driftset.operators.joins import BROADCAST_BYTES_KEY
from driftset.runtime import configured
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_rows,
)
from tests.support import explain_plan, collect_sorted, table

GRADE_COLUMNS = ("doc_id", "expected_grade", "tail_probability")
INSULTS = ["zorgwit", "Quaxhead!", "vleck"]


def join_true_labels(spark, data_dir, query, table_name, holdout_bucket, num_buckets):
    """Return the held-out rows of a query, each paired with its ground-truth row."""
    ground_truth = {
        row["doc_id"]: row for row in read_rows(data_dir / "sf0.1", table_name)
    }
    rows = query(spark, str(data_dir / "sf0.1")).collect()
    assert len(rows) == len(read_rows(data_dir / "sf0.1", "documents"))
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % num_buckets == holdout_bucket
        )
    return [
        (row, ground_truth[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    ]


def test_training_sample_is_capped_per_label_and_order_independent(spark):
    texts_df = spark.range(3_000).selectExpr("id as doc_id", "string(id) as text")
    labels_df = texts_df.selectExpr(
        "doc_id", "case when doc_id < 5 then 1 when doc_id > 9 then 2 end"
    )
    sample = collect_sorted(sample_training_set(texts_df, labels_df, 40))
    expected_ranks = [
        (label, rank + 1) for label, size in [(1, 5), (2, 40)] for rank in range(size)
    ]
    assert [row[:2] for row in sample] == expected_ranks
    assert (
        collect_sorted(
            sample_training_set(texts_df.union(texts_df), labels_df.repartition(5), 40)
        )
        == sample
    )


def test_sparse_matrix_products_match_dense():
    dense = np.array([[0, 0, 0], [2, 0, 3], [0, 0, 0], [0, 4, 0], [0, 0, 0]], float)
    sparse = CsrMatrix.stack(
        [np.flatnonzero(row) for row in dense], [r[r > 0] for r in dense]
    )
    weights = np.arange(6.0).reshape(3, 2)
    assert (sparse @ weights).tolist() == (dense @ weights).tolist()
    assert (
        sparse.weigh_rows(np.arange(5.0), 3).tolist() == (np.arange(5) @ dense).tolist()
    )


def spoiled(seed: int, grade: int) -> str:
    """Generate text of the given quality grade; lower grades add more upper case and ``!!``."""
    rng = random.Random(seed)
    noise_rate = {5: 0, 3: 0.25, 2: 0.6, 0: 1}[grade]
    return " ".join(
        w.upper() + "!!" if rng.random() < noise_rate else w
        for w in prose(seed).split()
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    grades = [(0, 2, 3, 5)[i % 4] for i in range(400)]
    ratings_df = table(
        spark, "doc_id long, grade int", [*enumerate(grades), (None, 1), (7, None)]
    )
    return QualityModel.fit(
        make_numbered_documents(spark, map(spoiled, range(400), grades)), ratings_df
    )


def test_ordinal_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = CsrMatrix.stack([np.arange(3)] * 20, list(rng.normal(size=(20, 3))))
    levels = np.arange(20) % 4
    params = rng.normal(size=6)
    loss, gradient = ordinal_loss(features, levels, 0.3, params)
    perturbed_losses = [
        ordinal_loss(features, levels, 0.3, params + 1e-6 * step)[0]
        for step in np.eye(6)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


def test_quality_model_grades_unseen_texts_with_monotonic_tail_probabilities(
    spark, quality_model
):
    assert quality_model.grades.tolist() == [0, 2, 3, 5]
    assert (np.diff(quality_model.thresholds) > 0).all()
    grades = np.array([0, 2, 3, 5] * 25)
    unseen_df = make_numbered_documents(
        spark, map(spoiled, range(1_000, 1_100), grades)
    )
    _, predicted_grades, prob_at_least_3 = np.array(
        collect_sorted(quality_model.grade(unseen_df, 3), *GRADE_COLUMNS)
    ).T
    *_, prob_at_least_4 = np.array(
        collect_sorted(quality_model.grade(unseen_df, 4), *GRADE_COLUMNS)
    ).T
    assert (
        np.abs(predicted_grades - grades).mean() < 0.3
        and (prob_at_least_4 <= prob_at_least_3).all()
    )
    assert ((prob_at_least_3 >= 0.5) == (grades >= 3)).mean() > 0.95


def test_quality_filter_handles_edge_cases_in_one_pass_and_drops_blank_texts(
    spark, quality_model, capsys
):
    input_df = make_edge_case_documents(spark).filter(
        "doc_id between 1 and 6 or doc_id is null"
    )
    filtered_df = quality_model.select(input_df, at_least=3)
    assert collect_sorted(filtered_df) == collect_sorted(
        input_df.filter("doc_id in (1, 2, 6) or doc_id is null")
    )
    assert explain_plan(filtered_df, capsys).count("ArrowEvalPython") == 1
    blank_df = quality_model.grade(input_df.filter("doc_id between 3 and 5"), 3)
    assert collect_sorted(blank_df, *GRADE_COLUMNS) == [(i, 0, 0) for i in (3, 4, 5)]
    assert quality_model.select(input_df.limit(0), 3).collect() == []


@pytest.mark.parametrize(
    ("ratings", "outcome"), [([], (None, 1)), ([(1, 2), (3, 2)], (2, 0))]
)
def test_quality_is_constant_with_fewer_than_two_distinct_grades(
    spark, ratings, outcome
):
    input_df = make_edge_case_documents(spark)
    model = QualityModel.fit(input_df, table(spark, "doc_id long, grade int", ratings))
    assert set(
        collect_sorted(model.grade(input_df, at_least=3), *GRADE_COLUMNS[1:])
    ) == {outcome}


def test_quality_filter_accuracy_on_held_out_documents(spark, data_dir):
    pairs = join_true_labels(spark, data_dir, queries.quality_grades, "labels", 0, 5)
    assert np.mean([row.kept for row, label in pairs if label["quality"] == 1]) > 0.99
    assert np.mean([row.kept for row, label in pairs if label["quality"] == 0]) < 0.05


def make_language_text(vowels: str, seed: int, num_words: int = 40) -> str:
    return prose(seed, num_words).translate(str.maketrans("aeiou", vowels))


def test_presence_kernel_matches_normalised_ngram_overlap():
    texts = ["Ab, cd ab!", "ab  CDE", "é"]
    normalised = [" ab cd ab ", " ab cde ", " é "]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)}
        for t in normalised
    ]
    bitmaps = language._to_bitmaps(
        [language.extract_ngram_buckets(text.encode()) for text in texts]
    )
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert language.presence_kernel(bitmaps, bitmaps) == pytest.approx(
        np.array(expected)
    )


def test_language_model_matches_kernel_ridge_when_all_examples_are_landmarks(spark):
    labels = ["aeiou", "äéîöü", "аеиоу"] * 5
    texts = [make_language_text(label, seed) for seed, label in enumerate(labels)]
    model = LanguageModel.fit(
        make_documents(spark, list(zip(range(15), texts, labels))), ridge=0.5
    )
    ngram_buckets = [
        language.extract_ngram_buckets(text.encode())
        for text in [*texts, make_language_text("aéиou", 99)]
    ]
    bitmaps = language._to_bitmaps(ngram_buckets)
    kernel = language.presence_kernel(bitmaps, bitmaps[:-1])
    targets = np.array(labels)[:, None] == model.languages
    expected = kernel[-1] @ np.linalg.solve(kernel[:-1] + 0.5 * np.eye(15), targets)
    outputs = (
        model.weights[ngram_buckets[-1]].sum(axis=0) / len(ngram_buckets[-1]) ** 0.5
    )
    assert outputs == pytest.approx(expected, abs=1e-4)


def test_language_is_und_for_texts_without_letters_or_untrained_model(spark):
    input_df = make_edge_case_documents(spark)
    predictions_df = LanguageModel.fit(input_df).identify(input_df)
    assert len(predictions_df.columns) == len(input_df.columns)
    rows = collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    assert [row for row in rows if row[1] == "und"] == [
        (i, "und", 0) for i in (3, 4, 5, 2**63 - 1)
    ]
    assert len(rows) == 12 and all(0 <= score <= 1 for *_, score in rows)
    untrained_model = LanguageModel.fit(input_df.limit(0))
    assert set(
        collect_sorted(untrained_model.identify(input_df), "lang_pred", "score")
    ) == {("und", 0)}
    assert untrained_model.identify(input_df.limit(0)).collect() == []


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    pairs = join_true_labels(
        spark, data_dir, queries.predicted_languages, "documents", 1, 3
    )
    assert np.mean([row.lang_pred == truth["lang"] for row, truth in pairs]) > 0.99


def insulting(seed: int) -> str:
    """Generate text that contains an insult if the seed is divisible by 5."""
    return f"{prose(seed)} {INSULTS[seed % 3] * (seed % 5 == 0)} {prose(-seed)}"


def test_toxicity_model_learns_when_most_positives_are_unlabelled(spark):
    corpus_df = make_numbered_documents(spark, map(insulting, range(1_500)))
    model = ToxicityModel.fit(corpus_df, corpus_df.filter("doc_id % 20 = 0"), prior=0.2)
    unseen_texts = [
        *map(insulting, range(2_000, 2_100)),
        f"{LONG_TEXT} VLECK",
        LONG_TEXT,
    ]
    predictions = collect_sorted(
        model.score(make_numbered_documents(spark, unseen_texts)),
        "doc_id",
        "score >= 0.5",
    )
    assert predictions == [(i, i % 5 == 0) for i in range(102)]

    scored_df = model.score(make_edge_case_documents(spark))
    assert collect_sorted(
        scored_df, "count(*)", "min(score) > 0", "max(score) < 0.5"
    ) == [(12, True, True)]
    assert model.score(corpus_df.limit(0)).collect() == []


def test_benign_words_missing_from_sample_are_not_learned_as_toxic(spark):
    corpus_size = 6_000
    num_examples = 100
    benign_words = "jynx whelk"
    ids_df = spark.range(corpus_size).selectExpr("id as doc_id", "string(id) as text")
    sample_df = sample_training_set(
        ids_df, ids_df.select("doc_id", lit(False)), num_examples
    )
    unsampled_ids = sorted(
        set(range(corpus_size)) - {int(row.text) for row in sample_df.collect()}
    )
    positive_ids = [i for i in unsampled_ids if i % 5 == 0][:num_examples]
    ids_with_benign_words = {
        *positive_ids[:8],
        *[i for i in unsampled_ids if i % 5][:300],
    }
    corpus_df = make_numbered_documents(
        spark,
        (
            f"{insulting(i)} {benign_words * (i in ids_with_benign_words)}"
            for i in range(corpus_size)
        ),
    )
    model = ToxicityModel.fit(
        corpus_df, ids_df.filter(col("doc_id").isin(positive_ids)), 0.2, num_examples
    )
    unseen_df = make_numbered_documents(
        spark, (f"{insulting(corpus_size + i)} {benign_words}" for i in range(100))
    )
    predictions = collect_sorted(model.score(unseen_df), "doc_id", "score >= 0.5")
    assert predictions == [(i, i % 5 == 0) for i in range(100)]


@pytest.mark.parametrize("settings", [{}, {BROADCAST_BYTES_KEY: "0"}])
def test_candidate_ngrams_are_counted_once_per_distinct_text(spark, settings):
    texts = [*map(prose, range(40)), "two words", ""]
    duplicate_rows = [(0, texts[0])] * 6 + [
        (50, texts[1]),
        (51, texts[1].upper()),
        (52, "two words"),
    ]
    edge_case_rows = [(None, prose(40)), (3, prose(41)), (53, None)]
    corpus_df = make_documents(
        spark, [*enumerate(texts), *duplicate_rows, *edge_case_rows]
    ).repartition(5)
    texts += [prose(40), prose(41)]
    expected = Counter(
        ngram for text in texts for ngram in hash_word_ngrams(text.encode()).tolist()
    )
    ngrams = hash_word_ngrams(
        f"{texts[0]} {texts[1]} {texts[-2]} {texts[-1]} two absent".encode()
    )
    candidates_df = table(spark, "gram long", [(ngram,) for ngram in ngrams.tolist()])
    with configured(spark, settings):
        counts_df, num_texts = toxicity._count_in_corpus(candidates_df, corpus_df)
        assert dict(counts_df.collect()) == {
            ngram: expected[ngram] for ngram in ngrams.tolist()
        }
    assert num_texts == len(texts)


def test_class_prior_determines_whether_ambiguous_feature_is_flagged():
    # The feature occurs in every labelled positive and in 30 of 100 unlabelled texts.
    features = CsrMatrix.stack([np.array([0])] * 80 + [np.array([], int)] * 70)
    is_positive = np.arange(150) < 50
    for prior, is_flagged in [(0.05, False), (0.25, True)]:
        weights = minimise_risk(features, is_positive, prior, start=np.full(1, 3.0))
        assert (weights[0] > 3) == is_flagged


def test_toxicity_model_handles_empty_and_edge_case_positives(spark):
    input_df = make_edge_case_documents(spark)
    untrained_model = ToxicityModel.fit(input_df, input_df.limit(0), 0.1)
    assert untrained_model.score(input_df).filter("score < 0.05").count() == 12
    scored_df = ToxicityModel.fit(
        input_df, input_df.filter("doc_id in (1, 3)"), 0.1
    ).score(input_df)
    assert scored_df.filter("score between 0 and 1").count() == 12


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    pairs = join_true_labels(spark, data_dir, queries.toxicity_scores, "labels", 0, 5)
    assert np.mean([row.predicted for row, label in pairs if label["toxic"] == 1]) > 0.8
    assert (
        np.mean([row.predicted for row, label in pairs if label["toxic"] == 0]) < 0.01
    )


@pytest.mark.parametrize(
    ("query", "table_name", "column", "held_out"),
    [
        (queries.predicted_languages, "documents", "lang", "% 3 = 1"),
        (queries.toxicity_scores, "labels", "toxic", "% 5 = 0"),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, table_name, column, held_out
):
    for name in ("documents", "labels"):
        df = spark.read.parquet(str(data_dir / "sf0.01" / f"{name}.parquet"))
        if name == table_name:
            is_held_out = expr(f"crc32(string(doc_id)) {held_out}")
            corrupted_label = lit(1).cast(df.schema[column].dataType)
            df = df.withColumn(
                column, when(is_held_out, corrupted_label).otherwise(col(column))
            )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    baseline_df, corrupted_df = (
        query(spark, str(folder)) for folder in (data_dir / "sf0.01", tmp_path)
    )
    scores = [
        np.array(collect_sorted(result_df, "doc_id", "score"))
        for result_df in (baseline_df, corrupted_df)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-5)
