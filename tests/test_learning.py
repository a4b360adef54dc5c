import json

import numpy as np
import pytest

from driftset.catalogue import Catalogue
from driftset.functions.shape import SCALAR_FEATURES
from driftset.operators.classify import Classifier, class_scores
from driftset.operators.morphology import KMeansClusters
from driftset.operators.particles import particle_features
from driftset.queries import models
from tests.support import collect_sorted, table


@pytest.fixture(scope="module")
def particles(spark, data_dir):
    rasters_df = Catalogue(spark, data_dir / "sf0.01").pictures()
    return (
        particle_features(rasters_df, SCALAR_FEATURES)
        .toPandas()
        .set_index("objid")
        .sort_index()
    )


def to_pandas_by_objid(df):
    return df.toPandas().set_index("objid").sort_index()


def standardise(values):
    return ((values - values.mean()) / values.std(ddof=0)).to_numpy()


def accuracy_over_majority_baseline(labels, predictions):
    assert len(labels) >= 200
    return (labels == predictions).mean() - labels.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "query", [models.classify_native_features, models.classify_shape_features]
)
def test_held_out_accuracy_exceeds_majority_baseline(spark, data_dir, query):
    scored_pdf = to_pandas_by_objid(query(spark, str(data_dir / "sf0.1")))
    test_pdf = scored_pdf[scored_pdf["set"] == "test"]
    assert accuracy_over_majority_baseline(test_pdf.taxon, test_pdf.predicted) > 0.3
    assert scored_pdf.index.is_unique and scored_pdf.confidence.between(0, 1).all()
    assert set(scored_pdf.predicted) <= set(
        scored_pdf[scored_pdf["set"] == "train"].taxon
    )


def test_predictions_cover_all_unvalidated_objects_and_exceed_baseline(spark, data_dir):
    predictions_pdf = to_pandas_by_objid(
        models.predict_unvalidated(spark, str(data_dir / "sf0.01"))
    )
    catalogue = Catalogue(spark, data_dir / "sf0.01")
    assert (
        len(predictions_pdf)
        == catalogue["catalogue_objects"].count() - catalogue.validated().count()
    )
    labelled_pdf = predictions_pdf.dropna()
    assert (
        accuracy_over_majority_baseline(
            labelled_pdf.current_taxon, labelled_pdf.predicted
        )
        > 0.2
    )


def test_classifier_handles_null_constant_and_duplicate_features(spark):
    rows = [(i, "ab"[i % 2], i % 2 * 50.0 + i % 5, 7.0, None) for i in range(60)]
    rows += [(60, "single", -1e300, 7.0, None), (61, "a", None, None, None)]
    df = table(
        spark, "objid int, taxon string, `x.` double, same double, none double", rows
    )
    model = Classifier.fit(df.where("objid != 60"), ["x.", "x.", "same", "none"])
    restored_model = Classifier.from_json(model.to_json())
    predictions = collect_sorted(restored_model.predict(df, ["objid", "taxon"]))
    assert restored_model == model
    assert all(taxon == predicted for _, taxon, predicted, _ in predictions[:60])
    assert all(0.5 <= confidence <= 1 for *_, confidence in predictions)
    assert "single" in Classifier.fit(df, ["x."]).classes


def test_classifier_without_features_predicts_class_priors(spark):
    df = table(spark, "taxon string", [("a",), ("b",), ("b",), ("b",)])
    assert set(collect_sorted(Classifier.fit(df, []).predict(df, []))) == {("b", 0.75)}


def test_precision_and_recall_are_null_when_denominator_is_zero(spark):
    confusion_counts = [
        ("val", "a", "a", 3),
        ("val", "a", "b", 1),
        ("val", "c", "a", 2),
    ]
    df = table(
        spark, "set string, taxon string, predicted string, n bigint", confusion_counts
    )
    assert collect_sorted(class_scores(df), "taxon", "precision", "recall") == [
        ("a", 0.6, 0.75),
        ("b", 0.0, None),
        ("c", None, 0.0),
    ]


def test_identical_points_are_assigned_to_one_cluster(spark):
    df = table(spark, "objid bigint, x double", [(i, 0.1) for i in range(20)])
    assigned_df = KMeansClusters.fit(df, ["x"], k=8).assign(df)
    assert set(collect_sorted(assigned_df.drop("objid"))) == {(0, 0.0)}


def test_shape_components_match_numpy_svd(spark, data_dir, particles):
    scaled_features = standardise(particles)
    components = np.linalg.svd(scaled_features, full_matrices=False)[2][:3]
    components *= np.sign(components[range(3), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    result_pdf = to_pandas_by_objid(
        models.shape_components(spark, str(data_dir / "sf0.01"))
    )
    assert result_pdf.to_numpy() == pytest.approx(
        scaled_features @ components.T, abs=1e-8
    )
