import gzip
import hashlib
import io
from dataclasses import dataclass, replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftset.batches import BatchStep
from driftset.functions.shape import SHAPE_FEATURES
from driftset.operators.reconcile import MissingOriginalsError, build_image_manifest
from driftset.plans import finalise, measure
from driftset.plans.dataset import Dataset
from driftset.plans.measure import MeasureSummary, measure_dataset
from driftset.plans.projects import build_project_datasets
from driftset.settings import ImageSettings
from driftset.sources.vault import TableVault
from driftset.sources.versions import VersionedTable
from tests import by_hand
from tests.small_catalogue import OBJECTS, small_catalogue
from tests.support import read_file_tree, collect_sorted, table

CLOSING_SETTINGS = ImageSettings(decorner=True, dilate_erode=1)


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    return small_catalogue(spark, tmp_path_factory.mktemp("tables"))


def snapshot_file_stats(folder) -> dict:
    """Return the inode and mtime of each file, so that rewrites can be detected."""
    file_paths = (path for path in Path(folder.path).rglob("*") if path.is_file())
    return {path: (path.stat().st_ino, path.stat().st_mtime_ns) for path in file_paths}


def read_release_contents(release) -> dict:
    tables = {
        name: collect_sorted(release.table(name)) for name in release.table_names()
    }
    return tables | read_file_tree(release.folder / "imgs")


def test_failed_publish_does_not_expose_partial_release(spark, folder):
    dataset = Dataset(spark, folder)
    folder.write("origin notes.txt", b"kept")
    first_release = finalise.publish(dataset)
    Path(folder.path, "dangling").symlink_to("nowhere")
    with pytest.raises(Exception, match="dangling"):
        finalise.publish(dataset)
    assert dataset.releases.current().uri == first_release.folder.uri
    assert first_release.folder.read("origin notes.txt") == b"kept"
    with pytest.raises(FileNotFoundError):
        finalise.Release(spark, dataset.releases.folder / "v000002")


def make_multi_project_catalogue(
    spark, folder: Path, n_projects: int, field_for=lambda project: "area"
) -> str:
    objects = [
        OBJECTS[0]
        | {"objid": i, "project_id": i % n_projects, "sample_id": i % n_projects}
        for i in range(140)
    ]
    small_catalogue(
        spark,
        folder,
        catalogue_objects=[
            row | {"free": {field_for(row["project_id"]): "1"}} for row in objects
        ],
        project_samples=[(project, project) for project in range(n_projects)],
        project_columns=[
            (project, field_for(project), "number") for project in range(n_projects)
        ],
        project_settings=[
            (p, "", "level1", 0.5, 0.5, 31, False, 4, 0, True)
            for p in range(n_projects)
        ],
    )
    return str(folder)


def test_measure_resumes_from_previous_run_state(spark, catalogue, own_folder):
    manifest_df = build_image_manifest(
        catalogue.labelled().filter("objid in (0, 1, 3, 4, 6, 25)")
    )
    listing = [(f"imgs/Copepoda/{objid}.png", 9) for objid in (0, 1, 99)]
    listing += [("imgs/Copepoda/4.png", 0), ("imgs/old/6.png", 9)]
    previous_features = [
        (objid, datetime(2025, 1, 2), 500) for objid in (0, 0, 3, 4, 6, 25, 99)
    ]
    state = {
        "vault": catalogue.vault(),
        "listing": table(spark, "stored_files", listing),
        "earlier": table(
            spark,
            "earlier_features",
            [*previous_features, (0, datetime(2025, 1, 1), 900)],
        ),
    }
    dataset = Dataset(spark, own_folder)
    assert measure_dataset(dataset, manifest_df, **state) == MeasureSummary(
        1, 4, 1, orphans=2
    )
    assert sorted(read_file_tree(own_folder / "imgs")) == [
        f"Copepoda/{i}.png" for i in (1, 3, 4, 6)
    ]
    assert collect_sorted(dataset.orphans.read(), "relative_path", "current_dest") == [
        ("imgs/Copepoda/99.png", None),
        ("imgs/old/6.png", "imgs/Copepoda/6.png"),
    ]

    assert measure_dataset(dataset, manifest_df, **state) == MeasureSummary(
        5, 0, 1, orphans=2
    )
    areas = dict(collect_sorted(dataset.measurements.read(), "objid", "area"))
    assert areas == {0: 500, 1: 3, 3: 5, 4: 6, 6: 8, 25: None}


def test_settings_change_leaves_no_stale_images(spark, catalogue, own_folder):
    dataset = Dataset(spark, own_folder)
    manifest_df = build_image_manifest(catalogue.labelled().filter("objid in (0, 23)"))
    measure_dataset(dataset, manifest_df, vault=catalogue.vault())
    options = {"vault": catalogue.vault(), "delete_orphans": True}
    assert measure_dataset(
        dataset, manifest_df, CLOSING_SETTINGS, **options
    ) == MeasureSummary(0, 1, 1)
    (saved_image,) = read_file_tree(own_folder / "imgs").values()
    assert by_hand.decode_first_channel(saved_image) == by_hand.image_from_ascii("##.#")


def test_relabelling_to_previous_class_overwrites_stale_image(spark, catalogue, folder):
    dataset = Dataset(spark, folder)
    for taxon, settings in [
        ("a", ImageSettings()),
        ("b", CLOSING_SETTINGS),
        ("a", CLOSING_SETTINGS),
    ]:
        labelled_df = (
            catalogue.validated()
            .filter("objid = 0")
            .selectExpr("*", f"'{taxon}' as taxon")
        )
        measure_dataset(
            dataset,
            build_image_manifest(labelled_df),
            settings,
            vault=catalogue.vault(),
        )
    assert by_hand.decode_first_channel(
        folder.read("imgs/a/0.png")
    ) == by_hand.image_from_ascii("##.#")


def inject_failure_before_save(monkeypatch) -> None:
    """Make the next stage 4 run fail after writing its images but before saving its table."""
    original_process = measure.process_originals

    def process_then_fail(*args, **kwargs):
        original_process(*args, **kwargs)
        monkeypatch.undo()
        raise InterruptedError

    monkeypatch.setattr(measure, "process_originals", process_then_fail)


@dataclass(frozen=True)
class FailingVault(TableVault):
    """Vault that fails a task when it reads the original image of any objid in ``forbidden``."""

    forbidden: frozenset

    def attach(self, objects, *then):
        forbidden_ids = self.forbidden

        def raise_if_forbidden(batch):
            if forbidden_ids.intersection(batch["objid"].to_pylist()):
                raise InterruptedError("made-up stop")
            return {"objid": batch["objid"]}

        return (
            super()
            .attach(objects, BatchStep(raise_if_forbidden, "objid bigint"), *then)
            .coalesce(1)
        )


def test_interrupted_settings_change_keeps_table_readable_and_rerun_restores_images(
    spark, catalogue, folder, monkeypatch
):
    dataset = Dataset(spark, folder)
    manifest_df = build_image_manifest(catalogue.labelled())
    measure_dataset(dataset, manifest_df, vault=catalogue.vault())
    images = read_file_tree(folder / "imgs")
    features = collect_sorted(dataset.measurements.read())
    inject_failure_before_save(monkeypatch)
    with pytest.raises(InterruptedError):
        measure_dataset(dataset, manifest_df, CLOSING_SETTINGS, vault=catalogue.vault())
    assert read_file_tree(folder / "imgs") != images
    assert collect_sorted(dataset.measurements.read()) == features
    with pytest.raises(ValueError, match="measuring was stopped"):
        finalise.publish(dataset)

    assert measure_dataset(dataset, manifest_df, vault=catalogue.vault()).kept == 0
    assert read_file_tree(folder / "imgs") == images
    assert measure_dataset(dataset, manifest_df, vault=catalogue.vault()).kept == 24


def test_project_datasets_use_per_project_settings(spark, folder, tmp_path):
    settings = [
        (10, "a", "level1", 0.5, 0.25, 31, False, 4, 0, True),
        (20, "b", "level2", 0.0, 2.0, 31, True, 4, 1, False),
        (30, "empty", "level1", 0.1, 0.1, 0, False, 4, 0, True),
        (40, "c", "level9", 0.1, 0.1, 31, False, 4, 0, True),
        (50, "d", "level1", 0.1, 0.1, -1, False, 4, 0, True),
    ]
    catalogue = small_catalogue(spark, tmp_path / "tables", project_settings=settings)
    assert [
        row[:7] for row in collect_sorted(build_project_datasets(catalogue, folder))
    ] == [
        (10, "Copepoda", 9, 3, 4, 2, 8),
        (10, "egg/cyst é", 5, 2, 2, 1, 4),
        (20, "living", 13, 0, 0, 13, 11),
    ]
    review_df = VersionedTable(spark, folder / "settings_review.tsv").read().dropna()
    assert collect_sorted(review_df, "project_id", "problem") == [
        (40, "unknown_level"),
        (50, "bad_crop"),
    ]
    image = by_hand.decode_first_channel(folder.read("project_20/imgs/living/1.png"))
    assert image == by_hand.image_from_ascii("###.#")
    for project, n_objects in {10: 14, 20: 13, 30: 0}.items():
        dataset = Dataset.of_project(spark, folder, project)
        assert (
            dataset.labels.read().count()
            == dataset.shape_features.read().count()
            == n_objects
        )
        assert dataset.shape_features.read().columns == [
            "objid",
            "error",
            *SHAPE_FEATURES,
        ]
