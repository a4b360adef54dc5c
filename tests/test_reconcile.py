from datetime import datetime

import pytest

from driftset.operators import reconcile
from tests.support import collect_sorted, table

FIRST = datetime(2025, 1, 1)
SECOND = datetime(2025, 1, 2)


@pytest.fixture
def manifest(spark):
    labelled_rows = [
        (1, "a", "x.png"),
        (2, "a/b", "x.JPG"),
        (3, "a", "x"),
        (10**11, "a", None),
    ]
    schema = "objid bigint, taxon string, img_file_name string"
    return reconcile.build_image_manifest(table(spark, schema, labelled_rows))


@pytest.fixture
def listing(spark):
    file_sizes = {
        "orig_imgs/1.png": 5,
        "orig_imgs/2.jpg": 5,
        "orig_imgs/3.": 0,
        "origin.txt": 1,
    }
    file_sizes |= {
        "imgs/a/1.png": 5,
        "imgs/a/2.png": 7,
        "imgs/a/3.png": 0,
        "imgs/a/9.PNG": 1,
    }
    return table(spark, "stored_files", file_sizes.items())


@pytest.fixture
def features(spark):
    rows = [
        (1, FIRST, 10),
        (1, SECOND, None),
        (1, SECOND, None),
        (2, FIRST, 20),
        (9, FIRST, 90),
    ]
    return table(spark, "objid bigint, measured_at timestamp_ntz, area bigint", rows)


def test_source_file_must_match_exact_path_and_be_non_empty(manifest, listing):
    assert collect_sorted(
        reconcile.find_missing_sources(manifest, listing), "objid", "reason"
    ) == [
        (2, "absent"),
        (3, "empty"),
        (10**11, "no_file_name"),
    ]
    assert collect_sorted(
        reconcile.find_pending_downloads(manifest, listing), "objid"
    ) == [(2,), (3,)]
    with pytest.raises(reconcile.MissingOriginalsError, match="3 originals"):
        reconcile.require_sources(manifest, listing)
    reconcile.require_sources(manifest.filter("objid = 1"), listing)


def test_relabelled_image_is_reported_as_orphan_with_new_path(manifest, listing):
    assert collect_sorted(reconcile.find_orphan_images(listing, manifest)) == [
        ("imgs/a/2.png", 7, "imgs/a%2Fb/2.png")
    ]


def test_duplicate_rows_log_a_warning(features, caplog):
    duplicates_df = reconcile.find_duplicate_features(features)
    assert collect_sorted(duplicates_df) == [(1, 2, 2)]
    assert reconcile.warn_of_duplicates(duplicates_df) == 2
    assert "2 feature rows" in caplog.text


def test_merge_prefers_new_rows_and_is_idempotent(spark, manifest, features):
    new_df = table(
        spark,
        "solidity double, area bigint, objid bigint",
        [(0.5, 21, 2), (1.0, 80, 8)],
    )
    merged_df = reconcile.merge_features(features, new_df, manifest)
    assert collect_sorted(merged_df, "objid", "origin", "area", "solidity") == [
        (1, "earlier", None, None),
        (2, "new", 21, 0.5),
    ]
    assert collect_sorted(
        reconcile.merge_features(merged_df, new_df, manifest)
    ) == collect_sorted(merged_df)


def test_reconcile_counts_summarises_folder(manifest, listing, features):
    assert dict(
        reconcile.reconcile_counts(manifest, manifest, listing, features).collect()
    ) == {
        "validated": 4,
        "objects": 4,
        "originals": 3,
        "pending": 3,
        "feature_rows": 4,
        "duplicate_rows": 2,
        "images": 2,
        "orphans": 1,
    }
