"""Compare image queries with per-pixel reference implementations, as SQL cannot decode images."""

import hashlib
from functools import cache

import numpy as np
import pytest
from driftset.queries import images, streams
from driftset.queries.sql import with_shared_ctes
from driftset.settings import ImageSettings
from tests import by_hand
from tests.support import collect_sorted, run_sql

measure_file = cache(by_hand.measure_file)

LABELLED_SQL = (
    "SELECT * FROM labelled_objects LEFT JOIN vault_files ON path = img_file_name"
)


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


def query_records_by_key(tables_dir, sql, key="objid"):
    return {
        row[key]: row for row in run_sql(tables_dir, with_shared_ctes(sql)).to_pylist()
    }


def pair_with_expected(df, expected, key="objid"):
    rows = df.collect()
    assert sorted(row[key] for row in rows) == sorted(expected)
    return [(row, expected[row[key]]) for row in rows]


def fingerprint(image):
    pixels = np.array(image, np.uint8)
    return (*pixels.shape, hashlib.sha256(pixels.tobytes()).hexdigest())


def usable_rasters(tables_dir):
    sql = """SELECT objid, list(line ORDER BY r) AS picture
             FROM (SELECT objid, r, list(v ORDER BY c) AS line FROM cropped_pixels GROUP BY ALL)
             GROUP BY objid"""
    return {
        objid: row["picture"]
        for objid, row in query_records_by_key(tables_dir, sql).items()
    }


def test_decode_images(spark, tables):
    files = query_records_by_key(tables, "SELECT * FROM vault_files", "path")
    for row, file in pair_with_expected(
        images.decode_images(spark, str(tables)), files, "path"
    ):
        image = by_hand.decode_first_channel(file["content"])
        if image is None:
            assert row[1:] == ("unreadable", None, None, None, None)
        else:
            height, width, digest = fingerprint(image)
            assert (row.error, row.height, row.width) == (None, height, width)
            assert (row.pixel_sha256 == digest) == (row.channels == 1)


def test_particle_cutouts(spark, tables):
    uncropped = ImageSettings(crop=0)
    results = {
        objid: by_hand.measure(image, uncropped)
        for objid, image in usable_rasters(tables).items()
    }
    assert collect_sorted(images.particle_cutouts(spark, str(tables))) == sorted(
        (objid, *fingerprint(result["saved"]))
        for objid, result in results.items()
        if "saved" in result
    )


def test_export_whole_images(spark, tables):
    rasters = usable_rasters(tables)
    labelled = query_records_by_key(tables, LABELLED_SQL)
    assert collect_sorted(images.export_whole_images(spark, str(tables))) == sorted(
        (objid, row["taxon"], row["dest"], *fingerprint(rasters[objid]))
        for objid, row in labelled.items()
        if objid in rasters
    )


def test_colour_measurement_matches_reference_on_grey_and_never_shrinks_rgb_area(
    spark, tables
):
    files = query_records_by_key(tables, "SELECT * FROM vault_files", "path")
    for row, file in pair_with_expected(
        images.measure_colour_images(spark, str(tables)), files, "path"
    ):
        red_channel_result = measure_file(file["content"])
        if row.channels in (3, 4) and not red_channel_result["error"]:
            assert row.area >= red_channel_result["area"]
            assert row.mean_intensity >= max(
                row.mean_red, row.mean_green, row.mean_blue
            )
        elif row.channels not in (3, 4):
            feature_names = ["area", "perimeter", "solidity", "mean_intensity"]
            by_hand.assert_features(row, red_channel_result, feature_names)


def test_stream_measure_images(spark, tables):
    files = query_records_by_key(tables, "SELECT * FROM vault_files", "path")
    for row, file in pair_with_expected(
        streams.stream_measure_images(spark, str(tables)), files, "path"
    ):
        by_hand.assert_features(row, measure_file(file["content"]), row.__fields__[2:])
