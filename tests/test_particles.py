from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from driftset.functions.shape import SHAPE_FEATURES, get_feature_family
from driftset.operators import rasters
from driftset.operators.particles import (
    measure_particles,
    particle_features,
    particle_regions,
)
from driftset.pixels import png
from driftset.plans.originals import measure_files
from driftset.runtime import configured
from driftset.settings import ImageSettings
from tests import by_hand
from tests.by_hand import image_from_ascii, to_raster
from tests.support import explain_plan, collect_sorted, table

UNCROPPED = ImageSettings(crop=0)


def pictures(spark, *images):
    return table(
        spark,
        "image_rasters",
        [(i, to_raster(image)) for i, image in enumerate(images)],
    )


def collect_measurements(df, settings=UNCROPPED, features=SHAPE_FEATURES):
    return sorted(measure_particles(df, settings, features).collect())


def make_noise_images(count, seed):
    """Yield noise images of varying density to exercise holes, ties and diagonal connectivity."""
    rng = np.random.default_rng(seed)
    for _ in range(count):
        shape = rng.integers(1, 28, 2)
        mask = rng.random(shape) < rng.choice([0.0, 0.05, 0.3, 0.45, 0.6, 0.9, 1.0])
        yield np.where(mask, rng.integers(0, 256, shape), 255).tolist()


@pytest.mark.parametrize(
    "settings",
    [
        UNCROPPED,
        ImageSettings(
            crop=3, decorner=True, threshold=60, dilate_erode=1, save_particle=False
        ),
        ImageSettings(crop=1, threshold=200, dilate_erode=3),
    ],
)
def test_all_features_and_images_match_reference_implementation(spark, settings):
    images = list(make_noise_images(250, seed=settings.threshold))
    rows = collect_measurements(
        pictures(spark, *images), settings, [*SHAPE_FEATURES, "png", "saved_pixels"]
    )
    assert len(SHAPE_FEATURES) == 65
    for row, image in zip(rows, images, strict=True):
        expected = by_hand.measure(image, settings)
        by_hand.assert_features(row, expected, SHAPE_FEATURES)
        assert (row.png and by_hand.decode_first_channel(row.png)) == expected.get(
            "saved"
        )
        assert row.saved_pixels == (row.png and np.size(expected["saved"]))


def test_known_shapes(spark):
    feature_names = ["area", "filled_area", "convex_area", "euler_number", "perimeter"]
    feature_names += [
        "major_axis_length",
        "minor_axis_length",
        "eccentricity",
        "moments_hu_0",
    ]
    ring = ("#####", "#...#", "#...#", "#...#", "#####")
    shapes = {
        ("#",): (1, 1, 1, 1, 0, 0, 0, 0, 0),
        ("#####",): (5, 5, 5, 1, 3, 5.656854, 0, 1, 0.4),
        ("#..", ".#.", "..#"): (3, 3, 3, 1, 1.414214, 4.618802, 0, 1, 0.444444),
        ("#####",) * 3: (15, 15, 15, 1, 12, 5.656854, 3.265986, 0.816497, 0.177778),
        ring: (16, 25, 25, 0, 16, 6.633250, 6.633250, 0, 0.34375),
        (".#.", "#.#", ".#."): (4, 4, 5, 0, 5.656854, 2.828427, 2.828427, 0, 0.25),
    }
    rows = collect_measurements(
        pictures(spark, *(image_from_ascii(*lines) for lines in shapes)),
        features=feature_names,
    )
    for row, expected in zip(rows, shapes.values(), strict=True):
        assert [row[name] for name in feature_names] == pytest.approx(
            expected, abs=1e-6
        )


def test_hu_moments_are_translation_and_rotation_invariant_and_detect_reflection(spark):
    shape = np.array(image_from_ascii("####.", "#....", "###..", "#....", "#...."))
    padded = np.pad(shape, ((7, 0), (2, 9)), constant_values=255)
    variants = [shape, padded, np.rot90(shape), shape.T]
    rows = collect_measurements(
        pictures(spark, *variants), features=get_feature_family("moments_hu")
    )
    original, translated, rotated, mirrored = (np.array(row[2:]) for row in rows)
    assert original[6] != 0
    assert translated.tolist() == original.tolist()
    assert rotated == pytest.approx(original)
    assert mirrored == pytest.approx(original * [1, 1, 1, 1, 1, 1, -1])


def test_malformed_rasters_become_error_rows(spark):
    valid_raster = to_raster(by_hand.with_scale_bar(image_from_ascii("##")))
    cases = [
        (valid_raster, None),
        (None, "unreadable"),
        (valid_raster | {"data": None}, "unreadable"),
        (valid_raster | {"channels": None}, "unreadable"),
        (valid_raster | {"data": valid_raster["data"][1:]}, "unreadable"),
        (valid_raster | {"width": 0, "data": b""}, "unreadable"),
        (valid_raster | {"width": -2, "channels": -1}, "unreadable"),
        (dict.fromkeys(valid_raster, 2**31 - 1) | {"data": b"x"}, "unreadable"),
        (to_raster([[0]] * 31), "too_short"),
        (to_raster(by_hand.with_scale_bar([[251, 255]])), "blank"),
    ]
    df = table(
        spark, "image_rasters", [(i, image) for i, (image, _) in enumerate(cases)]
    )
    rows = collect_measurements(df, ImageSettings())
    assert [row.error for row in rows] == [error for _, error in cases]
    assert all(row[2:] == (None,) * 65 for row in rows[1:])
    assert collect_sorted(particle_features(df, ["area"])) == [(0, 2)]
    assert collect_sorted(particle_regions(df), "objid") == [(0,)]


def test_regions_are_labelled_in_row_major_order_and_lowest_label_breaks_ties(spark):
    df = pictures(spark, image_from_ascii("#..##", ".....", "##..#"))
    assert collect_sorted(particle_regions(df, UNCROPPED).drop("objid")) == [
        (1, 1, 0, 0, 1, 1),
        (2, 2, 0, 3, 1, 2),
        (3, 2, 2, 0, 1, 2),
        (4, 1, 2, 4, 1, 1),
    ]
    (row,) = collect_measurements(
        df, features=["label", "n_regions", "foreground_share"]
    )
    assert row[2:] == (2, 4, 2 / 6)


def test_results_are_independent_of_batch_size_and_partitioning(spark):
    large_image = np.where(np.random.default_rng(0).random((800, 700)) < 0.5, 90, 255)
    df = pictures(spark, large_image, *make_noise_images(60, seed=1))
    expected = collect_measurements(df.coalesce(1))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_measurements(df.repartition(8)) == expected


def test_supports_per_row_settings(spark):
    image = next(
        img
        for img in make_noise_images(50, seed=5)
        if len(img) > 15 and np.mean(img) < 230
    )
    row_settings = [
        UNCROPPED,
        ImageSettings(2, True, 90, 2),
        ImageSettings(0, False, 300, 0),
    ]
    df = table(
        spark,
        "objid int, own struct<crop: int, decorner: boolean, threshold: int, dilate_erode: int>,"
        f" image {rasters.IMAGE_TYPE}",
        [
            (i, asdict(settings), to_raster(image))
            for i, settings in enumerate(row_settings)
        ],
    )
    for row, settings in zip(
        collect_measurements(df.coalesce(1), col("own")), row_settings, strict=True
    ):
        by_hand.assert_features(row, by_hand.measure(image, settings), SHAPE_FEATURES)


def test_morphological_closing_larger_than_image_fills_mask(spark):
    settings = ImageSettings(crop=0, dilate_erode=10**6)
    masks_df = rasters.compute_foreground_masks(
        pictures(spark, image_from_ascii("#..", "..."), image_from_ascii("..")),
        settings,
    )
    assert collect_sorted(masks_df, "objid", "n_foreground", "n_closed") == [
        (0, 1, 6),
        (1, 0, 0),
    ]


def test_cleaning_keeps_red_channel_and_whitens_only_values_below_twenty(spark):
    df = pictures(spark, [[[19, 0, 0], [20, 0, 0]], [[250, 1, 2], [255, 9, 9]]])
    cleaned = rasters.clean_images(df, ImageSettings(crop=0, decorner=True)).first()
    assert list(cleaned.image.data) == [0, 235, 5, 0]
    assert (cleaned.n_whitened, cleaned.pixel_sum) == (1, 240)
    assert list(rasters.clean_images(df, ImageSettings(crop=1)).first().image.data) == [
        236,
        235,
    ]


def test_colour_mode_detects_particle_with_saturated_red_and_preserves_channels(spark):
    white, red = [255, 255, 255, 0], [255, 55, 5, 200]
    df = pictures(
        spark, [[white, red, red], [white, white, red]], image_from_ascii("#", ink=55)
    )
    features = ["area", "mean_intensity", "mean_red", "mean_green", "mean_blue", "png"]
    colour_row, grey_row = collect_measurements(
        df, ImageSettings(crop=0, grayscale=False), features
    )
    assert colour_row[2:-1] == (3, 250, 0, 200, 250)
    assert png.decode_all([colour_row.png])[0].tolist() == [
        [red, red],
        [[255] * 4, red],
    ]
    assert grey_row[2:-1] == (1, 200, 200, 200, 200)
    assert collect_measurements(df)[0].error == "blank"


def test_decoding_distinguishes_missing_from_unreadable(spark):
    contents = [by_hand.encode_png([[[1, 2]]], filters=[3]), None, b""]
    df = table(spark, "objid int, content binary", enumerate(contents))
    decoded_df = rasters.decode_images(df)
    assert collect_sorted(
        decoded_df, "objid", "error", "image.channels", "image.data"
    ) == [
        (0, None, 2, b"\1\2"),
        (1, "missing", None, None),
        (2, "unreadable", None, None),
    ]


def test_highly_compressed_large_images_are_decoded_in_small_batches(spark):
    def make_large_png(area):
        image = np.full((2000, 2000, 1), 255, np.uint8)
        image[0, :area] = 0
        return png.encode(image)

    df = table(
        spark,
        "objid int, content binary",
        [(i, make_large_png(i)) for i in range(1, 8)],
    )
    result_df = measure_files(df.coalesce(1), features=["area"])
    assert collect_sorted(result_df) == [(i, None, i) for i in range(1, 8)]


def test_measurement_uses_one_arrow_pass_without_shuffle_and_prunes_unused_sums(
    spark, capsys
):
    plan = explain_plan(
        particle_features(pictures(spark, image_from_ascii("#")), ["solidity"]), capsys
    )
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan
    assert "n_in_hull" in plan and "mu_0_0" not in plan


def test_unknown_features_and_negative_settings_are_rejected(spark):
    with pytest.raises(ValueError, match="roundness"):
        measure_particles(pictures(spark), features=["area", "roundness"])
    with pytest.raises(ValueError, match="crop"):
        ImageSettings(crop=-1)
