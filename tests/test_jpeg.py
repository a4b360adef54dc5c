import numpy as np
import pytest

from driftset.batches import apply_steps
from driftset.operators.reconcile import build_image_manifest
from driftset.plans.dataset import Dataset
from driftset.plans.measure import measure_dataset
from driftset.plans.originals import measure_files
from driftset.plans.projects import build_project_datasets
from driftset.queries import images, streams
from driftset.runtime import configured
from driftset.settings import ImageSettings
from driftset.sources import jpeg, jpeg_stacks
from tests.by_hand import encode_png
from tests.small_catalogue import VAULT, small_catalogue
from tests.support import (
    read_file_tree,
    make_catalogue,
    collect_sorted,
    table,
    make_vault,
)


def jpeg_file(spark, picture) -> bytes:
    """Encode an image as JPEG using the JVM's ImageIO writer."""
    java = spark.sparkContext._jvm
    image = java.javax.imageio.ImageIO.read(
        java.java.io.ByteArrayInputStream(encode_png(picture))
    )
    output = java.java.io.ByteArrayOutputStream()
    java.javax.imageio.ImageIO.write(image, "jpeg", output)
    return bytes(output.toByteArray())


def make_square_image(colour):
    """Build a square particle aligned to JPEG blocks, so compression keeps its edges sharp."""
    image = np.full((80, 48, len(colour)), 255)
    image[16:32, 16:32] = colour
    return image


def test_channels_are_decoded_in_rgb_order(spark):
    content = jpeg_file(spark, make_square_image([5, 105, 205]))
    files_df = table(spark, "objid bigint, content binary", [(-1, content)])
    settings = ImageSettings(threshold=100, grayscale=False)
    row = measure_files(
        files_df, settings, ["mean_red", "mean_green", "mean_blue"]
    ).first()
    assert row == (
        -1,
        None,
        *(pytest.approx(intensity, abs=10) for intensity in (250, 150, 50)),
    )


def test_jpeg_and_png_originals_are_measured_in_one_run(spark, folder, tmp_path):
    grey_jpeg = jpeg_file(spark, make_square_image([55]))
    # The last two files are synthetic and intentionally corrupt.
    contents = [
        encode_png(make_square_image([55])),
        grey_jpeg,
        jpeg_file(spark, make_square_image([55, 200, 250])),
        None,
    ]
    contents += [grey_jpeg[:-20], b"\xff\xd8\xff no picture \xff\xd9"]
    vault = make_vault(
        spark, tmp_path, {str(i): content for i, content in enumerate(contents)}
    )
    labelled_df = spark.range(6).selectExpr(
        "id as objid", "'a' as taxon", "string(id) img_file_name"
    )

    dataset = Dataset(spark, folder)
    settings = ImageSettings(threshold=100)
    measure_dataset(dataset, build_image_manifest(labelled_df), settings, vault=vault)
    assert collect_sorted(
        dataset.measurements.read(), "objid", "error", "area", "mean_intensity"
    ) == [
        *((objid, None, 256, pytest.approx(200, abs=8)) for objid in range(3)),
        (3, "missing", None, None),
        (4, "unreadable", None, None),
        (5, "unreadable", None, None),
    ]
    assert sorted(read_file_tree(folder / "imgs")) == ["a/0.png", "a/1.png", "a/2.png"]


def test_jpeg_originals_use_per_project_folder_and_settings(spark, folder, tmp_path):
    content = jpeg_file(spark, make_square_image([55]))
    catalogue = small_catalogue(
        spark,
        tmp_path / "tables",
        vault_files=[{"path": path, "content": content} for path in VAULT],
        project_settings=[
            (10, "particles", "level1", 0.0, 0.0, 31, False, 100, 0, True),
            (20, "whole", "level2", 0.0, 0.0, 40, False, 100, 0, False),
        ],
    )
    summary_df = build_project_datasets(catalogue, folder)
    assert collect_sorted(
        summary_df, "project_id", "n_measured", "saved_pixels / n_measured"
    ) == [
        (10, 4, 16 * 16),
        (10, 9, 16 * 16),
        (20, 12, 40 * 48),
    ]
    assert folder.length("project_10/imgs/egg%2Fcyst é/2.png")


def test_returns_one_row_per_file_and_flags_corrupt_files(spark):
    valid_jpeg = jpeg_file(spark, make_square_image([55]))
    # Synthetic files; all but the first two are intentionally corrupt.
    contents = [
        valid_jpeg,
        valid_jpeg,
        valid_jpeg[:-20],
        b"",
        None,
        b"\xff\xd8\xff no picture \xff\xd9",
    ]
    files_df = table(spark, "name string, content binary", zip("aabcde", contents))
    assert collect_sorted(
        measure_files(files_df, ImageSettings(threshold=100), ["area"])
    ) == [
        *[("a", None, 256)] * 2,
        ("b", "unreadable", None),
        ("c", "unreadable", None),
        ("d", "missing", None),
        ("e", "unreadable", None),
    ]


def test_results_are_independent_of_files_per_round(spark, monkeypatch):
    contents = [
        jpeg_file(spark, make_square_image([grey])) for grey in range(0, 120, 10)
    ]
    files_df = table(
        spark, "objid bigint, content binary", enumerate(contents)
    ).repartition(2)
    settings = ImageSettings(threshold=100)
    round_sizes = []
    original_rounds = jpeg._rounds
    expected = collect_sorted(measure_files(files_df, settings))

    def record_round_sizes(df):
        for folders in original_rounds(df):
            round_sizes.append(
                df.filter(df[jpeg.STAGING_KEY_COLUMNS[0]].isin(folders)).count()
            )
            yield folders

    monkeypatch.setattr(jpeg, "_rounds", record_round_sizes)
    small_batch_conf = {
        jpeg.FILES_PER_ROUND: "5",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with configured(spark, small_batch_conf):
        assert collect_sorted(measure_files(files_df, settings)) == expected
    assert sum(round_sizes) == 12 and max(round_sizes) <= 5


def progressive_file(spark, picture) -> bytes:
    java = spark.sparkContext._jvm
    image_io = java.javax.imageio.ImageIO
    output = java.java.io.ByteArrayOutputStream()
    image = image_io.read(java.java.io.ByteArrayInputStream(encode_png(picture)))
    writer = image_io.getImageWritersByFormatName("jpeg").next()
    options = writer.getDefaultWriteParam()
    stream = image_io.createImageOutputStream(output)
    options.setProgressiveMode(java.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream)
    writer.write(None, java.javax.imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(output.toByteArray())


def with_colour_profile(spark, content: bytes) -> bytes:
    awt_color = spark.sparkContext._jvm.java.awt.color
    profile = awt_color.ICC_Profile.getInstance(
        awt_color.ColorSpace.CS_LINEAR_RGB
    ).getData()
    payload = b"ICC_PROFILE\0\1\1" + bytes(profile)
    return (
        content[:20]
        + b"\xff\xe2"
        + (len(payload) + 2).to_bytes(2)
        + payload
        + content[20:]
    )


def test_small_files_staged_as_tiff_stacks_match_individual_decoding(spark, folder):
    rng = np.random.default_rng(0)
    noise_images = [
        rng.integers(0, 256, (33 + i, 44 - i, n)) for i in range(5) for n in (1, 3)
    ]
    contents = [
        encode(spark, image)
        for image in noise_images
        for encode in (jpeg_file, progressive_file)
    ]
    contents += [
        with_colour_profile(spark, content) for content in (contents[2], contents[6])
    ]
    # Synthetic files, two of them intentionally corrupt: one has no quantisation tables and one
    # has an invalid Huffman table.
    valid_jpeg = jpeg_file(spark, make_square_image([55]))
    contents += [valid_jpeg, valid_jpeg.replace(b"\xff\xdb", b"\xff\xfe")]
    contents += [valid_jpeg.replace(b"\0\1\5\1", b"\5\1\0\1", 1)]

    reference_dir = folder / "alone"
    staging_dir = folder / "staging"
    for number, content in enumerate(contents):
        reference_dir.write(str(number), content)
    expected = collect_sorted(
        spark.read.format("image").load(reference_dir.pattern).select("image.*"),
        "int(split_part(origin, '/', -1))",
        "if(height > 0, struct(height, width, nChannels, data), null)",
    )
    files_df = table(spark, "number int, content binary", enumerate(contents)).coalesce(
        1
    )
    staged_df = spark.createDataFrame(
        apply_steps(files_df, jpeg.stage_jpegs_step(staging_dir)).toArrow()
    )
    stacks = [
        file
        for path, file in read_file_tree(staging_dir).items()
        if path.endswith(".tif")
    ]
    assert sorted(len(jpeg_stacks.read_strips(stack)) for stack in stacks) == [
        2,
        2,
        5,
        5,
        5,
        5,
    ]
    rounds = [
        collect_sorted(df, "number", "image")
        for df in jpeg.decode_in_rounds(staged_df, staging_dir)
    ]
    assert rounds == [[*expected[:22], expected[23]], [expected[22], expected[24]]]
    assert [number for number, image in expected if image is None] == [23, 24]


@pytest.mark.parametrize(
    "query", [images.measure_colour_images, streams.stream_measure_images]
)
def test_vault_queries_measure_jpeg_files(spark, tmp_path, query):
    file = {
        "path": "a.jpg",
        "content": jpeg_file(spark, make_square_image([5, 105, 205])),
    }
    make_catalogue(spark, tmp_path, vault_files=[file])
    (row,) = query(spark, str(tmp_path)).collect()
    assert row.error is None and 256 <= row.area <= 18 * 18
