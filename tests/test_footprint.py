"""Tests for the disk usage, memory usage and file I/O of jobs that process many files."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftset.functions.shape import SHAPE_FEATURES
from driftset.operators.rasters import decode_step
from driftset.operators.reconcile import build_image_manifest
from driftset.pixels import png
from driftset.plans import finalise
from driftset.plans.dataset import Dataset
from driftset.plans.measure import measure_dataset
from driftset.plans.originals import measure_files
from driftset.queries import images
from driftset.runtime import configured
from driftset.settings import ImageSettings
from driftset.sources.files import write_files_step
from driftset.sources.vault import _RowReader
from tests.small_catalogue import small_catalogue
from tests.support import read_file_tree, explain_plan, collect_sorted


def inode(folder, path: str) -> int:
    return Path(folder.path, path).stat().st_ino


def test_released_images_are_hard_linked_and_isolated_from_dataset_changes(
    spark, folder
):
    folder.write("imgs/a/1.png", b"first")
    folder.write("notes.txt", b"first")
    Path(folder.path, "imgs/a/2.png").symlink_to("../../notes.txt")
    release = finalise.publish(Dataset(spark, folder)).folder
    assert inode(release, "imgs/a/1.png") == inode(folder, "imgs/a/1.png")

    folder.write("imgs/a/1.png", b"second")
    Path(folder.path, "notes.txt").write_bytes(b"second")
    assert {
        release.read(path) for path in ("imgs/a/1.png", "imgs/a/2.png", "notes.txt")
    } == {b"first"}
    with configured(spark, {finalise.LINK_IMAGES: "false"}):
        copied_release = finalise.publish(Dataset(spark, folder)).folder
    assert inode(copied_release, "imgs/a/1.png") != inode(folder, "imgs/a/1.png")


def test_settings_change_overwrites_images_in_place_unless_linked_to_release(
    spark, folder, tmp_path, monkeypatch
):
    catalogue = small_catalogue(spark, tmp_path / "tables")
    dataset = Dataset(spark, folder)
    manifest = build_image_manifest(catalogue.labelled().filter("objid < 4"))
    # Changing the settings invalidates every saved row, so no file existence checks are needed.
    monkeypatch.delattr(Dataset, "with_presence")

    def measure(**settings) -> tuple[dict, dict]:
        measure_dataset(
            dataset, manifest, ImageSettings(**settings), vault=catalogue.vault()
        )
        contents = read_file_tree(folder / "imgs")
        return contents, {path: inode(folder / "imgs", path) for path in contents}

    crops, inodes = measure()
    full_images, new_inodes = measure(save_particle=False)
    assert new_inodes == inodes and all(
        len(full_images[path]) > len(crops[path]) for path in crops
    )
    assert measure() == (crops, inodes)

    release = finalise.publish(dataset)
    assert measure(save_particle=False)[0] == full_images
    assert read_file_tree(release.folder / "imgs") == crops


@pytest.mark.parametrize("content", [b"", b"ab", b"abcdefgh"])
def test_overwrite_with_new_size_writes_full_page_to_avoid_read(
    folder, monkeypatch, content
):
    folder.write("a", b"first")
    original_write, write_sizes = os.write, []

    def spy_write(fd, data):
        write_sizes.append(len(data))
        return original_write(fd, data)

    monkeypatch.setattr(os, "write", spy_write)
    assert folder.overwrite("a", content)
    assert (write_sizes, folder.read("a")) == ([4096], content)


def test_features_are_not_materialized_in_scratch_folder(spark, own_folder):
    files = spark.createDataFrame(
        [(png.encode(np.zeros((33, 3, 1), np.uint8)),)], "content binary"
    )
    assert collect_sorted(
        measure_files(files, scratch=own_folder), "error", "area"
    ) == [(None, 6)]
    assert set(SHAPE_FEATURES).isdisjoint(
        pq.read_table(f"{own_folder.path}/rows").column_names
    )


@pytest.mark.parametrize("has_links", [True, False])
def test_new_files_are_committed_by_hard_link_when_supported(
    folder, monkeypatch, has_links
):
    original_link, linked_contents = os.link, []

    def spy_link(src, dst):
        if not has_links:
            raise PermissionError
        original_link(src, dst)
        linked_contents.append(Path(dst).read_bytes())

    monkeypatch.setattr(os, "link", spy_link)
    with folder.staging_near("a/1") as staging:
        for path, content in [("a/1", b"one"), ("b/2", b"two"), ("a/1", b"again")]:
            folder.write(path, content, staging)
        assert read_file_tree(folder) == {"a/1": b"again", "b/2": b"two"}
    assert linked_contents == [b"one", b"two"] * has_links


def test_exported_images_are_read_back_by_one_python_worker_per_task(
    spark, tmp_path, capsys
):
    image = {"height": 33, "width": 3, "channels": 1, "data": bytes(99)}
    small_catalogue(spark, tmp_path, image_rasters=[{"objid": 1, "image": image}])
    exported_df = images.export_whole_images(spark, str(tmp_path))
    assert explain_plan(exported_df, capsys).count("MapInArrow") == 1
    assert collect_sorted(exported_df, "objid", "height", "width") == [(1, 2, 3)]


def test_decode_step_respects_pixel_limit():
    batch = pa.record_batch(
        {"content": [png.encode(np.zeros((10, 10, 1), np.uint8))] * 50}
    )
    assert len(decode_step(at_once=1000).compute(batch)["image"]) == 10


def test_task_uses_single_staging_folder_and_cleans_it_up(folder):
    batches = (
        pa.record_batch({"path": [f"a/{i}"], "content": [b"x"]}) for i in range(5)
    )
    schema = pa.schema({"path": pa.string(), "length": pa.int64()})
    output_batches = write_files_step(folder, "path", "content").run(batches, schema)
    assert (
        len(
            {
                staging_dir
                for _ in output_batches
                for staging_dir in Path(folder.path).glob("a/.*")
            }
        )
        == 1
    )
    assert sorted(os.listdir(f"{folder.path}/a")) == list("01234")


def test_large_vault_row_group_is_read_with_bounded_memory(tmp_path):
    contents = [i.to_bytes(4) * 2_000 for i in range(5_000)]
    part_path = tmp_path / "part"
    pq.write_table(
        pa.table({"content": contents}),
        part_path,
        row_group_size=4_000,
        write_batch_size=64,
    )
    reader = _RowReader()
    baseline_bytes = pa.total_allocated_bytes()
    for row_indices in ([0, 0, 1, 700], [3_999], [4_000, 4_999], [3]):
        result = reader(
            pa.record_batch(
                {"part": [part_path.as_uri()] * len(row_indices), "row": row_indices}
            )
        )
        assert result["content"] == [contents[i] for i in row_indices]
        assert pa.total_allocated_bytes() - baseline_bytes < 12 << 20
