import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftset.cli import main
from driftset.plans.dataset import LABEL_TABLE, NATIVE_TABLE, SHAPE_TABLE, Dataset
from driftset.plans.finalise import Release
from driftset.runtime import get_scratch_folder
from driftset.sources.versions import VersionedTable
from tests.small_catalogue import VAULT, small_catalogue
from tests.support import collect_sorted

SETTINGS = """
level = "level2"
projects = [10]
useless_features = []

[images]
dilate_erode = 1
"""


@pytest.fixture
def tables(spark, tmp_path):
    return small_catalogue(spark, tmp_path / "tables", vault_files=[]).folder.path


def test_build_reads_settings_sheet_and_vault_from_files(spark, tables, folder, capsys):
    for path, content in VAULT.items():
        folder.write(f"vault/{path}", content)
    folder.write("settings.toml", SETTINGS.encode())
    folder.write("sheet.csv", b"id,level2\n1,drifter\n")
    path_options = {
        "folder": "set",
        "settings": "settings.toml",
        "sheet": "sheet.csv",
        "vault": "vault",
    }
    main(
        [
            "build",
            f"--tables={tables}",
            *(f"--{k}={folder.path}/{v}" for k, v in path_options.items()),
        ]
    )

    release = Release(spark, Dataset(spark, folder / "set").releases.current())
    assert collect_sorted(release.table(LABEL_TABLE), "objid", "taxon") == [
        (objid, "drifter") for objid in range(0, 25, 6)
    ]
    assert release.table(NATIVE_TABLE).columns == ["objid", "perim.", "x"]
    assert collect_sorted(release.table(SHAPE_TABLE), "objid", "area")[0] == (0, 4)

    main(["archive", f"--folder={folder.path}/set", f"--output={folder.path}/packed"])
    assert "part-00000-000.tar" in capsys.readouterr().out
    path_args = [
        f"--archives={folder.path}/packed/v000001",
        f"--output={folder.path}/all.parquet",
    ]
    main(["load", "--name=set", *path_args])
    assert VersionedTable(spark, folder / "all.parquet").read().count() == 5

    folder.write("set/imgs/by hand/1.png", b"x")
    main(["orphans", f"--folder={folder.path}/set"])
    assert "imgs/by hand/1.png" in capsys.readouterr().out


def test_extract_reads_saved_responses_and_uses_configured_compression(
    spark, tables, folder
):
    detail = ["V", 1, "taxon 1", "a.png", 1.5, None, "2.5"]
    page = {"project_id": 10, "sample_id": 10, "object_ids": [7], "details": [detail]}
    folder.write("pages/1.jsonl", json.dumps(page | {"fields": ["perim."]}).encode())
    folder.write("settings.toml", b"compression = 'zstd'")
    path_options = {"folder": "out", "settings": "settings.toml", "responses": "pages"}
    main(
        [
            "extract",
            f"--tables={tables}",
            *(f"--{k}={folder.path}/{v}" for k, v in path_options.items()),
        ]
    )

    extraction = Dataset.of_project(spark, folder / "out", 10).extraction
    assert collect_sorted(extraction.read(), "objid", "fre_perim_", "fre_x") == [
        (7, 2.5, None)
    ]
    (part_path,) = Path(extraction.current().path).glob("part-*")
    assert pq.read_metadata(part_path).row_group(0).column(0).compression == "ZSTD"


def test_build_uses_project_settings_and_cleans_up_scratch_files(
    spark, folder, tmp_path
):
    project_settings = [(20, "name", "level2", 1.0, 0.0, 31, False, 4, 1, True)]
    tables = small_catalogue(
        spark, tmp_path / "tables", project_settings=project_settings
    ).folder.path
    entries_before = set(get_scratch_folder(spark).entries())
    main(["build", f"--tables={tables}", f"--folder={folder.path}", "--project=20"])

    dataset = Dataset(spark, folder)
    labels = collect_sorted(dataset.labels.read(), "objid % 2", "taxon", "set")
    assert set(labels) == {(1, "living", "val")}
    assert collect_sorted(dataset.shape_features.read(), "objid", "area")[0] == (1, 5)
    leftover_prefixes = {
        name.split("-")[0]
        for name, _ in set(get_scratch_folder(spark).entries()) - entries_before
    }
    assert leftover_prefixes <= {"code", "rdd"}


def test_extract_and_projects_commands_share_output_folders(spark, folder, tmp_path):
    project_settings = [(20, "name", "level2", 0.1, 0.1, 31, False, 4, 0, True)]
    tables = small_catalogue(
        spark, tmp_path / "tables", project_settings=project_settings
    ).folder.path
    for command in ("extract", "projects"):
        main([command, f"--tables={tables}", f"--folder={folder.path}"])
    dataset = Dataset.of_project(spark, folder, 20)
    assert (dataset.extraction.read().count(), dataset.labels.read().count()) == (
        14,
        13,
    )


def test_query_writes_result_to_table(spark, tables, folder):
    main(
        [
            "query",
            "sampling_sites",
            f"--tables={tables}",
            f"--output={folder.path}/sites.tsv",
        ]
    )
    assert VersionedTable(spark, folder / "sites.tsv").read().count() == 2


def test_follow_runs_stream_once(tables, folder, capsys):
    main(
        [
            "follow",
            "class_inventory",
            "--once",
            f"--tables={tables}",
            f"--folder={folder.path}",
        ]
    )
    assert "/life/Copepoda" in capsys.readouterr().out


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert (
        "hole_features               Each particle's Euler number"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("settings", "option", "message"),
    [
        ("[images]\ntreshold = 3", "--stages=extract", "treshold"),
        (
            "[images]\ndecorner = 'no'",
            "--stages=extract",
            "decorner must be true or false",
        ),
        ("val_share = 15", "--stages=extract", "val_share must lie between 0 and 1"),
        ("compression = 'zip'", "--stages=extract", "unknown compression"),
        ("", "--stages=measure", "has not been written yet"),
        ("", "--project=1", "project 1 has no settings"),
        ("", "--vault=/no/such/mount", "is not mounted"),
    ],
)
def test_invalid_input_exits_with_error_message(
    tables, folder, capsys, settings, option, message
):
    folder.write("settings.toml", settings.encode())
    args = [
        f"--folder={folder.path}/set",
        f"--settings={folder.path}/settings.toml",
        option,
    ]
    with pytest.raises(SystemExit) as exc_info:
        main(["build", f"--tables={tables}", *args])
    assert exc_info.value.code and message in capsys.readouterr().err
