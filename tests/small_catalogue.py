"""A synthetic 30-object catalogue covering every kind of data quality issue, for end-to-end tests."""

from __future__ import annotations

from pathlib import Path

from driftset.catalogue import Catalogue
from tests.by_hand import image_from_ascii, encode_png, with_scale_bar
from tests.support import make_catalogue

TAXONOMY = [
    (1, ["Calanoida", "Copepoda", "life"]),
    (2, ["Oithona", "Copepoda", "life"]),
    (3, ["cyst", "life"]),
    (4, ["dust"]),
]
SHEET = [
    {"id": 1, "level1": "Copepoda", "level2": "living"},
    {"id": 2, "level1": " Copepoda", "level2": "living"},
    {"id": 3, "level1": "egg/cyst é", "level2": "living"},
    {"id": 4, "level1": "dust"},
    {"id": 4, "level1": "fibre"},
]
COLUMNS = [
    (10, "perim.", "number"),
    (10, "x", "number"),
    (20, "remark", "text"),
    (30, "gain", "number"),
]


def _make_object(objid: int, **overrides) -> dict:
    project_id = 10 + objid % 2 * 10
    txo_id = 1 + objid % 3
    return {
        "objid": objid,
        "project_id": project_id,
        "sample_id": project_id,
        "status": "V",
        "txo_id": txo_id,
        "txo_display_name": f"taxon {txo_id}",
        "img_file_name": f"s/{objid}.png",
        "obj_latitude": float(project_id),
        "obj_longitude": 5.0,
        "free": {"perim.": str(objid), "x": "1", "remark": 'seen, "twice"\n'},
    } | overrides


OBJECTS = [_make_object(objid) for objid in range(22)] + [
    _make_object(22, img_file_name="s/0.png"),
    _make_object(23, img_file_name="s/black"),
    _make_object(24, img_file_name="s/empty.png"),
    _make_object(25, img_file_name="s/absent.png"),
    _make_object(26, img_file_name=None, sample_id=None),
    _make_object(27, txo_id=4),
    _make_object(28, txo_id=None),
    _make_object(29, status="P"),
]
VAULT = {
    f"s/{objid}.png": encode_png(
        with_scale_bar(image_from_ascii("#" * (objid + 2) + ".#")), filters=[objid % 5]
    )
    for objid in (*range(22), 27, 28, 29)
} | {
    "s/black": encode_png(with_scale_bar(image_from_ascii("###", ink=5))),
    "s/empty.png": b"",
}


def small_catalogue(spark, folder: Path, **overrides) -> Catalogue:
    rows_by_table = {
        "catalogue_objects": OBJECTS,
        "project_samples": [(10, 10), (20, 20)],
        "project_columns": COLUMNS,
        "taxonomy": TAXONOMY,
        "grouping_sheet": SHEET,
        "vault_files": [
            {"path": path, "content": content} for path, content in VAULT.items()
        ],
    }
    return make_catalogue(spark, folder, **rows_by_table | overrides)
