"""Synthetic tables that satisfy their key constraints but are otherwise full of edge cases."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.by_hand import encode_png, to_raster

NAMES = [
    "a",
    "A",
    "a b",
    "ab",
    "é小",
    "😀",
    "～",
    "a/b",
    "a<b",
    "b<a<c",
    "<",
    "50%",
    "..",
    ".",
    "_x",
]
NAMES += [
    'say "x", y',
    "it's",
    "back\\slash",
    "three\nli\r\nnes",
    "$1",
    "#",
    "[x]*",
    "null",
]
BLANKS = [None, "", "NA", " ", "\t"]
FIELD_VALUES = [
    "1",
    "2.5",
    "-0.0",
    " 7 ",
    "1e3",
    "1e999",
    "nan",
    "12,5",
    "1d",
    "\r\n",
    *BLANKS,
]
COORDINATES = [0.0, -0.0, 1.5, 90.0, -180.5, 1e-300, math.inf, math.nan, None]
EXTENSIONS = [".png", ".png", ".PNG", "", ".", ".png~", ".v2.jpg", " é.png", ".png\n"]
PROJECTS = [-1, 0, 7, 2**40]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return randomly generated rows, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    taxa = [0, -3, 2**62, *range(1, 30)]
    objids = [0, -1, 2**63 - 1, -(2**63), *range(1, 200)]
    paths = [
        f"{choice(['s', '_s', '..', '/s', 's/t'])}/{i}{choice(EXTENSIONS)}"
        for i in range(60)
    ]
    fields = [
        "area",
        "mean",
        "x",
        "a.b",
        "c-d e",
        "µ`'",
        "Mean",
        "objid",
        " padded\n",
        "",
        "*",
    ]

    def random_image() -> list:
        width = rng.randint(1, 9)
        grey_values = choice([[255], [0, 19, 20, 250, 251, 255, 255, 255]])
        return [
            rng.choices(grey_values, k=width)
            for _ in range(choice([1, 31, 32, 36, 40, 40]))
        ]

    def random_timestamp() -> datetime:
        return datetime(2025, 4, 5) + timedelta(hours=rng.randint(0, 48))

    def random_label() -> tuple:
        status = choice(["V"] * 7 + ["v", "V ", "P", None])
        return status, choice([*taxa, *[1] * 15, 99, None]), choice(NAMES[:3] + BLANKS)

    def random_cell() -> str | None:
        return choice([choice(BLANKS), *[choice(["", " ", "\t"]) + choice(NAMES)] * 4])

    def random_free_fields() -> dict | None:
        keys = rng.sample([*fields, "tag", "note", "Area"], rng.randint(0, 14))
        return choice(
            [None, *[{key: choice(FIELD_VALUES + ["3", "40"] * 4) for key in keys}] * 8]
        )

    label_changes = [
        (
            i,
            choice([*objids[:40], 1, 1, 999]),
            *random_label(),
            choice([1, 2, 3, None]),
            random_timestamp(),
            random_timestamp(),
        )
        for i in range(120)
    ]
    feature_keys = {
        (choice([*objids, 999]), datetime(2025, 1, choice([1, 2]))) for _ in range(200)
    }
    features = [(*key, choice([None, 5, 6])) for key in sorted(feature_keys)]
    folders = [
        "orig_imgs",
        "imgs",
        "imgs/a",
        "imgs/a%2Fb",
        "imgs/%2E%2E",
        "imgs/a/b",
        "Orig_x",
    ]
    stored_paths = {
        f"{choice(folders)}/{choice(objids)}{choice(EXTENSIONS)}" for _ in range(1500)
    }
    stored_paths |= {"", "orig_", "/"}
    return {
        "catalogue_objects": [
            (objid, choice(PROJECTS), choice([1, 1, 2, 3, 4, None]), *random_label())
            + (choice([*paths, *[paths[0]] * 30, "", "absent.png", None]),)
            + (choice(COORDINATES), choice(COORDINATES), random_free_fields())
            for objid in objids
        ],
        "project_samples": [
            (i, PROJECTS[i % 4], choice(NAMES + BLANKS)) for i in (1, 2, 3, 5)
        ],
        "project_columns": [
            (p, name, "number") for p in (-1, 0, 7, 8) for name in fields[p % 3 :]
        ]
        + [(0, "tag", "text"), (0, "note", "text"), (7, "note", "number")],
        "project_settings": [
            (-1, "a/b", "level1", 0.7, 0.7, 0, True, 0, 2, True),
            (0, "", "level3", 0.0, 1.0, 31, False, 255, 0, False),
            (7, "a/b", "level0", 0.1, 0.1, 31, False, 4, 0, True),
        ],
        "taxonomy": [
            (
                i,
                rng.choices([*NAMES[:9], "", None], k=choice(range(4)))
                + choice([[], ["a", "b"]]),
            )
            for i in taxa
        ],
        "taxon_links": [
            (i, choice([*range(20, 70), None]), choice([*NAMES, ""]))
            for i in range(25, 65)
        ],
        "grouping_sheet": [
            (
                i,
                random_cell(),
                random_cell(),
                None,
                random_cell(),
                random_cell(),
                random_cell(),
                random_cell(),
            )
            for i in [*taxa, *rng.choices(taxa[4:], k=6), None, None]
        ],
        "label_changes": label_changes + label_changes[::3],
        "vault_files": [
            (
                path,
                None,
                random_timestamp(),
                choice([b"", *[encode_png(random_image(), [choice(range(5))])] * 8]),
            )
            for path in paths
        ],
        "image_rasters": [
            (objid, choice([None, {"height": 40}, *[to_raster(random_image())] * 8]))
            for objid in objids
        ],
        "stored_files": [
            (path, choice([0, 1, 2**40])) for path in sorted(stored_paths)
        ],
        "earlier_features": features + features[::4],
    }
