import math
import struct
from collections import defaultdict

import pytest
import xxhash
from driftset.queries import classes, features
from driftset.queries.sql import with_shared_ctes
from tests.support import collect_sorted, run_sql, table


def draw(seed: int, objid: int) -> int:
    """Reproduce Spark's ``xxhash64(seed, objid)``: chained XXH64 seeded with 42, as a signed long."""
    state = 42
    for value in (seed, objid):
        state = xxhash.xxh64_intdigest(struct.pack("<q", value), state)
    return state - (state >> 63 << 64)


def reference_split(rows, seed=1) -> dict[int, str]:
    """Map each objid to train, val or test, given ``(objid, stratum, val_share, test_share)`` rows."""
    strata, assignments = defaultdict(list), {}
    for objid, *stratum_key in rows:
        strata[tuple(stratum_key)].append(objid)
    for (_, val_share, test_share), objids in strata.items():
        n = len(objids)
        holdout_splits = ["val"] * math.floor(n * val_share) + ["test"] * math.floor(
            n * test_share
        )
        assignments |= zip(
            sorted(objids, key=lambda objid: draw(seed, objid)),
            holdout_splits + ["train"] * n,
        )
    return assignments


def query_rows(folder, sql):
    return [
        tuple(row.values())
        for row in run_sql(folder, with_shared_ctes(sql)).to_pylist()
    ]


SIZES = {"single": 1, "six": 6, "seven": 7, "hundred": 100, "dominant": 9_000}
NAMES = [name for name, size in SIZES.items() for _ in range(size)]
OBJECTS = [(i * 2**33 - 5, name) for i, name in enumerate(NAMES)]


@pytest.fixture
def objects(spark):
    return table(spark, "objid bigint, taxon string", OBJECTS)


def test_split_uses_per_project_grouping_level_and_shares(spark, data_dir):
    folder = data_dir / "sf0.01"
    expected = query_rows(
        folder,
        """SELECT objid, project_id || taxon AS stratum, val_share, test_share
           FROM validated_objects
           JOIN project_settings USING (project_id)
           JOIN sheet_classes USING (txo_id)
           WHERE level = grouping_level AND taxon IS NOT NULL""",
    )
    split_df = classes.split_by_project(spark, str(folder))
    assert dict(collect_sorted(split_df, "objid", "set")) == reference_split(expected)
    assert collect_sorted(split_df, "objid", "project_id || taxon") == sorted(
        row[:2] for row in expected
    )
