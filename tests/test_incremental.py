"""Tests that streams and merges match the batch result regardless of input batching, order or duplicates."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftset.plans.upsert import LiveExtraction, split_into_batches
from driftset.queries.sql import duckdb_statements
from driftset.sources.versions import KeyedTable
from driftset.streaming.jobs import STREAMS, stream_job
from tests import by_hand
from tests.support import (
    add_part,
    assert_matches_sql,
    make_catalogue,
    collect_sorted,
    table,
)

SQL = duckdb_statements()


class IncrementalSource:
    """A copy of the tables into which the rows of the growing ones arrive in random thirds."""

    def __init__(self, spark, source: Path, target: Path) -> None:
        def read_rows(name):
            return pq.read_table(source / f"{name}.parquet").to_pylist()

        self.path = target
        self.tables = make_catalogue(
            spark,
            target,
            **{name: read_rows(name) for name in ("grouping_sheet", "taxonomy")},
        )
        streaming_tables = ("catalogue_objects", "label_changes", "vault_files")
        self._rows = {name: read_rows(name) for name in streaming_tables}
        for name, rows in self._rows.items():
            random.Random(name).shuffle(rows)

    def catch_up(self, stream: str, folder):
        return stream_job(stream, self.tables, folder, files_per_batch=1).catch_up()

    def check(self, stream: str, folder) -> None:
        assert_matches_sql(
            self.catch_up(stream, folder), self.path, SQL[f"stream_{stream}"]
        )

    def deliver(self, *batch_indices: int) -> None:
        for batch_index in batch_indices:
            for name, rows in self._rows.items():
                duplicates = rows[:20] if name == "label_changes" else []
                add_part(self.path, name, rows[batch_index::3] + duplicates)


@pytest.fixture
def arrivals(spark, data_dir, tmp_path):
    return IncrementalSource(spark, data_dir / "sf0.001", tmp_path / "arriving tables")


@pytest.mark.parametrize("name", [name for name in STREAMS if f"stream_{name}" in SQL])
def test_stream_matches_batch_result_after_each_restart(arrivals, folder, name):
    for batch_indices in [(), (0,), (1, 2)]:
        arrivals.deliver(*batch_indices)
        arrivals.check(name, folder)


@pytest.mark.parametrize(
    ("name", "writes"), [("current_labels", 3), ("current_labels", 4)]
)
def test_batch_replay_after_crash_is_idempotent(
    arrivals, folder, monkeypatch, name, writes
):
    arrivals.deliver(0, 1, 2)
    original_upsert, calls = KeyedTable.upsert, []

    def crash_after_upsert(self, df):
        original_upsert(self, df)
        calls.append(df)
        if len(calls) == writes:
            raise ConnectionError("made-up crash")

    monkeypatch.setattr(KeyedTable, "upsert", crash_after_upsert)
    with pytest.raises(Exception, match="made-up crash"):
        arrivals.catch_up(name, folder)
    arrivals.check(name, folder)


def test_deduplicates_changes_within_and_across_batches(spark, folder, tmp_path):
    duplicates = [make_change(1, 7, "V", 2, 5)] * 3_000
    late_changes = [make_change(0, 7, "V", 2, 4)]
    sheet = [{"id": 2, "level1": "a"}]
    tables = make_catalogue(
        spark, tmp_path / "tables", grouping_sheet=sheet, label_changes=duplicates
    )
    add_part(tmp_path / "tables", "label_changes", late_changes + duplicates)
    labels = stream_job("current_labels", tables, folder, files_per_batch=1).catch_up()
    assert collect_sorted(labels) == [(7, 1, "V", 2, "a", 2)]


def test_each_new_file_is_measured_exactly_once(arrivals, folder):
    for batch_indices in [(0,), (1, 2)]:
        arrivals.deliver(*batch_indices)
        measured_df = arrivals.catch_up("measure_images", folder)
    files = collect_sorted(arrivals.tables["vault_files"], "path", "content")
    expected = [(path, by_hand.measure_file(content)) for path, content in files]
    assert len(measured_df.columns) == 2 + 65
    assert collect_sorted(measured_df, "path", "error", "area") == [
        (path, result["error"], result.get("area")) for path, result in expected
    ]


def make_change(change_id, objid, status, txo_id, event_day, received_day=1):
    timestamps = datetime(2025, 3, event_day), datetime(2025, 4, received_day)
    return (
        change_id,
        objid,
        status,
        txo_id,
        txo_id and f"taxon {txo_id}",
        None,
        *timestamps,
    )


def test_late_and_duplicate_changes_do_not_overwrite_or_undelete_rows(spark, folder):
    catalogue = [
        (objid, 1, 1, status, 1, "taxon 1") for objid, status in enumerate("VVVPP")
    ]
    extraction = LiveExtraction(
        folder,
        table(spark, "catalogue_objects", catalogue),
        table(spark, "taxonomy", [(2, ["b"])]),
    )
    extraction.initialise()
    first_batch = [
        make_change(10, 0, "V", 2, 5),
        make_change(11, 1, None, None, 5),
        make_change(12, 3, "V", 2, 5),
    ]
    first_batch += [
        make_change(13, 4, "D", 2, 5),
        make_change(14, 99, "V", 2, 5),
        make_change(14, 99, "V", 2, 5),
    ]
    late_batch = [
        make_change(9, 0, "V", 3, 5),
        make_change(21, 1, "V", 3, 4),
        make_change(22, 4, "V", 3, 4),
    ]
    for batch in (first_batch, late_batch, first_batch):
        extraction.merge(table(spark, "label_changes", batch))
        assert collect_sorted(
            extraction.read(), "objid", "txo_id", "lineage", "change_id"
        ) == [
            (0, 2, "/b", 10),
            (2, 1, None, None),
            (3, 2, "/b", 12),
        ]
    assert collect_sorted(extraction.quarantine.read(), "change_id") == [(14,)]


@pytest.mark.parametrize("days", [[], [3], [1, 1, 2, 9, 10]])
def test_split_into_batches_emits_each_change_once_in_order(spark, days):
    changes = [make_change(i, i, "V", 1, 1, day) for i, day in enumerate(days)]
    changes_df = table(spark, "label_changes", changes)
    batched_rows = [
        row
        for batch in split_into_batches(changes_df, 3)
        for row in collect_sorted(batch, "change_id")
    ]
    assert batched_rows == [(i,) for i in range(len(days))]
