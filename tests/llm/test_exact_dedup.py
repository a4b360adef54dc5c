import hashlib
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, length, upper

from driftset.llm import queries, sql
from driftset.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    normalise_whitespace,
)
from driftset.llm.steps import AppendOnlyTable, get_scan_folder, materialize
from driftset.sources.folders import Folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_parquet_file,
    assert_matches_sql,
    make_documents,
    make_edge_case_documents,
)
from tests.support import read_file_tree, collect_sorted, table

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def squeezed(text: str | None) -> str:
    return re.sub("[ \t-\r]+", " ", text or "")


def reference_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[squeezed(text)].append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids
    )


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Return a function that adds an input file and runs the stream as a restarted job would."""

    def append_and_run_stream(rows, **options):
        if rows is not None:
            add_parquet_file(tmp_path / "a, [b]", make_documents(spark, rows))
        deduplicator = StreamingDeduplicator(
            spark, Folder(tmp_path / "a, [b]"), folder, **options
        )
        return collect_sorted(deduplicator.catch_up(), *DECISION_COLUMNS)

    return append_and_run_stream


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.exact_duplicates(spark, str(data_dir / "sf0.01"))
    assert_matches_sql(result_df, data_dir / "sf0.01", sql.EXACT_DUPLICATES_SQL)


def test_normalise_whitespace_collapses_only_ascii_whitespace(spark):
    texts = [
        "".join(parts)
        for parts in product(["", " ", "\t", "\x0b\r", "\xa0", "a"], repeat=4)
    ]
    result_df = table(spark, "text string", zip(texts)).select(
        "text", normalise_whitespace(col("text"))
    )
    assert dict(result_df.collect()) == {text: squeezed(text) for text in texts}


def test_state_persists_across_restarts_and_digest_matches_are_verified_once(
    spark, deliver, folder
):
    first_batch = [(5, "a b"), (6, "a\n\tb"), (7, "A b"), (8, None)]
    late_batch = [(2, "a  b"), (9, ""), (10, " a b")]
    assert deliver([]) == []
    assert deliver(first_batch) == reference_dedup(first_batch)
    assert deliver(late_batch) == reference_dedup(first_batch + late_batch)
    assert spark.read.parquet((folder / "checks.parquet").uri).count() == 3
    assert any(
        path.endswith(".sst") for path in read_file_tree(folder / "state.checkpoint")
    )


def test_hash_collisions_are_resolved_by_byte_comparison(deliver):
    def weak_digest(text):
        return (length(text) % 2).cast("string").cast("binary")

    first_batch = [(3, "ab"), (4, "cd"), (5, "ab"), (6, ""), (7, "x")]
    late_batch = [(1, "cd"), (2, None)]
    deliver(first_batch, digest=weak_digest)
    assert deliver(late_batch, digest=weak_digest) == reference_dedup(
        first_batch + late_batch
    )


def test_batch_replay_after_crash_is_idempotent(deliver, monkeypatch):
    rows = [(1, "a"), (2, "a"), (3, "b")]
    original_append = AppendOnlyTable.append

    def crash_after_writing(self, changes_df):
        original_append(self, changes_df)
        raise ConnectionError("made-up crash")

    monkeypatch.setattr(AppendOnlyTable, "append", crash_after_writing)
    with pytest.raises(Exception, match="made-up crash"):
        deliver(rows)
    monkeypatch.undo()
    assert deliver(None) == reference_dedup(rows)


def test_skewed_duplicates_form_one_group(deliver):
    rows = [(i, "same" if i % 3 == 1 else str(i)) for i in range(6_000)]
    assert deliver(rows) == reference_dedup(rows)


def test_dedup_keeps_one_row_per_text_and_all_columns_for_edge_cases(spark):
    input_df = make_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_rows = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (1, 4, 7)
    ]
    expected = {
        (i, hashlib.md5((text or "").encode()).hexdigest())
        for i, text, *_ in expected_rows
    }
    actual = collect_sorted(deduplicated_df, "doc_id", "md5(coalesce(text, ''))")
    assert len(actual) == len(expected) and set(actual) == expected


def test_dedup_reads_parquet_source_directly_without_modifying_it(spark, tmp_path):
    source_folder = Folder(tmp_path / "a, [b] 100%")
    make_documents(spark, [(1, "a b"), (2, "a  b"), (3, "c")]).write.parquet(
        source_folder.uri
    )
    input_df = spark.read.parquet(source_folder.pattern)
    files_before = read_file_tree(source_folder)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert collect_sorted(deduplicated_df, "doc_id") == [(1,), (3,)]
    assert (
        set(input_df.inputFiles()) <= set(deduplicated_df.inputFiles())
        and read_file_tree(source_folder) == files_before
    )


def test_get_scan_folder_requires_full_up_to_date_scan(spark, tmp_path):
    path = str(tmp_path / "stored")
    input_df = make_documents(spark, [(1, "a"), (2, "b")])
    input_df.write.parquet(path)
    scan_df = spark.read.parquet(path)
    assert (
        get_scan_folder(scan_df).path == path
        and get_scan_folder(materialize(input_df)) is not None
    )
    ineligible_dfs = [
        input_df,
        scan_df.filter("doc_id > 1"),
        scan_df.limit(1),
        scan_df.union(scan_df),
        scan_df.select("doc_id", "text"),
        scan_df.withColumn("text", upper("text")),
        scan_df.toDF("doc_id", "lang", "text", "source", "n_chars"),
        spark.read.schema("doc_id long, text string").parquet(path),
        spark.read.parquet(scan_df.inputFiles()[0]),
    ]
    assert [get_scan_folder(df) for df in ineligible_dfs] == [None] * len(
        ineligible_dfs
    )
    input_df.write.mode("append").parquet(path)
    assert get_scan_folder(scan_df) is None
