from collections import Counter

import pytest

import corpus_pipeline
from driftset.llm.corpus import Corpus
from driftset.llm.steps import materialize
from tests.llm.corpora import make_documents, make_edge_case_documents, read_rows
from tests.support import collect_sorted


def run_pipeline_steps(spark, docs, tables_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, str(tables_dir)))
    return results


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    high_quality_ids = {
        row["doc_id"] for row in read_rows(tables_dir, "labels") if row["quality"] == 1
    }
    rows = read_rows(tables_dir, "documents")
    original = next(
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3_000
    )
    text = original["text"]
    # Synthetic rows: spam, a duplicate that differs only in whitespace, and a near-duplicate with one extra word.
    synthetic_rows = list(
        enumerate(["BUY!! NOW!! " * 80, text.replace(" ", "  ", 3), f"{text} a"], 5_000)
    )
    large_sources = [f"src{i}" for i in range(9)]
    skewed_df = Corpus(spark, tables_dir)["documents"].replace(
        large_sources, "web", "source"
    )
    results = run_pipeline_steps(
        spark, skewed_df.union(make_documents(spark, synthetic_rows)), tables_dir
    )
    ids = {
        name: Counter(i for (i,) in collect_sorted(df, "doc_id"))
        for name, df in results.items()
    }

    remaining_ids = [
        sorted(ids[name].keys() & {5_000, 5_001, 5_002}) for name in list(ids)[:3]
    ]
    assert remaining_ids == [[5_001, 5_002], [5_002], []]
    assert (
        high_quality_ids <= ids["quality"].keys()
        and ids["quality"] > ids["exact_dedup"] > ids["near_dedup"]
    )
    assert (
        ids["mixing"].keys() < ids["near_dedup"].keys()
        and max(ids["mixing"].values()) > 1
    )
    packed = collect_sorted(results["packing"].filter("start = 0"), "doc_id")
    assert Counter(i for (i,) in packed) == ids["mixing"]


@pytest.mark.parametrize("n_rows", [0, 100])
def test_all_stages_handle_edge_cases_and_empty_input(spark, data_dir, n_rows):
    input_df = make_edge_case_documents(spark).limit(n_rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        output_df = stage(spark, input_df, str(data_dir / "sf0.001"))
        assert output_df.dtypes == input_df.dtypes and set(
            collect_sorted(output_df)
        ) <= set(collect_sorted(input_df))
    assert collect_sorted(
        pack(spark, input_df, "").filter("start = 0"), "doc_id"
    ) == collect_sorted(input_df, "doc_id")


def test_cli_writes_padded_sequences(spark, data_dir, tmp_path):
    corpus_pipeline.main([str(data_dir / "sf0.001"), str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).filter(
        "bit_count(tokens) > 1"
    )
    assert set(collect_sorted(sequences, "length(ids)")) == {(4 * 4096,)}
