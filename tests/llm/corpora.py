"""Small corpora for the text operators. All texts here are made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import assert_same_rows, collect_sorted, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    row count size digest locator kept keep_id document piece number start length offset ids blob
    path tokens epoch last block label rank set_id shingles component_id fingerprint sequence_id
    expected_grade tail_probability lang_pred Score payload record_id sha256 _metadata _salt
""".split()


def prose(seed: object, num_words: int = 60) -> str:
    rng = random.Random(str(seed))
    syllables = ["ba", "do", "fi", "gu", "ka", "le", "mo", "ni", "pa", "ro", "su", "te"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = prose("long", 60_000)

# Covers nulls in every column, empty, blank and very long texts, and a duplicate id and row.
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "a"),
    (1, prose(1), "en", "a"),
    (2, prose(2), None, None),
    (2, prose(3), "en", "a"),
    (None, prose(2), "en", "b"),
    (None, prose(4), "de", "b"),
    (3, None, "en", "b"),
    (4, "", "de", "a"),
    (5, " \t\n", "en", None),
    (6, LONG_TEXT, "en", "a"),
    (-(2**63), "é 東京 \U0001f600\x00", "de", "b"),
    (2**63 - 1, "12 34", None, "b"),
]


def make_documents(spark, rows) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def make_numbered_documents(spark, texts) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_edge_case_documents(spark) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def add_parquet_file(folder: Path, df: DataFrame) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        df.toArrow(), folder / f"part {len(list(folder.iterdir()))} é%.parquet"
    )


def assert_matches_sql(result_df: DataFrame, folder: Path, sql: str) -> None:
    with duckdb.connect() as connection:
        path = folder / "documents.parquet"
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_glob)).create_view("documents")
        expected = pa.table(connection.sql(sql))
    assert result_df.columns == expected.column_names
    assert to_arrow_schema(result_df.schema).types == expected.schema.types
    assert_same_rows(
        collect_sorted(result_df), [tuple(row.values()) for row in expected.to_pylist()]
    )


def read_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()
