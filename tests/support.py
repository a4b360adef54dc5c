"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftset.catalogue import Catalogue
from driftset.sources.schemas import SCHEMAS
from driftset.sources.vault import TableVault


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, schema: str, rows=()) -> DataFrame:
    """Create a DataFrame from tuples or dicts, given a DDL schema or an input table name.

    Columns missing from a row are null.
    """
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def add_part(folder: Path, name: str, rows) -> None:
    """Append a Parquet file with small row groups and special characters in its name to an input table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part {len(list(table_dir.iterdir()))} é%.parquet"
    pq.write_table(
        _to_arrow_table(name, rows), part_path, row_group_size=max(2, len(rows) // 5)
    )


def make_catalogue(spark, folder: Path, **rows_by_table) -> Catalogue:
    """Create a catalogue from the given rows, leaving unspecified tables empty."""
    for name in SCHEMAS:
        add_part(folder, name, rows_by_table.get(name, []))
    return Catalogue(spark, folder)


def make_vault(spark, folder: Path, contents: dict[str, bytes]) -> TableVault:
    add_part(
        folder, "vault_files", [{"path": p, "content": c} for p, c in contents.items()]
    )
    return Catalogue(spark, folder).vault()


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def read_file_tree(folder) -> dict[str, bytes]:
    root = Path(folder.path)
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def explain_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def count_spark_jobs(spark, action) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = folder / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], abs_tol: float = 1e-12
) -> None:
    """Assert that rows match, ignoring order. Floats may differ by rounding, or by ``abs_tol`` near zero."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and b is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)


def assert_matches_sql(
    df: DataFrame, folder: Path, sql: str, abs_tol: float = 1e-12
) -> None:
    expected = run_sql(folder, sql)
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_same_rows(
        collect_sorted(df),
        [tuple(row.values()) for row in expected.to_pylist()],
        abs_tol,
    )
