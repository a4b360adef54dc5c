"""Write tables to per-project folders, with a Spark job count independent of the project count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftset.batches import BatchStep, Columns, apply_steps
from driftset.plans.dataset import PROJECT_FOLDER
from driftset.runtime import run_concurrently
from driftset.sources.folders import Folder, RunFolder
from driftset.sources.formats import infer_format
from driftset.sources.versions import SCHEMA_FILE, Versions, read_tables

# Partition column holding each row's project ID. It selects the output folder and is not stored.
OWNER = "owner"

_TABLES_PER_TASK = 500


@dataclass(frozen=True)
class MultiProjectTable:
    """Rows for several projects' tables with the same name and schema, plus an ``owner`` column."""

    name: str
    rows: DataFrame
    projects: Sequence[int]
    compression: str | None = None


def with_project_owner(df: DataFrame) -> DataFrame:
    return df.withColumn(OWNER, col("project_id"))


def write_per_project(
    spark: SparkSession, root: Folder, tables: Sequence[MultiProjectTable]
) -> list[DataFrame]:
    """Write a new version of each table per project, and read each table back across all projects.

    Each table is staged with one partitioned write, which avoids shuffling rows by project. Tasks
    then move each project's files into its folder and commit the new version.
    A project without rows gets an empty table.
    """
    schemas = [table.rows.drop(OWNER).schema for table in tables]
    with RunFolder(root, ".staging") as staging:

        def stage_table(index: int, table: MultiProjectTable) -> None:
            table_format = infer_format(table.name, table.compression)
            table_format.write(table.rows, staging / str(index), partition_by=[OWNER])

        run_concurrently(
            spark, *(partial(stage_table, *args) for args in enumerate(tables))
        )
        table_specs = [
            (table.name, schema.json(), infer_format(table.name).empty_part(schema))
            for table, schema in zip(tables, schemas)
        ]
        targets = [
            (index, p) for index, table in enumerate(tables) for p in table.projects
        ]
        target_array = pa.array(
            targets, pa.struct({"number": pa.int64(), "project": pa.int64()})
        )
        targets_df = spark.createDataFrame(pa.Table.from_struct_array(target_array))
        commit_step = BatchStep(
            partial(_commit_versions, staging, root, table_specs), "version string"
        )
        committed_df = apply_steps(
            targets_df.coalesce(1 + len(targets) // _TABLES_PER_TASK), commit_step
        )

        versions = [[] for _ in tables]
        for index, _, version_uri in committed_df.collect():
            versions[index].append(Folder(version_uri))
    return [
        read_tables(spark, folders, table.name, schema)
        for table, schema, folders in zip(tables, schemas, versions)
    ]


def _commit_versions(
    staging: RunFolder,
    root: Folder,
    table_specs: Sequence[tuple],
    batch: pa.RecordBatch,
) -> Columns:
    version_uris = []
    for index, project_id in zip(
        batch["number"].to_pylist(), batch["project"].to_pylist()
    ):
        (name, schema_json, empty_part), partition_path = (
            table_specs[index],
            f"{index}/{OWNER}={project_id}",
        )
        with Versions(
            root / (PROJECT_FOLDER % project_id) / name
        ).next_version() as version:
            if (staging / partition_path).exists():
                staging.hand_over(partition_path, version)
            else:
                version.write(f"part-00000.{name.partition('.')[2]}", empty_part)
            version.write(SCHEMA_FILE, schema_json.encode())
        version_uris.append(version.uri)
    return {"version": version_uris}
