"""Read and validate the CSV export of the manually edited grouping sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from driftset.operators.grouping import (
    require_unique_ids,
    validate_sheet,
    sheet_problems,
)
from driftset.settings import LEVEL_NAME
from driftset.sources.folders import Folder
from driftset.sources.formats import CSV, TSV
from driftset.sources.schemas import SCHEMAS
from driftset.sources.versions import VersionedTable

SHEET_SCHEMA = SCHEMAS["grouping_sheet"]


def read_sheet(
    spark: SparkSession,
    export: Folder,
    schema: str | None = SHEET_SCHEMA,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read a sheet from a CSV or TSV export, preserving text cells exactly as entered.

    Types are not inferred. Non-numeric values in numeric columns, such as "total", become null.

    Args:
        schema: The columns the header must contain, in order. With ``None``, curators may drop,
            reorder and add text columns, as long as ``id`` and a level column are present.
        strict: Reject a sheet that contains duplicate ids.
    """
    dialect = TSV if export.path.endswith(".tsv") else CSV
    header = dialect.header(spark, export)
    expected_schema = StructType.fromDDL(schema or SHEET_SCHEMA)
    if schema and header != expected_schema.names:
        raise ValueError(
            f"the grouping sheet should have {expected_schema.names}, but has {header}"
        )
    if "id" not in header or not any(map(LEVEL_NAME.fullmatch, header)):
        raise ValueError(
            f"a grouping sheet needs an id and a level column, but has {header}"
        )

    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = dialect.read(spark, export, string_schema, line_end=None)
    sheet = raw_df.withColumns(
        {
            f.name: raw_df[f.name].try_cast(f.dataType)
            for f in expected_schema
            if f.name in header
        }
    )
    if strict:
        require_unique_ids(sheet)
    return sheet


def validate_export(
    spark: SparkSession,
    export: Folder,
    quarantine_folder: Folder,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the cleaned classes and validation result per id, and quarantine invalid rows."""
    sheet = read_sheet(spark, export, strict=strict)
    VersionedTable(spark, quarantine_folder).write(sheet_problems(sheet))
    return validate_sheet(sheet)
