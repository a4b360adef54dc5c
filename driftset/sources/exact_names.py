"""Support for storing columns whose names differ only in case, such as ``area`` and ``Area``.

A case-insensitive session cannot hold both, so in a DataFrame the second column is aliased and
keeps its stored name in field metadata. A case-sensitive session writes files with the exact
names, and on read the column is resolved by position or Parquet field ID.
"""

from __future__ import annotations

import secrets
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

_STORED_AS = "stored_as"
_CASE_SENSITIVE_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.parquet.fieldId.write.enabled": "true",
    "spark.sql.parquet.fieldId.read.enabled": "true",
    "spark.sql.parquet.fieldId.read.ignoreMissing": "true",
}


def stored_name_metadata(name: str) -> dict[str, str | int]:
    """Return the field metadata for a column that is stored as ``name``."""
    return {_STORED_AS: name, "parquet.field.id": zlib.crc32(name.encode()) >> 1}


def stored_name(field: StructField) -> str:
    return field.metadata.get(_STORED_AS, field.name)


def stored_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(stored_name(field), field.dataType) for field in schema]
    )


def has_stored_names(schema: StructType | str | None) -> bool:
    return isinstance(schema, StructType) and any(
        _STORED_AS in field.metadata for field in schema
    )


def with_stored_names(df: DataFrame) -> DataFrame:
    """Rename columns to their stored names before writing."""
    if not has_stored_names(df.schema):
        return df
    return rebind_to_session(df, case_sensitive_session(df.sparkSession)).toDF(
        *map(stored_name, df.schema)
    )


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a case-sensitive session that inherits the configuration of ``spark``."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _CASE_SENSITIVE_CONF).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session in the same Spark application."""
    view_name = f"moved_{secrets.token_hex(16)}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
