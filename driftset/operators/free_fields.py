"""Free fields: instrument-specific measurements stored per object as a map of name to string."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, regexp_replace
from pyspark.sql.types import StructField, StructType

from driftset.functions.cells import (
    MISSING_VALUE,
    identifier,
    literal,
    number,
    parse_number_sql,
    struct_array_sql,
)
from driftset.runtime import empty_dataframe
from driftset.settings import USELESS_FEATURES
from driftset.sources.exact_names import stored_name_metadata, stored_name

FREE_FIELD_PREFIX = "fre_"

_REPLACED_IN_COLUMN_NAMES = r"[.-]"
# Column metadata key for a field's declared name, which is also persisted in extraction files.
_FIELD_NAME_METADATA_KEY = "free_field"
# Declarations are collected to the driver to build a schema; no realistic schema exceeds this.
_MAX_DECLARATIONS = 1_000_000


@dataclass(frozen=True)
class FreeField:
    """A field definition merged across projects; typed as text if any project declares it as text."""

    name: str
    is_text: bool
    projects: tuple[int, ...]

    @property
    def column(self) -> str:
        return FREE_FIELD_PREFIX + re.sub(_REPLACED_IN_COLUMN_NAMES, "_", self.name)

    @property
    def sql(self) -> str:
        """SQL expression for the field's typed value; null in projects that don't declare it."""
        is_declared = "project_id in ({})".format(
            ", ".join(f"{p}L" for p in self.projects)
        )
        raw_value = f"if({is_declared}, free[{literal(self.name)}], null)"
        return raw_value if self.is_text else parse_number_sql(raw_value)


class FieldDeclarations:
    """Free fields declared by each project, loaded from a table of project_id, name and kind."""

    def __init__(self, project_columns: DataFrame) -> None:
        rows = project_columns.select("project_id", "name", "kind").take(
            _MAX_DECLARATIONS + 1
        )
        if len(rows) > _MAX_DECLARATIONS:
            raise ValueError(f"more than {_MAX_DECLARATIONS} free fields are declared")
        self._kinds: dict[int, dict[str, str]] = defaultdict(dict)
        for project, name, kind in rows:
            self._kinds[project][name] = kind
        self.projects = sorted(self._kinds)

    def fields(self, projects: Iterable[int] | None = None) -> list[FreeField]:
        """Return the merged fields of the given projects (all by default), sorted by name."""
        kinds_by_field: dict[str, dict[int, str]] = defaultdict(dict)
        for project in self.projects if projects is None else sorted(projects):
            for name, kind in self._kinds.get(project, {}).items():
                kinds_by_field[name][project] = kind
        return [
            FreeField(name, "text" in kinds.values(), tuple(kinds))
            for name, kinds in sorted(kinds_by_field.items())
        ]

    def by_schema(self, projects: Iterable[int]) -> list[list[int]]:
        """Group projects that declare the same field names and types."""
        groups = defaultdict(list)
        for project in sorted(projects):
            groups[frozenset(self._kinds.get(project, {}).items())].append(project)
        return list(groups.values())


def require_distinct_columns(fields: Iterable[FreeField]) -> None:
    """Raise ``ValueError`` if two fields, such as ``a.b`` and ``a-b``, map to the same column name."""
    name_by_column: dict[str, str] = {}
    for field in fields:
        if (
            existing := name_by_column.setdefault(field.column, field.name)
        ) != field.name:
            raise ValueError(
                f"{existing!r} and {field.name!r} both give column {field.column!r}"
            )


def _disambiguate_names(
    names: Sequence[str], reserved: Iterable[str], key: Callable[[str], str] = str.lower
) -> list[str]:
    """Append ``~`` to names until they are unique by ``key``. Lowercase names take precedence."""
    result = list(names)
    used_keys = {"", *map(key, reserved)}
    for i in sorted(range(len(names)), key=lambda i: names[i] != names[i].lower()):
        while key(result[i]) in used_keys:
            result[i] += "~"
        used_keys.add(key(result[i]))
    return result


def _select_with_fields(
    df: DataFrame, keep: Sequence[str], fields: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Select ``keep`` plus a metadata-tagged column per (declared name, column name, SQL) tuple.

    Spark resolves column names case-insensitively, so ``Area`` is aliased to ``Area~`` when ``area``
    also exists. Files are written with the exact name; see :mod:`driftset.sources.exact_names`.
    """
    field_names, column_names, exprs = zip(*fields) if fields else ((), (), ())
    aliases = _disambiguate_names(column_names, keep)
    exact_names = _disambiguate_names(column_names, keep, key=str)
    columns = [col(identifier(name)) for name in keep]
    for field_name, alias, exact_name, expr in zip(
        field_names, aliases, exact_names, exprs
    ):
        metadata = {_FIELD_NAME_METADATA_KEY: field_name} | (
            stored_name_metadata(exact_name) if exact_name != alias else {}
        )
        columns.append(F.expr(expr).alias(alias, metadata=metadata))
    return df.select(columns)


def expand_free_fields(objects: DataFrame, fields: Sequence[FreeField]) -> DataFrame:
    """Replace the ``free`` map with one typed ``fre_`` column per field."""
    columns = [(field.name, field.column, field.sql) for field in fields]
    return _select_with_fields(
        objects, [name for name in objects.columns if name != "free"], columns
    )


def native_features(
    extraction: DataFrame,
    exclude: Iterable[str] = USELESS_FEATURES,
    *,
    keep: Sequence[str] = ("objid",),
    prefix: str = "",
) -> DataFrame:
    """Select the columns added by :func:`expand_free_fields` under their declared names.

    Empty strings and ``NA`` become null, as they would in the exported file.

    Args:
        exclude: Declared names of the fields to omit.
        keep: Additional columns to keep, placed first.
        prefix: Prefix for each feature name, to avoid collisions with other columns downstream.
    """
    excluded_names, columns = {None, *exclude}, []
    for column in extraction.schema:
        if (
            name := column.metadata.get(_FIELD_NAME_METADATA_KEY)
        ) not in excluded_names:
            expr = identifier(column.name)
            if column.dataType.typeName() == "string":
                expr = f"if({expr} in ('', '{MISSING_VALUE}'), null, {expr})"
            columns.append((name, prefix + name, expr))
    return _select_with_fields(extraction, keep, columns)


def as_number(df: DataFrame, name: str) -> Column:
    """Return a column as a number, parsing text if needed; null if the column is missing."""
    dtype = dict(df.dtypes).get(name)
    if dtype == "double":
        return col(identifier(name))
    return number("null" if dtype is None else identifier(name)).alias(name)


def union_extractions(
    spark: SparkSession,
    extractions: Iterable[DataFrame],
    schema: str,
    convert: bool = False,
) -> DataFrame:
    """Union extractions with different schemas, projecting each onto the DDL ``schema``.

    Missing columns are filled with null. ``n_free`` counts all non-null free columns in a row.

    Args:
        convert: Cast columns with a mismatched type (text or numeric) instead of returning null.
    """
    empty_df = empty_dataframe(spark, f"{schema}, n_free int")

    def align_schema(extraction: DataFrame) -> DataFrame:
        source_dtypes, exprs = dict(extraction.dtypes), []
        for name, dtype in empty_df.dtypes[:-1]:
            expr = identifier(name) if source_dtypes.get(name) == dtype else "null"
            if convert and source_dtypes.get(name, dtype) != dtype:
                expr = (
                    parse_number_sql(identifier(name))
                    if dtype == "double"
                    else identifier(name)
                )
            exprs.append(f"cast({expr} as {dtype})")
        free_columns = (
            identifier(name)
            for name in source_dtypes
            if name.startswith(FREE_FIELD_PREFIX)
        )
        non_null_count = "0" + "".join(
            f" + int({column} is not null)" for column in free_columns
        )
        return extraction.selectExpr(*exprs, non_null_count)

    return reduce(DataFrame.union, map(align_schema, extractions), empty_df)


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot non-null features to rows of ``objid``, ``name``, and ``number_value`` or ``text_value``."""
    entries = []
    for column in features.drop("objid").schema:
        name = literal(column.metadata.get(_FIELD_NAME_METADATA_KEY, column.name))
        value = identifier(column.name)
        is_text = column.dataType.typeName() == "string"
        entries.append((name, "null", value) if is_text else (name, value, "null"))
    array_sql = struct_array_sql(
        "name string, number_value double, text_value string", entries
    )
    unpivoted = features.selectExpr("objid", f"inline({array_sql})")
    return unpivoted.filter("number_value is not null or text_value is not null")


def field_usage(objects: DataFrame, project_columns: DataFrame) -> DataFrame:
    """Count non-null and numeric values per project and field, including undeclared fields."""
    value_counts = (
        objects.selectExpr("project_id", "explode(free) as (name, value)")
        .groupBy("project_id", "name")
        .agg(
            count("value").alias("n_present"), count(number("value")).alias("n_numeric")
        )
    )
    column_name = concat(
        lit(FREE_FIELD_PREFIX), regexp_replace("name", _REPLACED_IN_COLUMN_NAMES, "_")
    )
    return (
        project_columns.select(
            "project_id", "name", "kind", column_name.alias("column_name")
        )
        .join(value_counts, ["project_id", "name"], "full")
        .fillna(0, ["n_present", "n_numeric"])
    )


def profile_columns(extraction: DataFrame, fields: Sequence[FreeField]) -> DataFrame:
    """Compute the non-null count and value range of each field's column in a single pass."""
    column_by_field = {
        column.metadata.get(_FIELD_NAME_METADATA_KEY): column
        for column in extraction.schema
    }
    summaries = []
    for field in fields:
        column = identifier(column_by_field[field.name].name)
        min_max = (
            ("null", "null") if field.is_text else (f"min({column})", f"max({column})")
        )
        counts = (str(len(field.projects)), "count(*)", f"count({column})")
        summaries.append(
            (literal(stored_name(column_by_field[field.name])), *counts, *min_max)
        )
    schema = (
        "column_name string, n_projects int, n_rows bigint, n_filled bigint,"
        " min_value double, max_value double"
    )
    profile = extraction.selectExpr(f"{struct_array_sql(schema, summaries)} as columns")
    return profile.selectExpr("inline(columns)")
