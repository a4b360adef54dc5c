"""Parsing and cleaning of raw cell values from manual entry and instruments.

Wide tables apply these rules to dozens of columns, so most helpers return SQL strings: one string
is much cheaper to pass to Spark than a tree of ``Column`` objects.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan, isnotnull

# Missing-value marker used in delimited files and spreadsheets.
MISSING_VALUE = "NA"

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def identifier(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def struct_array_sql(schema: str, rows: Iterable[Iterable[str]]) -> str:
    """Return SQL for an array of structs with the given schema, one per row of expressions."""
    structs = ", ".join(
        f"cast(struct({', '.join(row)}) as struct<{schema}>)" for row in rows
    )
    return f"cast(array({structs}) as array<struct<{schema}>>)"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses the expression ``text`` as a finite double, or null if invalid.

    A plain cast would also accept ``nan``, ``inf``, ``1d`` and hexadecimal. Values that overflow
    a double parse as infinity; ``x + x * 0`` turns only those into NaN, which then becomes null.
    """
    parsed = f"try_cast(regexp_extract({text}, r'{_DECIMAL_PATTERN}', 0) as double)"
    return f"nanvl({parsed} + {parsed} * 0, null)"


def number(text: str) -> Column:
    """Parse the SQL expression ``text`` as a finite double, or null if invalid."""
    return expr(parse_number_sql(text))


def clean_cell_sql(cell: str) -> str:
    """Return SQL that trims spaces and tabs from a cell and maps empty or ``NA`` to null."""
    trimmed = rf"btrim({cell}, ' \t')"
    return f"if({trimmed} in ('', '{MISSING_VALUE}'), null, {trimmed})"


def is_not_null_or_nan(col_name: str) -> Column:
    """Check that a floating-point column is neither null nor NaN."""
    return isnotnull(col_name) & ~isnan(col_name)
