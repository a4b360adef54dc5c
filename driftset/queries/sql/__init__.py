"""Reference implementations of the queries in DuckDB SQL, over the same tables.

The statements favour simplicity over speed and share no code with the Spark jobs: images, for
instance, are exploded into one row per pixel. ``shared`` holds the common table expressions
(CTEs) used by several statements.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__name__)


def _load_statements(subfolder: str = "") -> dict[str, str]:
    folder = _FOLDER / subfolder if subfolder else _FOLDER
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    shared_ctes = _load_statements("shared")
    required_ctes = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    collect_dependencies(statement)
    definitions = ",\n".join(required_ctes.values())
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )


def duckdb_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has one, keyed by query name."""
    return {
        name: with_shared_ctes(sql) for name, sql in sorted(_load_statements().items())
    }
