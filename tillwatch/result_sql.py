"""DuckDB SQL reference implementations used to test the results of the named queries.

Each package stores these statements in its ``sql`` directory. They favour readability over speed,
reference the input tables by name, and declare their dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all statements, including shared intermediate steps."""
    return set(_SQL_FILES)


def statement(name: str) -> str:
    """Return the named statement as standalone SQL that depends only on the input tables."""
    return build_standalone_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def build_standalone_sql(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})"
        for name, text in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            text = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(text) | {name: text}
    return dependencies
