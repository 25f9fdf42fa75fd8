"""Load the DuckDB reference SQL that defines the expected results of the named queries.

A statement declares its dependencies in `-- uses: a, b` lines, and they are prepended as common
table expressions. Statements in `shared/` are only used as dependencies.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _files()


def duckdb_sql(name: str) -> str:
    """Build the full SQL statement, which expects the dataset's tables to be registered by name."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    all_deps = [cte for dep in direct_deps for cte in _resolve_dependencies(dep)]
    return list(dict.fromkeys([*all_deps, name]))


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
