"""Reference DuckDB queries for the jobs, stored in `sql` directories alongside them.

The queries favour clarity over scalability, and the tests compare each job's output with its query. A file may start
with `-- uses: a, b` to include other files as CTEs. The macro `$name(table)` expands to the file `name`, with `table`
substituted for its `$rows` placeholder.
"""

import re
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_MACRO_CALL_PATTERN = re.compile(r"\$(\w+)\((\w+)\)")
_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _text(name)
    ctes = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            ctes |= _load_with_dependencies(dependency.strip())
    return ctes | {name: sql}


def _text(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"(\n{_text(match[1]).replace('$rows', match[2])})", sql
    )
