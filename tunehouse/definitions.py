"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They are written for clarity
rather than speed, and the tests validate the Spark jobs against them. A file may start with a directive
such as ``-- uses: plays, user_events`` to reference other files' results as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"\A-- uses: (.*)\n")


def is_defined(name: str) -> bool:
    """Check whether a SQL definition with the given name exists."""
    return name in _files()


def build_sql_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    sql_by_name = _resolve_dependencies(name, {})
    query = sql_by_name.pop(name)
    if not sql_by_name:
        return query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    if name not in sql_by_name:
        sql = _files()[name].read_text(encoding="utf-8")
        if match := _USES_DIRECTIVE.match(sql):
            for dependency in match[1].split(", "):
                _resolve_dependencies(dependency, sql_by_name)
        sql_by_name[name] = _USES_DIRECTIVE.sub("", sql)
    return sql_by_name
