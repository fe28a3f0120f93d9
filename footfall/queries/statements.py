"""Reference implementations in DuckDB SQL, used to verify query results independently.

``sql/NAME.sql`` implements the query ``NAME``. It may use the views in ``sql/views``, which in
turn read the dump's tables by name. All timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    """List the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _collect_view_dependencies(sql: str, views: dict[str, str]) -> dict[str, str]:
    """Recursively add the views referenced by ``sql`` to ``views``, dependencies first."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        path = _SQL_DIR / "views" / f"{name}.sql"
        if name not in views and path.exists():
            body = path.read_text()
            _collect_view_dependencies(body, views)
            views[name] = body
    return views


def with_views(sql: str) -> str:
    """Return ``sql`` with the views it depends on prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _collect_view_dependencies(sql, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load the SQL statement for the named query, including its view dependencies."""
    return with_views((_SQL_DIR / f"{name}.sql").read_text())
