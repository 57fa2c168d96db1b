"""Reference implementations of the built-in queries in plain DuckDB SQL.

Each query's SQL is stored next to it in ``sql/<function name>.sql``. It defines the expected result
without optimizing for scale, so it serves as both documentation and an independent check. A
``-- uses: package/name`` directive includes the CTEs from ``package/sql/name.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (\w+)/(\w+)$", re.MULTILINE)


def load_plain_sql(query: Callable) -> str | None:
    """Load a query's reference SQL, if any. It expects views named after an extract's tables."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_definitions(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_definitions(sql: str) -> str:
    """Make a statement self-contained by prepending the CTEs from its ``-- uses:`` directives."""
    ctes = [
        (_PACKAGE_DIR / package / "sql" / f"{name}.sql").read_text(encoding="utf-8")
        for package, name in _USES_PATTERN.findall(sql)
    ]
    return f"WITH\n{','.join(ctes)}SELECT * FROM (\n{sql})" if ctes else sql
