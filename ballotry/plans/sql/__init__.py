"""Independent DuckDB SQL equivalents of the plans, querying views named after the tables.

``<plan>.sql`` implements the plan of the same name. It may reference the relations in ``shared``, which
are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"


def load_equivalent_sql(plan: Callable) -> str | None:
    """Load a plan's full query from the ``sql`` directory next to its module.

    Return None if there is no SQL file, as is the case for nondeterministic plans.
    """
    path = Path(inspect.getfile(plan)).parent / "sql" / f"{plan.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` references, directly or transitively."""
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _find_referenced_ctes(sql).items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if definitions else sql


def _find_referenced_ctes(sql: str) -> dict[str, str]:
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        path = _SHARED_SQL_DIR / f"{name}.sql"
        if path.exists():
            cte_sql = path.read_text(encoding="utf-8")
            ctes |= _find_referenced_ctes(cte_sql) | {name: cte_sql}
    return ctes
