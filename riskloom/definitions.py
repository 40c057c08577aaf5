"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each query is stored next to its job as `NAME.sql` and can reference another query as `{NAME}`. The queries favour
readability over performance, and the tests compare job output against them.
"""

import re
from functools import cache
from pathlib import Path

_SQL_REFERENCE_PATTERN = re.compile(r"\{(\w+)\}")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_statements()


def render_sql_definition(name: str) -> str:
    """Render a self-contained query with its dependencies included as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            for dependency in _SQL_REFERENCE_PATTERN.findall(
                _load_sql_statements()[cte_name]
            ):
                add_cte(dependency)
            ctes[cte_name] = _SQL_REFERENCE_PATTERN.sub(
                r"\1", _load_sql_statements()[cte_name]
            )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
