"""Reference SQL for validating query results with DuckDB.

Each package keeps its statements in a `sql` directory. A statement can reference another by name, or use
`{name}` to inline its text. Inlined SQL can reference names defined by the enclosing statement.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INCLUDE = re.compile(r"\{([a-z]\w+)\}")


@cache
def _load_statements() -> dict[str, str]:
    files = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
    return {
        name: _INCLUDE.sub(lambda match: files[match[1]], text)
        for name, text in files.items()
    }


def names() -> list[str]:
    """Return all statement names in sorted order."""
    return sorted(_load_statements())


def statement(name: str) -> str:
    """Return statement `name` as a self-contained query over the source tables."""
    return expand(f"SELECT * FROM {name}")


def expand(sql: str) -> str:
    """Resolve includes in `sql` and prepend its direct and transitive dependencies as CTEs."""
    sql = _INCLUDE.sub(lambda match: _load_statements()[match[1]], sql)
    ctes: dict[str, str] = {}

    def collect_ctes(text: str) -> None:
        for name in _TABLE_NAME.findall(text):
            if name in _load_statements() and name not in ctes:
                collect_ctes(_load_statements()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"

    collect_ctes(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql}\n)"
        if ctes
        else sql
    )
