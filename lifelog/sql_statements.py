"""DuckDB statements that state what each query returns, for testing.

Each ``<name>.sql`` file beside a query's code is the body of one statement
over the raw tables (registered as views under their table names). Bodies
may use the cleaned-table CTEs of ``cleaned_tables.sql``: a body starting
with ``,`` adds CTEs of its own before its ``SELECT``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = _HERE / "operators" / "cleaned_tables.sql"


def _bodies() -> dict[str, Path]:
    found = {}
    for path in sorted(_HERE.rglob("*.sql")):
        if path != _PRELUDE:
            found[path.stem] = path
    return found


def statement(name: str) -> str:
    body = _bodies()[name].read_text().strip()
    if body.upper().startswith("WITH"):
        return body
    return f"{_PRELUDE.read_text().strip()}\n{body}"


def statements() -> dict[str, str]:
    """Every query name with a DuckDB statement."""
    return {name: statement(name) for name in _bodies()}
