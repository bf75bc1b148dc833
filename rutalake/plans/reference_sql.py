"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file is one SELECT over the raw tables registered
as views under their names; ``sql/_prelude.sql`` defines the shared typed
views (parsed orders, fact, dimensions, star join) as common table
expressions placed in front of every query.  Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    prelude = _strip_comments((_SQL / "_prelude.sql").read_text()).strip()
    out = {}
    for path in sorted(_SQL.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = _strip_comments(path.read_text()).strip()
        if body.upper().startswith("WITH "):
            out[path.stem] = f"WITH {prelude},\n{body[5:]}"
        else:
            out[path.stem] = f"WITH {prelude}\n{body}"
    return out
