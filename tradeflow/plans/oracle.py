"""Reference SQL for the jobs, in DuckDB's dialect, to check them independently.

Each ``sql/<job>.sql`` states what one job returns over the tables
registered as views under their names.  Line parsing is shared through the
fragments ``trade_lines.sql`` and ``trade_lines_corrected.sql``: a query
writes ``{{trade_lines NAME SOURCE}}`` to define a CTE ``NAME`` that parses
the ``value`` column of CTE ``SOURCE``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = ("trade_lines", "trade_lines_corrected")
_INCLUDE = re.compile(r"\{\{(\w+) (\w+) (\w+)\}\}")


def _fragment(kind: str, name: str, source: str) -> str:
    body = (SQL_DIR / f"{kind}.sql").read_text()
    body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    return body.replace("__NAME__", name).replace("__SOURCE__", source).strip()


def expand(text: str) -> str:
    """Expand the parsing fragments a reference query includes."""
    return _INCLUDE.sub(lambda m: _fragment(m.group(1), m.group(2), m.group(3)), text)


def reference_sql(job: str) -> str:
    """The reference SQL of ``job`` with its fragments expanded."""
    return expand((SQL_DIR / f"{job}.sql").read_text())


def reference_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
