"""Reference SQL (DuckDB) stating what the queries return, straight from the stored tables.

Each ``sql/<query>.sql`` computes one query's result over views named after
the tables; files starting with ``_`` are shared pieces included with
``{{name}}`` (``{{name|table}}`` reads ``table`` in place of ``captures``). They are an independent statement of the results, used to test
the Spark jobs, and never run by them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str) -> str:
    def include(match: re.Match) -> str:
        name, source = match.group(1), match.group(2)
        part = SQL_DIR / f"_{name}.sql"
        if part.exists():
            body = part.read_text()
        else:
            body = (SQL_DIR / f"{name}.sql").read_text()
        body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
        body = _expand(body).strip()
        if source:
            body = re.sub(r"\bFROM captures\b", f"FROM {source}", body)
        return body

    return re.sub(r"\{\{(\w+)(?:\|(\w+))?\}\}", include, text)


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, with shared pieces included."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
