"""SQL statements (DuckDB dialect) of what the table-reading jobs return.

Each ``sql/<job>.sql`` holds one query over the landed tables registered as
views under their table names (``landed_trips``, ``calendar_days``,
``weather_days``, ...).  ``sql/model.sql`` holds the shared definitions (raw
table, cleaned and enriched trips, fact, dimension, marts, the replay of the
high-water appends) that every statement is prefixed with.  Tests run these
statements and compare their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "model"


def with_shared(body: str) -> str:
    """A complete statement: the shared definitions, then ``body`` (one query over them)."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    return f"WITH {shared}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n)"


def statement(name: str) -> str:
    """The complete statement of one job."""
    return with_shared((SQL_DIR / f"{name}.sql").read_text())


def statements() -> dict[str, str]:
    """Every job that has a statement, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != SHARED}
