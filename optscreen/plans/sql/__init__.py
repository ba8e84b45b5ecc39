"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file computes the result of the query of that name over
the input tables registered as views. Tests run them next to the Spark jobs
and compare the two.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
