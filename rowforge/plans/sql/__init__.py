"""Reference SQL (DuckDB dialect) stating what each job returns.

Each file is one SELECT over the tables registered as views under their own
names. The tests run it in DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
