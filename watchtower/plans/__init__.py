"""Named jobs over the event tables.

Each job is a function ``job(spark, tables)`` where ``tables`` is the folder holding the
parquet tables; it returns the job's result as a DataFrame without running it.

Next to the modules, ``<job>.sql`` files state what some jobs return as plain SQL over
the same tables (DuckDB dialect, tables as views).  They are written independently of
the Spark code and serve as test oracles.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a SQL statement beside them."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
