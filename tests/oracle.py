"""Compare a Spark result with a SQL statement run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "security_events", "event_messages", "rule_log", "rule_messages", "assets", "indicators", "events", "customer", "drill_events",
]


def duck(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(tables) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    import datetime as _dt

    import numpy as np

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm_value(x) for x in r) for r in df.collect()]
    data = [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r) for r in data]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, tables: str, sql: str) -> int:
    cols, got = spark_rows(df)
    want = rows(duck(tables, sql), cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = sorted(gs - ws, key=str)[:5]
        only_want = sorted(ws - gs, key=str)[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}; only spark {only_got}; only sql {only_want}"
        )
    return len(got)
