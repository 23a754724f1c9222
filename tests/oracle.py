"""Comparing Spark results with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("leader_rows", "stat_events", "season_players", "leader_pages", "import_lines", "team_aliases")


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, folder: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result (empty when they agree)."""
    got = spark_df.toPandas()
    want = duck_frame(folder, sql)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g, w = rows_of(got), rows_of(want)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got.astype(object).itertuples(index=False, name=None)]
        w = [tuple(_norm(x) for x in r) for r in want.astype(object).itertuples(index=False, name=None)]
    bad = 0
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"spark {a} != sql {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
