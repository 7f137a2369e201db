"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def differences(spark_df, data_dir: str, sql: str, rel=1e-6, abs_=1e-6) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    cols, expected = run_sql(data_dir, sql)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return [f"columns differ: {spark_df.columns} vs {cols}"]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if not close(a, b, rel, abs_):
                problems.append(f"{c}: {a!r} vs {b!r} in {g} / {e}")
                break
        if len(problems) > 10:
            break
    return problems
