"""Comparing a query's rows with its DuckDB statement over the same Parquet files.

Rows are compared as Python values (NULL as None, NaN kept apart), ignoring
row order, with doubles rounded to six decimals.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["customer_records", "training_runs", "run_evaluations", "model_registrations",
          "test_predictions", "scoring_runs", "batch_scores", "customer", "orders", "events"]


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    names, want = duckdb_result(sql, data_dir)
    assert spark_df.columns == names, (spark_df.columns, names)
    g, w = canonical(spark_df.collect()), canonical(want)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)} expected"
    for a, b in zip(g, w):
        assert a == b, f"row differs:\n got  {a}\n want {b}"
