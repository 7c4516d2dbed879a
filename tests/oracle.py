"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

SOURCE_TABLES = ("order_lines", "customer_sheet", "product_catalog", "landing_files")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    def one(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x + 0.0:.6f}" if x != 0 else "0.000000")
        return (1, str(x))

    return tuple(one(x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        return a == b
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(df: DataFrame, source_dir: str, sql: str) -> list[str]:
    """Differences between the Spark result and the oracle, as a bag of
    rows (order ignored); empty when they agree."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    s = sorted([tuple(_norm(v) for v in r) for r in s_rows], key=_key)
    d = sorted([tuple(_norm(v) for v in r) for r in d_rows], key=_key)
    if len(s) != len(d):
        problems.append(f"row counts differ: spark={len(s)} duckdb={len(d)}")
    for a, b in zip(s, d):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: spark={a} duckdb={b}")
            if len(problems) > 5:
                break
    return problems
