"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("customers", "medical_checkups", "blood_pressure_readings", "blood_sugar_readings",
          "cholesterol_readings", "sodium_readings", "customers_batch", "medical_checkups_batch")

# Columns that carry the run time and so differ between any two runs.
RUN_TIME_COLUMNS = {"dbt_updated_at"}


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return v


def normalised(cols: list[str], rows, keep: list[str]) -> Counter:
    idx = [cols.index(c) for c in keep]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    """Multiset comparison of a Spark result with DuckDB's, ignoring run-time stamps."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, folder)
    if [c for c in s_cols] != [c for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    keep = [c for c in s_cols if c not in RUN_TIME_COLUMNS]
    a = normalised(s_cols, s_rows, keep)
    b = normalised(d_cols, d_rows, keep)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; "
                   f"only in spark {only_a}; only in duckdb {only_b}")
