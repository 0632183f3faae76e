"""Keyed merge, full refresh, cursor loads and restarts against the versioned store."""

import datetime as dt

import pytest

from tests.helpers import raw, ts
from vitalframe.plans import ingest
from vitalframe.schemas import CUSTOMERS


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def cust(i, name, updated=None, email=None):
    return {"customer_id": i, "first_name": name, "email": email,
            "updated_at": ts(updated) if updated else None}


def test_batch_collapse_is_order_free(spark):
    # two versions of key 5: the later updated_at wins, whatever the order; NULL ranks lowest
    data = [cust(5, "old", "2025-01-01 00:00:00"), cust(5, "new", "2025-02-01 00:00:00"),
            cust(5, "none", None), cust(6, "x", None), cust(6, "y", None),
            cust(7, "same", "2025-01-01 00:00:00", "b@x"), cust(7, "same", "2025-01-01 00:00:00", "a@x")]
    a = ingest.dedupe_by_key(raw(spark, "customers", data), CUSTOMERS)
    b = ingest.dedupe_by_key(raw(spark, "customers", list(reversed(data))).repartition(4), CUSTOMERS)
    assert rows(a) == rows(b)
    got = {r.customer_id: (r.first_name, r.email) for r in a.collect()}
    assert got == {5: ("new", None), 6: ("y", None), 7: ("same", "b@x")}


def test_batch_change_audit_text_forms(spark):
    from vitalframe.plans.audit import batch_change_audit
    stored = raw(spark, "customers", [
        {"customer_id": 1, "first_name": "Ann", "date_of_birth": dt.date(1990, 1, 2),
         "updated_at": ts("2024-01-01 10:00:00.000001")},
        {"customer_id": 2, "first_name": "Bo"}])
    batch = raw(spark, "customers", [
        {"customer_id": 1, "first_name": "Ann ", "date_of_birth": dt.date(1990, 1, 3),
         "updated_at": ts("2025-01-01 10:00:00")},
        {"customer_id": 3, "first_name": "New"}])
    got = sorted(tuple(r) for r in batch_change_audit(stored, batch, CUSTOMERS).collect())
    assert got == [(1, "date_of_birth", "1990-01-02", "1990-01-03"),
                   (1, "first_name", "Ann", "Ann "),
                   (1, "updated_at", "2024-01-01 10:00:00.000001", "2025-01-01 10:00:00.000000")]


def test_extract_options_default_to_whole_table(spark):
    from pyspark.sql import functions as F
    df = raw(spark, "customers", [cust(i, f"n{i}", f"2025-01-{i:02d} 00:00:00") for i in range(1, 8)]
             + [cust(9, "null cursor")])
    assert ingest.extract_with_options(df, CUSTOMERS).count() == 8
    top = ingest.extract_with_options(df, CUSTOMERS, predicate="customer_id > 2", limit=3)
    assert [(r.position, r.customer_id) for r in top.orderBy("position").collect()] == [(1, 3), (2, 4), (3, 5)]
    newest = ingest.extract_with_options(df, CUSTOMERS, order=[F.col("updated_at").desc_nulls_last()], limit=2)
    assert [r.customer_id for r in newest.orderBy("position").collect()] == [7, 6]


def test_extract_skips_unknown_and_unreadable(spark, sf001, workdir):
    import os
    from vitalframe.queries import ingest as jobs
    src = os.path.join(workdir, "src")
    os.makedirs(os.path.join(src, "sodium_readings.parquet"))
    # made-up broken file standing in for a table that cannot be opened
    with open(os.path.join(src, "sodium_readings.parquet", "part-0.parquet"), "wb") as f:
        f.write(b"not parquet")
    os.symlink(os.path.join(sf001, "customers.parquet"), os.path.join(src, "customers.parquet"))
    out = jobs.extract_selected_tables(spark, src, ["sodium_readings", "customers", "users", "customers"])
    assert [(r.table_name, r.rows) for r in out.collect()] == [("customers", 561)]


def _row(spark, key, name):
    from tests.helpers import raw
    return raw(spark, "customers", [{"customer_id": key, "first_name": name}])  # made-up patient


def test_extract_of_only_unknown_names_is_empty(spark, sf001):
    from vitalframe.queries import ingest as jobs
    assert jobs.extract_selected_tables(spark, sf001, ["users"]).collect() == []
