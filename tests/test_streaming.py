"""Streaming jobs: batch-split and restart independence, against the batch results."""

import os
import re
from collections import Counter

from vitalframe.operators import spread
from vitalframe.plans import ingest, marts
from vitalframe.plans.staging import Staging, stg_blood_pressure_readings
from vitalframe.queries import ingest as ingest_jobs
from vitalframe.queries import streams
from vitalframe.schemas import CUSTOMERS, READING_TABLES
from vitalframe.sources.tables import SourceTables, read_table
from vitalframe.streaming import attach


def split_table(spark, src_dir, name, out_dir, parts):
    """Copy a table as several files, each a later 'arrival'."""
    df = read_table(spark, src_dir, name)
    folder = os.path.join(out_dir, f"{name}.parquet")
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)
    return folder


def multiset(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_classify_matches_batch_and_survives_restart(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    work = os.path.join(workdir, "job")
    df = read_table(spark, sf001, "blood_pressure_readings")
    folder = os.path.join(src, "blood_pressure_readings.parquet")
    first, second = df.randomSplit([1.0, 1.0], seed=5)
    first.write.mode("append").parquet(folder)
    streams.stream_classify_bp_readings(spark, src, work_dir=work, max_files_per_trigger=1)
    # more rows arrive; the restarted job resumes from its checkpoint
    second.write.mode("append").parquet(folder)
    out = streams.stream_classify_bp_readings(spark, src, work_dir=work, max_files_per_trigger=1)
    # and a restart with nothing new changes nothing
    out = streams.stream_classify_bp_readings(spark, src, work_dir=work, max_files_per_trigger=1)
    expected = stg_blood_pressure_readings(df)
    assert multiset(out, ["dbt_updated_at"]) == multiset(expected, ["dbt_updated_at"])


def test_dedupe_keeps_one_per_reading(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    split_table(spark, sf001, "blood_sugar_readings", src, 4)
    out = streams.stream_dedupe_readings(spark, src, work_dir=os.path.join(workdir, "job"),
                                             max_files_per_trigger=1)
    raw = read_table(spark, sf001, "blood_sugar_readings")
    assert multiset(out) == multiset(raw.distinct())


def test_upsert_equals_one_merge(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    os.symlink(os.path.join(sf001, "customers.parquet"), os.path.join(src, "customers.parquet"))
    split_table(spark, sf001, "customers_batch", src, 3)
    out = streams.stream_upsert_customers(spark, src, work_dir=os.path.join(workdir, "job"),
                                             max_files_per_trigger=1)
    stored = read_table(spark, sf001, "customers")
    latest = ingest.dedupe_by_key(read_table(spark, sf001, "customers_batch"), CUSTOMERS)
    expected = stored.join(latest.select("customer_id"), "customer_id", "left_anti").unionByName(latest)
    assert multiset(out) == multiset(expected)


def test_latest_bp_equals_batch(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    os.symlink(os.path.join(sf001, "medical_checkups.parquet"), os.path.join(src, "medical_checkups.parquet"))
    split_table(spark, sf001, "blood_pressure_readings", src, 3)
    out = streams.stream_latest_bp_per_patient(spark, src, work_dir=os.path.join(workdir, "job"),
                                             max_files_per_trigger=1)
    expected = marts.latest_bp_readings(Staging(SourceTables(spark, sf001)))
    assert multiset(out) == multiset(expected.select(*out.columns))


def test_monthly_counts_include_late_rows(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    for name in ("blood_pressure_readings", "blood_sugar_readings", "cholesterol_readings",
                 "sodium_readings"):
        split_table(spark, sf001, name, src, 2)
    out = streams.stream_monthly_reading_counts(spark, src, work_dir=os.path.join(workdir, "job"),
                                             max_files_per_trigger=1)
    total = sum(r.readings for r in out.collect())
    raw = sum(read_table(spark, sf001, n).where("measurement_time IS NOT NULL").count()
              for n in ("blood_pressure_readings", "blood_sugar_readings", "cholesterol_readings",
                        "sodium_readings"))
    assert total == raw
    assert sum(r.late_readings for r in out.collect()) > 0


def test_alerts_once_across_restarts(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    work = os.path.join(workdir, "job")
    bp = read_table(spark, sf001, "blood_pressure_readings")
    na = read_table(spark, sf001, "sodium_readings")
    bp_a, bp_b = bp.randomSplit([1.0, 1.0], seed=2)
    bp_a.write.mode("append").parquet(os.path.join(src, "blood_pressure_readings.parquet"))
    na.write.mode("append").parquet(os.path.join(src, "sodium_readings.parquet"))
    streams.stream_critical_reading_alerts(spark, src, work_dir=work, max_files_per_trigger=1)
    # the rest arrives, together with a re-delivery of rows already alerted
    bp_b.unionByName(bp_a).write.mode("append").parquet(os.path.join(src, "blood_pressure_readings.parquet"))
    out = streams.stream_critical_reading_alerts(spark, src, work_dir=work, max_files_per_trigger=1)
    keys = [(r.reading_table, r.reading_id) for r in out.collect()]
    assert len(keys) == len(set(keys))
    stg = Staging(SourceTables(spark, sf001))
    expected = (stg.pressure.where("overall_cardiovascular_risk = 'Critical'").select("reading_id").distinct().count()
                + stg.sodium.where("clinical_risk_level = 'Critical'").select("reading_id").distinct().count())
    assert len(keys) == expected


def test_latest_bp_is_order_free(spark, sf001, workdir):
    from pyspark.sql import functions as F
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    os.symlink(os.path.join(sf001, "medical_checkups.parquet"), os.path.join(src, "medical_checkups.parquet"))
    bp = read_table(spark, sf001, "blood_pressure_readings")
    folder = os.path.join(src, "blood_pressure_readings.parquet")
    # the readings arrive as two interleaved halves, one micro-batch each
    bp.where(F.col("reading_id") % 2 == 0).write.mode("append").parquet(folder)
    bp.where(F.col("reading_id") % 2 == 1).write.mode("append").parquet(folder)
    out = streams.stream_latest_bp_per_patient(spark, src, work_dir=os.path.join(workdir, "job"),
                                             max_files_per_trigger=1)
    expected = marts.latest_bp_readings(Staging(SourceTables(spark, sf001)))
    assert multiset(out) == multiset(expected.select(*out.columns))


def test_readings_wait_for_their_visit(spark, sf001, odd_dir, workdir):
    """Readings before visits, visits first, and mixed, with a restart between the arrivals."""
    visits, readings = ["medical_checkups", "medical_checkups_batch"], list(READING_TABLES)
    for i, (folder, order) in enumerate(((sf001, [readings, visits]), (odd_dir, [visits[1:], readings[:2], visits[:1], readings[2:]]))):
        merged = {r.checkup_id: (r.customer_id, r.checkup_date) for r in ingest_jobs.merge_checkups_batch(spark, folder).collect()}
        want = {(t, r.reading_id, r.checkup_id, *merged[r.checkup_id])
                for t in readings for r in read_table(spark, folder, t).collect() if r.checkup_id in merged}
        src, work = os.path.join(workdir, f"src{i}"), os.path.join(workdir, f"job{i}")
        for name in visits + readings:
            os.makedirs(os.path.join(src, f"{name}.parquet"))
        for tables in order:
            for name in tables:
                read_table(spark, folder, name).write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))
            out = streams.stream_attach_readings_to_visits(spark, src, work_dir=work)
        rows = out.collect()
        assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_readings_of_a_visit_are_attached_without_gathering_them(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 100)
    new = spark.createDataFrame([(7, i % 16, "sodium_readings", i // 2, None, None, None) for i in range(1000)], attach.READINGS)
    visits = spark.createDataFrame([(7, 0, None, 3)], attach.VISITS)
    out = attach._attach(visits)(spark.createDataFrame([], attach.READINGS), new, attach.PLACE)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [checkup_id" in plan and "SortMergeJoin" not in plan
    assert re.search(r"hashpartitioning\(checkup_id#\d+L, slot#\d+, 10\), REPARTITION_BY_NUM", plan)
    assert out.where("attached and customer_id = 3").count() == new.distinct().count()
