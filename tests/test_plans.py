"""Physical plan shape: pushed filters, no Python evaluation, no cartesian products,
and the key-range split of database reads."""

import re

import pytest

from vitalframe.plans import marts
from vitalframe.queries import ingest, models, reports
from vitalframe.sources.jdbc import key_range_predicates


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [models.dim_customers, models.clinical_risk_profile,
                                models.stg_sodium_readings, models.patient_measurement_timeline,
                                reports.approx_reading_quantiles])
def test_no_python_udf_or_cartesian(spark, sf001, fn):
    p = plan(fn(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_source_predicate_reaches_scan(spark, sf001):
    p = plan(ingest.filtered_extract_checkups(spark, sf001))
    assert "PushedFilters: [IsNotNull(checkup_date), GreaterThanOrEqual(checkup_date" in p


def test_latest_reading_aggregates_before_shuffle(spark, sf001):
    p = plan(models.latest_bp_readings(spark, sf001))
    assert "partial_max" in p


def test_latest_readings_are_classified_after_the_reduction(spark, sf001):
    after, before = plan(marts.clinical_risk_profile(models.staging(spark, sf001))).split("partial_max", 1)
    for label in ("Very High", "Obesity Class I"):
        assert label in after and label not in before


def test_timeline_does_not_gather_the_measurements_of_a_checkup(spark, sf001):
    p = plan(models.patient_measurement_timeline(spark, sf001))
    assert "ShuffledHashJoin [checkup_id" in p and "BuildRight" in p and "Sort" not in p


def test_column_pruning(spark, sf001):
    p = plan(models.latest_checkups(spark, sf001))
    assert "notes" not in p.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("low,high,n", [(1, 100, 4), (1, 1, 3), (-50, 50, 7), (10, 12, 5), (0, 10**12, 9)])
def test_key_ranges_cover_each_key_once(spark, low, high, n):
    keys = list(range(low - 3, low + 5)) + list(range(high - 4, high + 4)) + [None]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    preds = key_range_predicates("id", low, high, n)
    hits = [sorted((r.id for r in df.where(p).collect()), key=lambda v: (v is None, v)) for p in preds]
    flat = [k for h in hits for k in h]
    assert sorted(flat, key=lambda v: (v is None, v)) == sorted(keys, key=lambda v: (v is None, v))


def test_raw_check_report_needs_no_join_of_tables(spark, sf001):
    from vitalframe.plans import quality
    from vitalframe.plans.check_catalog import RAW_CHECKS
    from vitalframe.queries.checks import layer_tables

    p = plan(quality.run_checks(layer_tables(spark, sf001, layers=("raw",)), RAW_CHECKS))
    assert "SortMergeJoin" not in p and "ShuffledHashJoin" not in p
    # each raw table is scanned exactly once
    for name in ("customers", "medical_checkups", "blood_pressure_readings"):
        assert p.count(f"{name}.parquet") == 1, name


def test_merge_does_not_shuffle_the_stored_table_for_a_small_batch(spark, workdir):
    from tests.helpers import raw
    from vitalframe.plans import ingest
    from vitalframe.schemas import CUSTOMERS
    from vitalframe.session import Scratch

    target = raw(spark, "customers", [{"customer_id": i} for i in range(100)])
    batch = raw(spark, "customers", [{"customer_id": 5}, {"customer_id": 500}])
    latest = Scratch(spark, "test").save(ingest.dedupe_by_key(batch, CUSTOMERS), "latest")
    joins = [line for line in plan(ingest.upsert(target, latest, ["customer_id"])).split("\n") if "LeftAnti" in line or "LeftSemi" in line]
    assert len(joins) == 2 and all("BroadcastHashJoin" in j for j in joins)


def test_spread_join_deals_a_frequent_key_over_tasks(spark):
    from pyspark.sql import functions as F

    from vitalframe.operators.spread import spread_join

    rows = spark.range(3000).select((F.col("id") % 3 * F.col("id")).alias("k"), "id")
    per_key = rows.select("k").distinct().withColumn("v", F.col("k") + 1)
    joined = spread_join(rows, per_key.hint("merge"), "k", ["id"])
    assert joined.count() == 3000 and joined.where("v != k + 1").count() == 0
    assert re.search(r"hashpartitioning\(k#\d+L, _slot#\d+", plan(joined))
