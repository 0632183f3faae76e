"""Approximate queries stay within their stated error; the model beats chance on held-out rows."""

import math

from pyspark.sql import functions as F

from vitalframe.plans import analysis, reports
from vitalframe.plans.staging import Staging
from vitalframe.sources.tables import SourceTables


def test_distinct_patients_within_five_percent(spark, sf001):
    stg = Staging(SourceTables(spark, sf001))
    est = {r.month: r.patients_estimate for r in reports.approx_distinct_patients_per_month(stg).collect()}
    exact = {r.month: r.n for r in stg.checkups.where("checkup_date IS NOT NULL").groupBy(
        F.trunc(F.col("checkup_date").cast("date"), "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_quantiles_within_rank_error(spark, sf001):
    stg = Staging(SourceTables(spark, sf001))
    out = reports.approx_glucose_percentiles_by_type(stg).collect()
    assert {r.measurement_type for r in out} <= {"fasting", "random", "post_meal", "oral_glucose_tolerance"}
    for r in out:
        vals = [float(x.glucose_level) for x in stg.glucose.where(
            F.col("measurement_type") == r.measurement_type).select("glucose_level").collect()]
        assert len(vals) == r.readings
        assert _rank_ok(vals, r.p50_glucose, 0.5) and _rank_ok(vals, r.p95_glucose, 0.95)


def test_model_no_worse_than_majority_on_tables(spark, sf001):
    stg = Staging(SourceTables(spark, sf001))
    scores, metrics = analysis.diabetes_indicator_model(stg)
    assert scores.count() == stg.customers.count()
    test = scores.where("split = 'test'").collect()
    assert test and {"test_auc", "test_accuracy"} <= metrics.keys()
    majority = max(sum(r.label for r in test), sum(1 - r.label for r in test)) / len(test)
    assert metrics["test_accuracy"] >= majority - 0.05


def test_model_learns_planted_signal(spark):
    import datetime as dt
    import random

    from tests.helpers import d, raw

    # made-up patients: fasting glucose is diabetic one visit after a BMI of 30 or more
    rng = random.Random(1)
    customers, checkups, sugar, pressure, lipids = [], [], [], [], []
    for i in range(1, 601):
        weight = rng.uniform(50, 130)
        customers.append({"customer_id": i, "date_of_birth": dt.date(1960 + i % 40, 1, 1)})
        checkups.append({"checkup_id": i, "customer_id": i, "height_cm": d(170), "weight_kg": d(round(weight, 2)),
                         "checkup_date": dt.datetime(2020, 1, 1)})
        checkups.append({"checkup_id": 1000 + i, "customer_id": i, "height_cm": d(170), "weight_kg": d(70),
                         "checkup_date": dt.datetime(2021, 1, 1)})
        bmi = weight / 1.7 ** 2
        sugar.append({"reading_id": i, "checkup_id": 1000 + i, "measurement_type": "fasting",
                      "glucose_level": d(140 if bmi >= 30 else 90)})
        pressure.append({"reading_id": i, "checkup_id": i, "systolic_pressure": rng.randint(100, 160),
                         "diastolic_pressure": rng.randint(60, 100), "heart_rate": 70})
        lipids.append({"reading_id": i, "checkup_id": i, "total_cholesterol": d(rng.randint(150, 250)),
                       "ldl_cholesterol": d(100), "hdl_cholesterol": d(50), "triglycerides": d(120)})
    tables = {"customers": raw(spark, "customers", customers),
              "medical_checkups": raw(spark, "medical_checkups", checkups),
              "blood_sugar_readings": raw(spark, "blood_sugar_readings", sugar),
              "blood_pressure_readings": raw(spark, "blood_pressure_readings", pressure),
              "cholesterol_readings": raw(spark, "cholesterol_readings", lipids),
              "sodium_readings": raw(spark, "sodium_readings", [])}
    scores, metrics = analysis.diabetes_indicator_model(Staging(tables))
    assert metrics["test_auc"] > 0.95 and metrics["test_accuracy"] > 0.9


def test_model_sees_only_visits_before_the_outcome(spark):
    import datetime as dt

    from tests.helpers import d, raw

    # made-up visits; glucose is diabetic at 12, and at 31, whose date is unknown
    dates = {11: 1, 12: 2, 13: 3, 21: 1, 22: 2, 23: 3, 30: 1, 31: None, 41: 1}
    checkups = [{"checkup_id": c, "customer_id": c // 10, "height_cm": d(170), "weight_kg": d(70),
                 "checkup_date": day and dt.datetime(2020, 1, day)} for c, day in dates.items()]
    sugar = [{"reading_id": c, "checkup_id": c, "measurement_type": "fasting",
              "glucose_level": d(140 if c in (12, 31) else 90)} for c in dates]
    tables = {"medical_checkups": raw(spark, "medical_checkups", checkups),
              "blood_sugar_readings": raw(spark, "blood_sugar_readings", sugar)}
    seen = {r.checkup_id for r in analysis.visits_before_outcome(Staging(tables)).collect()}
    assert seen == {11, 21, 22}


def test_systolic_trend_matches_numpy(spark, sf001):
    import numpy as np

    stg = Staging(SourceTables(spark, sf001))
    got = {r.customer_id: r for r in reports.systolic_trend_per_patient(stg).collect()}
    rows = (stg.pressure.where("measurement_time IS NOT NULL").distinct()
            .join(stg.checkups.where("customer_id IS NOT NULL").select("checkup_id", "customer_id"), "checkup_id")
            .select("customer_id", "measurement_time", "systolic_pressure").collect())
    import datetime as dt
    per = {}
    for r in rows:
        x = (r.measurement_time - dt.datetime(2000, 1, 1)).total_seconds() / 86400 / 365.25
        per.setdefault(r.customer_id, []).append((x, r.systolic_pressure))
    expected = {}
    for cid, pts in per.items():
        xs = np.array([p[0] for p in pts]); ys = np.array([p[1] for p in pts], dtype=float)
        if len(pts) >= 3 and np.ptp(xs) * 365.25 >= 30:
            expected[cid] = np.polyfit(xs, ys, 1)[0]
    assert got.keys() == expected.keys()
    for cid, slope in expected.items():
        assert abs(got[cid].systolic_slope_per_year - slope) <= 1e-6 * max(1.0, abs(slope))


def test_suspect_units(spark):
    from tests.helpers import d, raw

    df = raw(spark, "medical_checkups", [
        {"checkup_id": 1, "height_cm": d(68), "weight_kg": d(70)},
        {"checkup_id": 2, "height_cm": d(170), "weight_kg": d(180)},
        {"checkup_id": 3, "height_cm": d(170), "weight_kg": d(70)},
        {"checkup_id": 4, "height_cm": d(0), "weight_kg": d(70)},
        {"checkup_id": 5, "height_cm": d(72), "weight_kg": d("9.5")},  # a healthy infant
        {"checkup_id": 6, "height_cm": d(68), "weight_kg": d(180)},
    ])
    got = {r.checkup_id: (r.reason, r.bmi_corrected) for r in reports.suspect_unit_checkups(df).collect()}
    assert got == {1: ("height_in_inches", round(70 / (1.7272 ** 2), 2)),
                   2: ("weight_in_pounds", round(180 / 2.20462 / 1.7 ** 2, 2)),
                   6: ("height_in_inches_and_weight_in_pounds", round(180 / 2.20462 / 1.7272 ** 2, 2))}


def test_reading_completeness_matches_brute_force(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        stg = Staging(SourceTables(spark, folder))
        got = {r.customer_id: r for r in reports.reading_completeness_per_patient(stg).collect()}
        visits = [r for r in stg.checkups.select("checkup_id", "customer_id", "checkup_date").collect()
                  if r.customer_id is not None]
        kinds = {"pressure": stg.pressure, "glucose": stg.glucose, "cholesterol": stg.cholesterol,
                 "sodium": stg.sodium}
        carried = {k: {r.checkup_id for r in df.select("checkup_id").collect()} for k, df in kinds.items()}
        by_patient = {}
        for v in visits:
            by_patient.setdefault(v.customer_id, []).append(v)
        customers = [r.customer_id for r in stg.customers.select("customer_id").collect()]
        assert sorted(got) == sorted(customers)

        def key(v):  # latest first: date (NULL lowest), then checkup id
            return (v.checkup_date is not None, v.checkup_date or 0, v.checkup_id)

        for cid in customers:
            row, vs = got[cid], by_patient.get(cid, [])
            if not vs:
                assert row.latest_checkup_id is None
                continue
            last = max(vs, key=key)
            assert row.latest_checkup_id == last.checkup_id
            for k in kinds:
                assert row[f"has_{k}_at_latest"] == (last.checkup_id in carried[k])
                measured = [v for v in vs if v.checkup_id in carried[k]]
                newest = max(measured, key=key) if measured else None
                if newest is None or newest.checkup_date is None:
                    assert row[f"{k}_checkups_since"] is None
                else:
                    since = sum(1 for v in vs if v.checkup_date is not None and v.checkup_date > newest.checkup_date)
                    assert row[f"{k}_checkups_since"] == since


def test_care_gap_matches_brute_force(spark, sf001, odd_dir):
    import datetime as dt

    for folder in (sf001, odd_dir):
        stg = Staging(SourceTables(spark, folder))
        got = sorted(tuple(r)[:3] for r in reports.care_gap_after_critical_reading(stg).collect())
        visits = [r for r in stg.checkups.select("checkup_id", "customer_id", "checkup_date").collect()
                  if r.customer_id is not None and r.checkup_date is not None]
        by_id = {v.checkup_id: v for v in visits}
        dates = {}
        for v in visits:
            dates.setdefault(v.customer_id, []).append(v.checkup_date)
        events = set()
        for r in stg.pressure.where("overall_cardiovascular_risk = 'Critical'").collect():
            events.add(("blood_pressure_readings", r.reading_id, r.checkup_id))
        for r in stg.sodium.where("clinical_risk_level = 'Critical'").collect():
            events.add(("sodium_readings", r.reading_id, r.checkup_id))
        expected = []
        for table, rid, cid in events:
            v = by_id.get(cid)
            if v is None:
                continue
            d = v.checkup_date
            if not any(d < x <= d + dt.timedelta(days=30) for x in dates[v.customer_id]):
                expected.append((table, rid, v.customer_id))
        assert got == sorted(expected)
