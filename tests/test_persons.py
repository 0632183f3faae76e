"""Linked records as one person, time until control, and measurements without identities."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import d, raw
from vitalframe.operators import spread
from vitalframe.plans import marts, persons
from vitalframe.plans.staging import Staging
from vitalframe.queries import models
from vitalframe.schemas import READING_TABLES
from vitalframe.session import Scratch

AS_OF = dt.date(2024, 12, 31)
FLAGS = marts.DIM_FLAG_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_time_to_control(spark, folder):
    stg = models.staging(spark, folder)
    owners = {v.checkup_id: v.customer_id for v in stg.checkups.collect()}
    days = defaultdict(dict)
    for r in stg.pressure.collect():
        owner = owners.get(r.checkup_id)
        if owner is not None and r.measurement_time and not r.data_quality_flag:
            day = r.measurement_time.date()
            days[owner][day] = days[owner].get(day, False) or r.systolic_pressure >= 140 or r.diastolic_pressure >= 90
    ends = []
    for own in days.values():
        start = min((d for d, high in own.items() if high), default=None)
        if start:
            reached = min((d for d, high in own.items() if not high and d > start), default=None)
            ends.append((((reached or max(own)) - start).days, reached is not None))
    want, share = [], 1.0
    for length in sorted({n for n, reached in ends if reached}):
        at_risk, controlled = sum(n >= length for n, _ in ends), ends.count((length, True))
        share *= 1 - controlled / at_risk
        want.append((length, at_risk, controlled, share))
    rows = sorted(map(tuple, models.time_to_pressure_control(spark, folder).collect()))
    assert [r[:3] for r in rows] == [w[:3] for w in want] and rows
    assert [r[3] for r in rows] == pytest.approx([w[3] for w in want])


def test_deidentified_measurements(spark, folder, workdir, caplog, capfd):
    secret = b"made-up secret of the test"
    stg = models.staging(spark, folder, AS_OF)
    patients = {p.customer_id: (p.age_group, p.gender if p.gender in persons.GENDERS else "Unknown") for p in stg.customers.collect()}
    first = {r.customer_id: r.first_checkup_date for r in marts.checkup_metrics(stg.checkups).collect()}
    rows = {tuple(r) for r in marts.patient_measurement_timeline(stg).collect() if r.customer_id in patients}
    sizes = Counter(patients[p] for p in {r[0] for r in rows})
    want = Counter()
    for patient, _, _, _, measure, value, at in rows:
        if sizes[patients[patient]] >= 10:
            day = (at.date() - first[patient].date()).days if at and first[patient] else None
            want[patient, *patients[patient], day, measure, value] += 1
    got = models.deidentified_measurements(spark, folder, AS_OF, workdir, secret=secret)
    names = dict(spark.range(-1, 1).union(stg.customers.select("customer_id")).distinct().select(
        persons.pseudonyms(secret)("id"), "id").collect())
    assert Counter((names[r[0]], *r[1:]) for r in got.collect()) == want and 0 < len(want)
    assert len(names) == len(set(names.values())) and min(sizes.values()) < 10
    plan = persons.deidentified_measurements(stg, secret, Scratch(spark, "test"))
    plan.explain(True)
    stg.customers.select(persons.pseudonyms(secret)("customer_id")).explain(True)
    shown = capfd.readouterr()
    assert "Join" in shown.out
    for text in (shown.out, shown.err, caplog.text, str(got.head(50))):
        assert secret.decode() not in text and secret.hex() not in text
    other = models.deidentified_measurements(spark, folder, AS_OF, workdir, secret=b"another")
    assert not {r.pseudonym for r in other.collect()} & names.keys()


def test_a_patient_with_most_measurements_is_cut_over_tasks(spark, monkeypatch):
    at = dt.datetime(2024, 1, 1)
    tables = {name: raw(spark, name, []) for name in READING_TABLES}
    tables["customers"] = raw(spark, "customers", [{"customer_id": 1}])
    tables["medical_checkups"] = raw(spark, "medical_checkups", [
        {"checkup_id": 1, "customer_id": 1, "checkup_date": at, "height_cm": d(170), "weight_kg": d(70)}])
    tables["blood_pressure_readings"] = raw(spark, "blood_pressure_readings", [
        {"reading_id": i, "checkup_id": 1, "systolic_pressure": 120, "diastolic_pressure": 80, "heart_rate": 70,
         "measurement_time": at + dt.timedelta(days=i)} for i in range(200)])
    monkeypatch.setattr(spread, "TASK_ROWS", 100)
    rows = persons.deidentified_measurements(Staging(tables, as_of=AS_OF), b"made up", Scratch(spark, "test"), k=1)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 600 and max(sizes) <= 200
