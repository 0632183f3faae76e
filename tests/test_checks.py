"""The check suite: declaration counts, planted faults, and listings versus brute force."""

from collections import Counter

from tests.helpers import d, raw
from vitalframe.plans import quality
from vitalframe.plans.check_catalog import ALL_CHECKS, MART_CHECKS, RAW_CHECKS, STAGING_CHECKS, Check
from vitalframe.queries import checks as check_jobs


def test_declaration_counts():
    def kinds(cs):
        return Counter(c.check for c in cs)
    assert len(RAW_CHECKS) == 47 and len(STAGING_CHECKS) == 84 and len(MART_CHECKS) == 68
    assert kinds(ALL_CHECKS) == {"not_null": 107, "unique": 17, "accepted_values": 41,
                                 "relationships": 11, "range": 23}
    assert len({(c.layer, c.table, c.column, c.check) for c in ALL_CHECKS}) == 199


def test_planted_faults(spark):
    # made-up rows with one planted fault per kind of check
    parent = raw(spark, "medical_checkups", [{"checkup_id": 1}, {"checkup_id": 2}])
    child = raw(spark, "blood_sugar_readings", [
        {"reading_id": 1, "checkup_id": 1, "glucose_level": d(90), "measurement_type": "fasting"},
        {"reading_id": 1, "checkup_id": 1, "glucose_level": d(90), "measurement_type": "fasting"},
        {"reading_id": 2, "checkup_id": 9, "glucose_level": None, "measurement_type": "FASTING"},
        {"reading_id": 3, "checkup_id": 9, "glucose_level": d(700), "measurement_type": "FASTING"},
        {"reading_id": None, "checkup_id": None, "glucose_level": d(5), "measurement_type": ""},
    ])
    specs = [
        Check("t", "blood_sugar_readings", "reading_id", "not_null"),
        Check("t", "blood_sugar_readings", "glucose_level", "not_null"),
        Check("t", "blood_sugar_readings", "reading_id", "unique"),
        Check("t", "blood_sugar_readings", "measurement_type", "accepted_values",
              values=("fasting", "random")),
        Check("t", "blood_sugar_readings", "checkup_id", "relationships",
              parent=("medical_checkups", "checkup_id")),
        Check("t", "blood_sugar_readings", "glucose_level", "range", low=20, high=600),
        Check("t", "medical_checkups", "checkup_id", "unique"),
    ]
    report = quality.run_checks({"blood_sugar_readings": child, "medical_checkups": parent}, specs)
    got = {(r.column_name, r.check_name, r.table_name): (r.failures, r.passed) for r in report.collect()}
    assert got == {
        ("reading_id", "not_null", "blood_sugar_readings"): (1, False),
        ("glucose_level", "not_null", "blood_sugar_readings"): (1, False),
        ("reading_id", "unique", "blood_sugar_readings"): (1, False),
        ("measurement_type", "accepted_values", "blood_sugar_readings"): (2, False),
        ("checkup_id", "relationships", "blood_sugar_readings"): (2, False),
        ("glucose_level", "range", "blood_sugar_readings"): (2, False),
        ("checkup_id", "unique", "medical_checkups"): (0, True),
    }


def brute_force(tables, chk):
    rows = tables[chk.table].select(chk.column).collect()
    vals = [r[0] for r in rows]
    if chk.check == "not_null":
        return sum(v is None for v in vals)
    if chk.check == "unique":
        return sum(1 for v, n in Counter(v for v in vals if v is not None).items() if n > 1)
    if chk.check == "accepted_values":
        return len({v for v in vals if v is not None and v not in chk.values})
    if chk.check == "range":
        return sum(1 for v in vals if v is not None and (v < chk.low or v > chk.high))
    parents = {r[0] for r in tables[chk.parent[0]].select(chk.parent[1]).collect()}
    return sum(1 for v in vals if v is not None and v not in parents)


def test_full_suite_matches_brute_force(spark, odd_dir):
    tables = check_jobs.layer_tables(spark, odd_dir)
    for name in ("dim_customers", "clinical_risk_profile"):
        tables[name] = tables[name].checkpoint(eager=True)
    report = quality.run_checks(tables, ALL_CHECKS).collect()
    assert len(report) == 199
    got = {(r.layer, r.table_name, r.column_name, r.check_name): r.failures for r in report}
    for chk in ALL_CHECKS:
        assert got[(chk.layer, chk.table, chk.column, chk.check)] == brute_force(tables, chk), chk


def test_listings(spark, sf001):
    unique = check_jobs.check_unique(spark, sf001).collect()
    assert all(r.occurrences >= 2 for r in unique)
    rel = check_jobs.check_relationships(spark, sf001).collect()
    assert all(r.rows >= 1 and r.key_value is not None for r in rel)
    acc = check_jobs.check_accepted_values(spark, sf001).collect()
    allowed = {"gender": {"Male", "Female", "Other", "Prefer not to say"},
               "measurement_type": {"fasting", "random", "post_meal", "oral_glucose_tolerance"}}
    assert acc and all(r.value not in allowed[r.column_name] for r in acc)
    nn = check_jobs.check_not_null(spark, sf001).collect()
    assert len(nn) == 33
