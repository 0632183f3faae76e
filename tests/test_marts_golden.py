"""Hand-derived expectations for both marts on three made-up patients."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import d, raw, ts
from vitalframe.plans import marts
from vitalframe.plans.staging import Staging

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def stg(spark):
    # made-up patients, checkups and readings for the test
    tables = {
        "customers": raw(spark, "customers", [
            {"customer_id": 1, "first_name": "A", "last_name": "One", "email": "a@x.org",
             "date_of_birth": dt.date(2006, 12, 31), "gender": "Female",
             "created_at": ts("2020-01-01 00:00:00")},
            {"customer_id": 2, "first_name": "B", "last_name": "Two", "email": "b@x.org",
             "date_of_birth": dt.date(1950, 1, 1), "gender": "Male",
             "created_at": ts("2020-01-01 00:00:00")},
            {"customer_id": 3, "first_name": "C", "last_name": "Three", "email": "c@x.org",
             "date_of_birth": dt.date(1969, 7, 1), "gender": "Other",
             "created_at": ts("2020-01-01 00:00:00")},
        ]),
        "medical_checkups": raw(spark, "medical_checkups", [
            {"checkup_id": 10, "customer_id": 1, "checkup_date": ts("2023-01-15 09:00:00"),
             "height_cm": d(200), "weight_kg": d("142.20")},
            {"checkup_id": 11, "customer_id": 1, "checkup_date": ts("2024-03-30 00:00:00"),
             "height_cm": d(200), "weight_kg": d("99.80")},
            {"checkup_id": 30, "customer_id": 3, "checkup_date": ts("2023-06-29 09:00:00"),
             "height_cm": d(200), "weight_kg": d("168.00")},
            {"checkup_id": 31, "customer_id": 3, "checkup_date": ts("2024-06-01 09:00:00"),
             "height_cm": d(0), "weight_kg": d("80.00")},
        ]),
        "blood_pressure_readings": raw(spark, "blood_pressure_readings", [
            {"reading_id": 100, "checkup_id": 10, "systolic_pressure": 150, "diastolic_pressure": 95, "heart_rate": 70},
            {"reading_id": 101, "checkup_id": 11, "systolic_pressure": 185, "diastolic_pressure": 85, "heart_rate": 70},
            {"reading_id": 300, "checkup_id": 30, "systolic_pressure": 190, "diastolic_pressure": 125, "heart_rate": 130},
            {"reading_id": 301, "checkup_id": 31, "systolic_pressure": 110, "diastolic_pressure": 70, "heart_rate": 70},
        ]),
        "blood_sugar_readings": raw(spark, "blood_sugar_readings", [
            {"reading_id": 100, "checkup_id": 10, "glucose_level": d(110), "measurement_type": "fasting"},
            {"reading_id": 300, "checkup_id": 30, "glucose_level": d(50), "measurement_type": "random"},
        ]),
        "cholesterol_readings": raw(spark, "cholesterol_readings", [
            {"reading_id": 101, "checkup_id": 11, "total_cholesterol": d(250), "ldl_cholesterol": d(165),
             "hdl_cholesterol": d(35), "triglycerides": d(210)},
            {"reading_id": 300, "checkup_id": 30, "total_cholesterol": d(300), "ldl_cholesterol": d(200),
             "hdl_cholesterol": d(50), "triglycerides": d(160)},
        ]),
        "sodium_readings": raw(spark, "sodium_readings", [
            {"reading_id": 300, "checkup_id": 30, "sodium_level": d(118)},
        ]),
    }
    return Staging(tables, as_of=AS_OF)


def test_dim_customers(stg):
    rows = {r.customer_id: r for r in marts.dim_customers(stg, as_of=AS_OF).collect()}
    p1, p2, p3 = rows[1], rows[2], rows[3]
    assert (p1.age_years, p1.age_group) == (18, "Young Adult")
    assert (p2.age_years, p2.age_group) == (74, "Senior")
    assert (p3.age_years, p3.age_group) == (55, "Pre-Senior")
    assert (p1.total_checkups, p1.engagement_status) == (2, "Recent")
    assert (p2.total_checkups, p2.engagement_status) == (0, "Never")
    assert (p3.total_checkups, p3.engagement_status) == (1, "Inactive")
    assert (p1.avg_bmi, p1.avg_bmi_category) == (30.25, "Obese")
    assert (p2.avg_bmi, p2.avg_bmi_category) == (0.0, "Unknown")
    assert (p3.avg_bmi, p3.avg_bmi_category) == (42.0, "Obese")
    flags = ["has_high_health_risk", "has_hypertension_risk", "has_high_cardiovascular_risk",
             "has_diabetes_indicators", "has_prediabetes_indicators", "has_high_cholesterol_risk"]
    assert [p1[f] for f in flags] == [1, 1, 1, 0, 1, 1]
    assert [p2[f] for f in flags] == [0] * 6
    assert [p3[f] for f in flags] == [1, 1, 1, 0, 0, 1]
    assert (p1.total_risk_flags, p1.overall_risk_category) == (5, "High Risk")
    assert (p2.total_risk_flags, p2.overall_risk_category) == (0, "Low Risk")
    assert (p3.total_risk_flags, p3.overall_risk_category) == (4, "High Risk")
    assert (p1.days_as_patient, p2.days_as_patient, p3.days_as_patient) == (440, None, 0)


def test_clinical_risk_profile(stg):
    rows = {r.customer_id: r for r in marts.clinical_risk_profile(stg).collect()}
    scores = ["bmi_risk_score", "bp_risk_score", "glucose_risk_score", "cholesterol_risk_score",
              "sodium_risk_score"]
    p1, p2, p3 = rows[1], rows[2], rows[3]
    assert [p1[s] for s in scores] == [0, 1, 1, 2, 0]
    assert [p2[s] for s in scores] == [0, 0, 0, 0, 0]
    assert [p3[s] for s in scores] == [2, 3, 3, 3, 3]
    assert (p1.composite_risk_score, p1.overall_risk_category) == (Decimal("1.00"), "Moderate Risk")
    assert (p2.composite_risk_score, p2.overall_risk_category) == (Decimal("0.00"), "Low Risk")
    assert (p3.composite_risk_score, p3.overall_risk_category) == (Decimal("2.85"), "Critical Risk")
    assert p1.primary_clinical_recommendation == "Prediabetes Monitoring Required"
    assert p2.primary_clinical_recommendation == "Continue Routine Monitoring"
    assert p3.primary_clinical_recommendation == "Hypertension Management Required"
    assert (p1.care_priority, p2.care_priority, p3.care_priority) == \
        ("Standard Care", "Routine Care", "Immediate Care")
    assert (p1.indicates_diabetes, p2.indicates_diabetes, p3.indicates_diabetes) == (False, None, False)
    # the latest pressure reading comes through the latest checkup, not the dropped one
    assert (p3.systolic_pressure, p3.latest_checkup_date) == (190, ts("2023-06-29 09:00:00"))
    assert p1.bp_category == "High Blood Pressure Stage 1"


def test_one_row_per_patient_and_input_order(stg, spark):
    prof = marts.clinical_risk_profile(stg)
    assert prof.count() == prof.select("customer_id").distinct().count() == 3
    shuffled = Staging({k: v.orderBy(v.columns[-1]).repartition(3) for k, v in stg.raw.items()},
                       as_of=AS_OF)
    a = sorted(tuple(r)[:-1] for r in marts.clinical_risk_profile(shuffled).collect())
    b = sorted(tuple(r)[:-1] for r in prof.collect())
    assert a == b
