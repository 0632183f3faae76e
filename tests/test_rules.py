"""Boundary and quirk tests of the classification rules, on rows built here."""

from decimal import Decimal

import pytest

from tests.helpers import d, raw
from vitalframe.plans import staging


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def bmi_row(spark, h, w):
    return one(staging.stg_medical_checkups(raw(spark, "medical_checkups", [
        {"checkup_id": 1, "customer_id": 1, "height_cm": d(h), "weight_kg": d(w)}])))


@pytest.mark.parametrize("h,w,bmi,cat,risk", [
    (200, 99.80, "24.95", "Unknown", "Unknown"),        # gap between 24.9 and 25.0
    (200, 139.80, "34.95", "Unknown", "High"),          # category gap, risk band >= 30
    (200, 99.61, "24.90", "Unknown", "Unknown"),        # 24.9025 unrounded
    (200, 73.99, "18.50", "Normal weight", "Low"),      # 18.4975 rounds up, class uses 18.4975?
    (180, 64.80, "20.00", "Normal weight", "Low"),
    (170, 115.60, "40.00", "Obesity Class III", "High"),
])
def test_bmi_bands(spark, h, w, bmi, cat, risk):
    r = bmi_row(spark, h, w)
    b = float(w) / (float(h) / 100) ** 2
    assert r.bmi == Decimal(bmi)
    if b < 18.5:
        assert (r.bmi_category, r.health_risk_level) == ("Underweight", "High")
    else:
        assert (r.bmi_category, r.health_risk_level) == (cat, risk)


def test_bmi_overflow_fails(spark):
    with pytest.raises(Exception) as e:
        bmi_row(spark, 1.75, 70)
    assert "overflow" in str(e.value).lower() or "precision" in str(e.value).lower() \
        or "NUMERIC_VALUE_OUT_OF_RANGE" in str(e.value)


def test_checkup_filter_and_type_default(spark):
    df = staging.stg_medical_checkups(raw(spark, "medical_checkups", [
        {"checkup_id": 1, "height_cm": d(0), "weight_kg": d(70)},
        {"checkup_id": 2, "height_cm": None, "weight_kg": d(70)},
        {"checkup_id": 3, "height_cm": d(170), "weight_kg": d(70), "checkup_type": None,
         "notes": "　 note\t "},
        {"checkup_id": 4, "height_cm": d(170), "weight_kg": d(70), "checkup_type": " Routine"},
    ]))
    rows = {r.checkup_id: r for r in df.collect()}
    assert set(rows) == {3, 4}
    assert rows[3].checkup_type == "General"
    assert rows[3].notes == "note\t"
    assert rows[4].checkup_type == " Routine"


def bp(spark, s, dia, h):
    return one(staging.stg_blood_pressure_readings(raw(spark, "blood_pressure_readings", [
        {"reading_id": 1, "checkup_id": 1, "systolic_pressure": s, "diastolic_pressure": dia,
         "heart_rate": h}])))


@pytest.mark.parametrize("s,dia,h,cat,risk,hr,overall,flag", [
    (185, 85, 70, "High Blood Pressure Stage 1", "Moderate", "Normal", "Critical", False),
    (185, 70, 70, "Hypertensive Crisis", "Critical", "Normal", "Critical", False),
    (119, 79, 60, "Normal", "Low", "Normal", "Low", False),
    (120, 79, 100, "Elevated", "Low-Moderate", "Normal", "Low-Moderate", False),
    (129, 80, 101, "High Blood Pressure Stage 1", "Moderate", "Tachycardia", "Moderate", False),
    (140, 70, 59, "High Blood Pressure Stage 2", "High", "Bradycardia", "High", False),
    (110, 70, 121, "Normal", "Low", "Tachycardia", "Critical", False),
    (80, 90, 70, "High Blood Pressure Stage 2", "High", "Normal", "High", True),
    (310, 100, 70, "High Blood Pressure Stage 2", "High", "Normal", "Critical", True),
    (110, 70, 25, "Normal", "Low", "Bradycardia", "High", True),
])
def test_pressure_rules(spark, s, dia, h, cat, risk, hr, overall, flag):
    r = bp(spark, s, dia, h)
    assert (r.bp_category, r.bp_risk_level, r.heart_rate_category,
            r.overall_cardiovascular_risk, r.data_quality_flag) == (cat, risk, hr, overall, flag)


def test_pressure_filter(spark):
    df = staging.stg_blood_pressure_readings(raw(spark, "blood_pressure_readings", [
        {"reading_id": 1, "checkup_id": 1, "systolic_pressure": 120, "diastolic_pressure": 80},
        {"reading_id": 2, "checkup_id": 1, "systolic_pressure": 120, "diastolic_pressure": 80,
         "heart_rate": 70},
        {"reading_id": 2, "checkup_id": 1, "systolic_pressure": 120, "diastolic_pressure": 80,
         "heart_rate": 70},
    ]))
    assert sorted(r.reading_id for r in df.collect()) == [2, 2]


def glucose(spark, g, t):
    return one(staging.stg_blood_sugar_readings(raw(spark, "blood_sugar_readings", [
        {"reading_id": 1, "checkup_id": 1, "glucose_level": d(g), "measurement_type": t}])))


@pytest.mark.parametrize("g,t,mt,cat,risk,normal,diab,pre,flag", [
    (99.50, "fasting", "fasting", "Unknown", "Unknown", False, False, False, False),
    (130, " Fasting ", "fasting", "Unknown", "Unknown", False, False, False, True),
    (450, "fasting", "fasting", "Diabetes", "High", False, True, False, False),
    (40, "random", "random", "Hypoglycemia", "Critical Low", True, False, False, False),
    (250, "post_meal", "post_meal", "High", "High", False, False, False, False),
    (150, "post_meal", "post_meal", "Elevated", "Moderate", False, False, False, False),
    (150, "oral_glucose_tolerance", "oral_glucose_tolerance", "Prediabetes", "Moderate",
     False, False, True, False),
    (110, "fasting", "fasting", "Prediabetes", "Moderate", False, False, True, False),
    (60, "fasting", "fasting", "Hypoglycemia", "Low", False, False, False, False),
    (450, "FASTING", "fasting", "Unknown", "Critical High", False, False, False, True),
    (700, "random", "random", "Diabetes", "High", False, True, False, True),
])
def test_glucose_rules(spark, g, t, mt, cat, risk, normal, diab, pre, flag):
    r = glucose(spark, g, t)
    assert (r.measurement_type, r.glucose_category, r.glucose_risk_level, r.is_normal_range,
            r.indicates_diabetes, r.indicates_prediabetes, r.data_quality_flag) == \
        (mt, cat, risk, normal, diab, pre, flag)


def lipids(spark, tc, ldl, hdl, tg, fh=None):
    return one(staging.stg_cholesterol_readings(raw(spark, "cholesterol_readings", [
        {"reading_id": 1, "checkup_id": 1, "total_cholesterol": d(tc), "ldl_cholesterol": d(ldl),
         "hdl_cholesterol": d(hdl), "triglycerides": d(tg), "fasting_hours": fh}])))


def test_lipid_examples(spark):
    r = lipids(spark, 180, 110, 50, 100, 10)
    assert r.cardiovascular_risk_level == "Moderate"
    assert (r.total_hdl_ratio, r.ldl_hdl_ratio) == (Decimal("3.60"), Decimal("2.20"))
    assert r.treatment_recommendation == "Monitor"
    assert r.fasting_status == "Adequate Fasting"
    r = lipids(spark, 180, 110, 0, 100)
    assert r.total_hdl_ratio is None and r.ldl_hdl_ratio is None
    assert r.ratio_risk_category == "Unknown" and r.data_quality_flag is True
    assert r.fasting_status == "Unknown Fasting Status"
    assert lipids(spark, 102, 20, 80, 100).total_hdl_ratio == Decimal("1.27")
    r = lipids(spark, 250, 129.5, 35, 210, 7)
    assert r.ldl_cholesterol_category == "Unknown"
    assert r.cardiovascular_risk_level == "High" and r.metabolic_syndrome_indicator is True
    assert r.fasting_status == "Minimal Fasting"
    r = lipids(spark, 300, 200, 50, 160, 3)
    assert r.treatment_recommendation == "Statin Recommended"
    assert r.cardiovascular_risk_level == "Very High"
    assert r.fasting_status == "Insufficient Fasting"
    r = lipids(spark, 190, 90, 65, 100)
    assert (r.cardiovascular_risk_level, r.treatment_recommendation) == ("Low", "Continue Current Approach")
    assert r.ratio_risk_category == "Low Risk"


def sodium(spark, n, t=None):
    return one(staging.stg_sodium_readings(raw(spark, "sodium_readings", [
        {"reading_id": 1, "checkup_id": 1, "sodium_level": d(n), "test_type": t}])))


def test_sodium_examples(spark):
    r = sodium(spark, "134.50")
    assert (r.sodium_category, r.severity_category, r.clinical_risk_level) == \
        ("Hyponatremia", "Unknown", "Low")
    assert r.deviation_from_normal == Decimal("0.50") and r.normal_range_percentile is None
    assert r.test_type == "Standard"
    r = sodium(spark, "142.50", " Standard ")
    assert r.sodium_category == "Normal" and r.normal_range_percentile == Decimal("75.00")
    assert r.distance_from_optimal == Decimal("2.50") and r.test_type == "Standard"
    assert r.data_quality_flag is True
    assert sodium(spark, "140", "").test_type == ""
    r = sodium(spark, "118")
    assert (r.clinical_risk_level, r.treatment_urgency) == ("Critical", "Immediate Emergency Care")
    assert r.monitoring_recommendation == "Monitor every 2-4 hours until stable"
    r = sodium(spark, "152")
    assert (r.clinical_risk_level, r.treatment_urgency, r.monitoring_recommendation) == \
        ("Moderate", "Medical Evaluation Recommended", "Monitor daily until normalized")
    r = sodium(spark, "132")
    assert (r.treatment_urgency, r.monitoring_recommendation) == \
        ("Medical Review Recommended", "Monitor every 2-3 days")
    assert sodium(spark, "210").data_quality_flag is True


def test_customers_cleaning(spark):
    import datetime as dt
    df = staging.stg_customers(raw(spark, "customers", [
        # made-up patient for the test
        {"customer_id": 1, "first_name": "  Ana\t", "last_name": "　Lee ",
         "email": " ANA.LEE@Example.COM ", "date_of_birth": dt.date(2000, 12, 31)},
        {"customer_id": 2, "first_name": None, "email": "İrem@X.org", "date_of_birth": None},
        {"customer_id": 3, "date_of_birth": dt.date(2030, 1, 1)},
    ]), as_of=dt.date(2018, 1, 1))
    rows = {r.customer_id: r for r in df.collect()}
    assert rows[1].first_name == "Ana\t" and rows[1].last_name == "Lee"
    assert rows[1].email == "ana.lee@example.com"
    assert (rows[1].age_years, rows[1].age_group) == (18, "Young Adult")
    assert rows[2].email == "irem@x.org"
    assert (rows[2].age_years, rows[2].age_group) == (None, "Unknown")
    assert (rows[3].age_years, rows[3].age_group) == (-12, "Minor")
