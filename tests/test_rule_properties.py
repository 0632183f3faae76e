"""Property tests: the Spark rules agree with plain-Python statements of the bands
on many generated values, boundaries and NULL-free gaps included."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import raw
from vitalframe.plans import staging


def py_bp(s, d):
    if s < 120 and d < 80:
        return "Normal", "Low"
    if 120 <= s <= 129 and d < 80:
        return "Elevated", "Low-Moderate"
    if 130 <= s <= 139 or 80 <= d <= 89:
        return "High Blood Pressure Stage 1", "Moderate"
    if 140 <= s <= 179 or 90 <= d <= 119:
        return "High Blood Pressure Stage 2", "High"
    if s >= 180 or d >= 120:
        return "Hypertensive Crisis", "Critical"
    return "Unknown", "Unknown"


def py_overall(s, d, h):
    if s >= 180 or d >= 120 or h > 120:
        return "Critical"
    if s >= 140 or d >= 90 or h < 50 or h > 110:
        return "High"
    if s >= 130 or d >= 80 or h < 55 or h > 105:
        return "Moderate"
    if (s >= 120 and d < 80) or h < 60 or h > 100:
        return "Low-Moderate"
    if s < 120 and d < 80 and 60 <= h <= 100:
        return "Low"
    return "Unknown"


def py_sodium(n):
    cat = "Hyponatremia" if n < 135 else "Normal" if 135 <= n <= 145 else "Hypernatremia"
    if n < 125:
        sev = "Severe Hyponatremia"
    elif 125 <= n <= 134:
        sev = "Mild-Moderate Hyponatremia"
    elif 135 <= n <= 145:
        sev = "Normal"
    elif 146 <= n <= 160:
        sev = "Mild-Moderate Hypernatremia"
    elif n > 160:
        sev = "Severe Hypernatremia"
    else:
        sev = "Unknown"
    if n < 120 or n > 170:
        risk = "Critical"
    elif n < 125 or n > 160:
        risk = "High"
    elif n < 130 or n > 150:
        risk = "Moderate"
    elif 130 <= n <= 150:
        risk = "Low"
    else:
        risk = "Unknown"
    return cat, sev, risk


pressures = st.integers(min_value=0, max_value=320)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(pressures, pressures, st.integers(min_value=0, max_value=260)),
                min_size=300, max_size=300))
def test_pressure_ladders(spark, rows):
    data = [{"reading_id": i, "checkup_id": 1, "systolic_pressure": s, "diastolic_pressure": d,
             "heart_rate": h} for i, (s, d, h) in enumerate(rows)]
    out = {r.reading_id: r for r in staging.stg_blood_pressure_readings(
        raw(spark, "blood_pressure_readings", data)).collect()}
    for i, (s, d, h) in enumerate(rows):
        r = out[i]
        assert (r.bp_category, r.bp_risk_level) == py_bp(s, d)
        assert r.overall_cardiovascular_risk == py_overall(s, d, h)


# Sodium levels on a 0.25 grid, so the gaps between the integer bands are hit.
levels = st.integers(min_value=0, max_value=880).map(lambda k: Decimal(k) / 4)


@settings(max_examples=1, deadline=None)
@given(st.lists(levels, min_size=300, max_size=300))
def test_sodium_ladders(spark, values):
    data = [{"reading_id": i, "checkup_id": 1, "sodium_level": v} for i, v in enumerate(values)]
    out = {r.reading_id: r for r in staging.stg_sodium_readings(
        raw(spark, "sodium_readings", data)).collect()}
    for i, v in enumerate(values):
        r = out[i]
        assert (r.sodium_category, r.severity_category, r.clinical_risk_level) == py_sodium(v)
