"""The declared data checks of the raw, staging and mart layers (199 in all).

Not-null columns come from each dataset's required columns; accepted-value
lists are the labels each rule can produce, its default included.
"""

from __future__ import annotations

from dataclasses import dataclass

from ..functions.glucose import MEASUREMENT_TYPES
from ..functions.pressure import BP_CATEGORIES, BP_RISK_LEVELS
from ..schemas import SOURCE_TABLES


@dataclass(frozen=True)
class Check:
    layer: str
    table: str
    column: str
    check: str  # not_null | unique | accepted_values | relationships | range
    values: tuple | None = None
    low: float | None = None
    high: float | None = None
    parent: tuple[str, str] | None = None  # (parent table, parent column)


GENDERS = ("Male", "Female", "Other", "Prefer not to say")
AGE_GROUPS = ("Minor", "Young Adult", "Middle Age", "Pre-Senior", "Senior", "Unknown")
BMI_CATEGORIES = ("Underweight", "Normal weight", "Overweight", "Obesity Class I",
                  "Obesity Class II", "Obesity Class III", "Unknown")
BMI_RISK_LEVELS = ("High", "Low", "Moderate", "Unknown")
HEART_RATE_CATEGORIES = ("Bradycardia", "Normal", "Tachycardia", "Unknown")
CARDIOVASCULAR_RISKS = ("Critical", "High", "Moderate", "Low-Moderate", "Low", "Unknown")
GLUCOSE_CATEGORIES = ("Hypoglycemia", "Normal", "Prediabetes", "Diabetes", "Elevated", "High",
                      "Unknown")
GLUCOSE_RISK_LEVELS = ("Critical Low", "Low", "Normal", "Moderate", "High", "Critical High",
                       "Unknown")
TOTAL_CHOLESTEROL_CATEGORIES = ("Desirable", "Borderline High", "High", "Unknown")
LDL_CATEGORIES = ("Optimal", "Near Optimal", "Borderline High", "High", "Very High", "Unknown")
HDL_CATEGORIES = ("Low", "Moderate", "High", "Unknown")
TRIGLYCERIDE_CATEGORIES = ("Normal", "Borderline High", "High", "Very High", "Unknown")
LIPID_RISK_LEVELS = ("Very High", "High", "Moderate", "Low")
TREATMENTS = ("Statin Recommended", "Consider Statin + Lifestyle", "Lifestyle Changes",
              "Continue Current Approach", "Monitor")
SODIUM_CATEGORIES = ("Hyponatremia", "Normal", "Hypernatremia", "Unknown")
SODIUM_SEVERITIES = ("Severe Hyponatremia", "Mild-Moderate Hyponatremia", "Normal",
                     "Mild-Moderate Hypernatremia", "Severe Hypernatremia", "Unknown")
SODIUM_RISK_LEVELS = ("Critical", "High", "Moderate", "Low", "Unknown")
ENGAGEMENT = ("Never", "Recent", "Moderate", "Overdue", "Inactive")
AVERAGE_BMI_CATEGORIES = ("Underweight", "Normal weight", "Overweight", "Obese", "Unknown")
LIFETIME_RISK = ("Low Risk", "Moderate Risk", "High Risk")
CURRENT_RISK = ("Low Risk", "Moderate Risk", "High Risk", "Critical Risk")
RECOMMENDATIONS = ("Diabetes Management Required", "Prediabetes Monitoring Required",
                   "Hypertension Management Required", "Cholesterol Management Required",
                   "Electrolyte Management Required", "Weight Management Recommended",
                   "Continue Routine Monitoring")
CARE_PRIORITIES = ("Immediate Care", "Priority Care", "Standard Care", "Routine Care")
FLAG_VALUES = (0, 1)


def _layer(layer: str, tables: list[dict]) -> list[Check]:
    out: list[Check] = []
    for t in tables:
        name = t["table"]
        out += [Check(layer, name, c, "not_null") for c in t.get("not_null", ())]
        out += [Check(layer, name, c, "unique") for c in t.get("unique", ())]
        out += [Check(layer, name, c, "relationships", parent=p)
                for c, p in t.get("relationships", {}).items()]
        out += [Check(layer, name, c, "accepted_values", values=tuple(v))
                for c, v in t.get("accepted_values", {}).items()]
        out += [Check(layer, name, c, "range", low=lo, high=hi)
                for c, (lo, hi) in t.get("range", {}).items()]
    return out


_RAW = []
for _spec in SOURCE_TABLES.values():
    entry = {"table": _spec.name, "not_null": _spec.not_null}
    if _spec.name == "customers":
        entry["unique"] = ("customer_id", "email")
        entry["accepted_values"] = {"gender": GENDERS}
    else:
        entry["unique"] = (_spec.primary_key,)
    if _spec.parent:
        col, ptable, pcol = _spec.parent
        entry["relationships"] = {col: (ptable, pcol)}
    if _spec.name == "blood_sugar_readings":
        entry["accepted_values"] = {"measurement_type": MEASUREMENT_TYPES}
    _RAW.append(entry)

RAW_CHECKS = _layer("raw", _RAW)

_TO_STG_CHECKUPS = {"checkup_id": ("stg_medical_checkups", "checkup_id")}

STAGING_CHECKS = _layer("staging", [
    {"table": "stg_customers",
     "not_null": ("customer_id", "first_name", "last_name", "email", "date_of_birth", "gender",
                  "age_years", "age_group"),
     "unique": ("customer_id", "email"),
     "accepted_values": {"gender": GENDERS, "age_group": AGE_GROUPS},
     "range": {"age_years": (0, 150)}},
    {"table": "stg_medical_checkups",
     "not_null": ("checkup_id", "customer_id", "height_cm", "weight_kg", "bmi", "bmi_category",
                  "health_risk_level"),
     "unique": ("checkup_id",),
     "relationships": {"customer_id": ("stg_customers", "customer_id")},
     "accepted_values": {"bmi_category": BMI_CATEGORIES, "health_risk_level": BMI_RISK_LEVELS},
     "range": {"bmi": (10, 80), "height_cm": (50, 250), "weight_kg": (10, 500)}},
    {"table": "stg_blood_pressure_readings",
     "not_null": ("reading_id", "checkup_id", "bp_category", "bp_risk_level",
                  "heart_rate_category", "overall_cardiovascular_risk", "data_quality_flag"),
     "unique": ("reading_id",),
     "relationships": _TO_STG_CHECKUPS,
     "accepted_values": {"bp_category": BP_CATEGORIES + ("Unknown",),
                         "bp_risk_level": BP_RISK_LEVELS + ("Unknown",),
                         "heart_rate_category": HEART_RATE_CATEGORIES,
                         "overall_cardiovascular_risk": CARDIOVASCULAR_RISKS}},
    {"table": "stg_blood_sugar_readings",
     "not_null": ("reading_id", "checkup_id", "measurement_type", "glucose_category",
                  "glucose_risk_level", "is_normal_range", "indicates_diabetes",
                  "indicates_prediabetes"),
     "unique": ("reading_id",),
     "relationships": _TO_STG_CHECKUPS,
     "accepted_values": {"glucose_category": GLUCOSE_CATEGORIES,
                         "glucose_risk_level": GLUCOSE_RISK_LEVELS,
                         "measurement_type": MEASUREMENT_TYPES}},
    {"table": "stg_cholesterol_readings",
     "not_null": ("reading_id", "checkup_id", "total_cholesterol_category",
                  "ldl_cholesterol_category", "hdl_cholesterol_category", "triglycerides_category",
                  "cardiovascular_risk_level", "treatment_recommendation"),
     "unique": ("reading_id",),
     "relationships": _TO_STG_CHECKUPS,
     "accepted_values": {"total_cholesterol_category": TOTAL_CHOLESTEROL_CATEGORIES,
                         "ldl_cholesterol_category": LDL_CATEGORIES,
                         "hdl_cholesterol_category": HDL_CATEGORIES,
                         "triglycerides_category": TRIGLYCERIDE_CATEGORIES,
                         "cardiovascular_risk_level": LIPID_RISK_LEVELS,
                         "treatment_recommendation": TREATMENTS},
     "range": {"total_hdl_ratio": (1, 15)}},
    {"table": "stg_sodium_readings",
     "not_null": ("reading_id", "checkup_id", "sodium_level", "sodium_category",
                  "severity_category", "clinical_risk_level", "is_normal_range",
                  "treatment_urgency"),
     "unique": ("reading_id",),
     "relationships": _TO_STG_CHECKUPS,
     "accepted_values": {"sodium_category": SODIUM_CATEGORIES,
                         "severity_category": SODIUM_SEVERITIES,
                         "clinical_risk_level": SODIUM_RISK_LEVELS},
     "range": {"sodium_level": (100, 200)}},
])

_DIM_FLAGS = ("has_high_health_risk", "has_hypertension_risk", "has_high_cardiovascular_risk",
              "has_diabetes_indicators", "has_prediabetes_indicators", "has_high_cholesterol_risk")

MART_CHECKS = _layer("mart", [
    {"table": "dim_customers",
     "not_null": ("customer_id", "first_name", "last_name", "email", "date_of_birth", "gender",
                  "age_years", "age_group", "total_checkups", "engagement_status",
                  *_DIM_FLAGS, "total_risk_flags", "overall_risk_category",
                  "customer_created_at"),
     "unique": ("customer_id", "email"),
     "accepted_values": {"age_group": AGE_GROUPS, "engagement_status": ENGAGEMENT,
                         "avg_bmi_category": AVERAGE_BMI_CATEGORIES,
                         **{f: FLAG_VALUES for f in _DIM_FLAGS},
                         "overall_risk_category": LIFETIME_RISK},
     "range": {"age_years": (0, 150), "total_checkups": (0, 1000), "avg_bmi": (0, 80),
               "total_risk_flags": (0, 6), "days_as_patient": (0, 36500)}},
    {"table": "clinical_risk_profile",
     "not_null": ("customer_id", "age_years", "gender", "indicates_diabetes",
                  "indicates_prediabetes", "composite_risk_score", "overall_risk_category",
                  "primary_clinical_recommendation", "care_priority"),
     "unique": ("customer_id",),
     "relationships": {"customer_id": ("dim_customers", "customer_id")},
     "accepted_values": {"bmi_category": BMI_CATEGORIES,
                         "bp_category": BP_CATEGORIES + ("Unknown",),
                         "glucose_measurement_type": MEASUREMENT_TYPES,
                         "glucose_category": GLUCOSE_CATEGORIES,
                         "sodium_category": SODIUM_CATEGORIES,
                         "treatment_recommendation": TREATMENTS,
                         "overall_risk_category": CURRENT_RISK,
                         "primary_clinical_recommendation": RECOMMENDATIONS,
                         "care_priority": CARE_PRIORITIES},
     "range": {"bmi": (10, 80), "systolic_pressure": (60, 300), "diastolic_pressure": (30, 200),
               "heart_rate": (30, 220), "glucose_level": (20, 600),
               "total_cholesterol": (50, 600), "ldl_cholesterol": (10, 400),
               "hdl_cholesterol": (10, 150), "triglycerides": (30, 2000),
               "total_hdl_ratio": (1, 15), "sodium_level": (100, 200),
               "composite_risk_score": (0, 3)}},
])

ALL_CHECKS = RAW_CHECKS + STAGING_CHECKS + MART_CHECKS
