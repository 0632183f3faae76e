"""Staging datasets and patient marts over a folder of source tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ..plans import history, marts, persons
from ..plans.staging import Staging
from ..session import Scratch, scratch_dir
from ..sources.store import TableStore, new_load_id
from ..sources.tables import SourceTables


def staging(spark: SparkSession, source_dir: str, as_of=None, run_ts=None) -> Staging:
    return Staging(SourceTables(spark, source_dir), as_of=as_of, run_ts=run_ts)


def stg_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Patients with cleaned names and emails, age and age group."""
    return staging(spark, source_dir, as_of)["stg_customers"]


def stg_medical_checkups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurable checkups with BMI, BMI category and BMI risk level."""
    return staging(spark, source_dir)["stg_medical_checkups"]


def stg_blood_pressure_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete pressure readings with pressure, heart-rate and cardiovascular classes."""
    return staging(spark, source_dir)["stg_blood_pressure_readings"]


def stg_blood_sugar_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete glucose readings classified by measurement type."""
    return staging(spark, source_dir)["stg_blood_sugar_readings"]


def stg_cholesterol_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete lipid panels with categories, ratios, risk and treatment advice."""
    return staging(spark, source_dir)["stg_cholesterol_readings"]


def stg_sodium_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sodium readings with categories, urgency, advice and deviation measures."""
    return staging(spark, source_dir)["stg_sodium_readings"]


def _stored(spark: SparkSession, name: str, mart: DataFrame, warehouse: str | None) -> DataFrame:
    """Write a mart as a table of the warehouse (a new folder if none is given) and read it back."""
    store = TableStore(spark, warehouse or scratch_dir(spark, "analytics"))
    store.write_table(name, mart, new_load_id())
    return store.read(name, mart.schema)


def dim_customers(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """One row per patient: lifetime history, engagement, six risk flags, category; stored as a table."""
    return _stored(spark, "dim_customers", marts.dim_customers(staging(spark, source_dir, as_of), as_of=as_of), warehouse)


def clinical_risk_profile(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """One row per patient: latest readings, five scores, composite, advice, priority; stored as a table."""
    return _stored(spark, "clinical_risk_profile", marts.clinical_risk_profile(staging(spark, source_dir, as_of)), warehouse)


def checkup_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: checkup count, first and latest visit, mean BMI, any high BMI risk."""
    return marts.checkup_metrics(staging(spark, source_dir).checkups)


def bp_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: ever hypertension risk, ever high cardiovascular risk."""
    return marts.bp_risk_flags(staging(spark, source_dir))


def glucose_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: ever a diabetes or prediabetes indicator."""
    return marts.glucose_risk_flags(staging(spark, source_dir))


def cholesterol_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: ever high or very high lipid cardiovascular risk."""
    return marts.cholesterol_risk_flags(staging(spark, source_dir))


def latest_checkups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the most recent staged checkup with its BMI classes."""
    return marts.latest_checkups(staging(spark, source_dir))


def latest_bp_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the latest pressure reading by checkup date, then reading id."""
    return marts.latest_bp_readings(staging(spark, source_dir))


def latest_glucose_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the latest glucose reading of any measurement type."""
    return marts.latest_glucose_readings(staging(spark, source_dir))


def latest_cholesterol_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the latest lipid panel with its risk level and advice."""
    return marts.latest_cholesterol_readings(staging(spark, source_dir))


def latest_sodium_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the latest sodium reading with its category and risk level."""
    return marts.latest_sodium_readings(staging(spark, source_dir))


def latest_bp_category(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every patient's age group with the class of their latest pressure reading."""
    return marts.latest_bp_category(staging(spark, source_dir, as_of))


def patient_measurement_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged measurement per patient as one long table, for charting."""
    return marts.patient_measurement_timeline(staging(spark, source_dir))


def bmi_change_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """BMI at the first and latest checkup per patient and the change."""
    return marts.bmi_change_per_patient(staging(spark, source_dir))


def yearly_risk_history(spark: SparkSession, source_dir: str, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Every patient's current-state risk score as it stood at each year's end."""
    return history.yearly_risk_history(staging(spark, source_dir), first_year, last_year)


def unified_patient_mart(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Lifetime history and risk with duplicate records treated as one person; stored as a table."""
    return _stored(spark, "unified_patient_mart", persons.unified_patient_mart(staging(spark, source_dir, as_of), as_of), warehouse)


def time_to_pressure_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long patients with high blood pressure take to reach controlled pressure."""
    return persons.time_to_pressure_control(staging(spark, source_dir))


def deidentified_measurements(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None,
                              k: int = 10, secret: bytes | None = None) -> DataFrame:
    """Measurement histories for research without identities; stored as a table.

    Pseudonyms are the same in every run with the same ``secret``.  Without one,
    a random secret is used and forgotten, so nobody can link two runs.
    """
    scratch = Scratch(spark, "deidentify")
    rows = persons.deidentified_measurements(staging(spark, source_dir, as_of), secret or secrets.token_bytes(32), scratch, k)
    stored = _stored(spark, "deidentified_measurements", rows, warehouse)
    for name in ("measured", "published"):
        scratch.drop(name)
    return stored
