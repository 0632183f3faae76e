"""Analytic report jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import marts, reports
from ..sources.tables import SourceTables
from .models import staging


def risk_category_distribution(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Patients per current risk category and care priority."""
    return reports.risk_category_distribution(
        marts.clinical_risk_profile(staging(spark, source_dir, as_of)))


def age_gender_risk_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Lifetime risk flags summarised by age group and recorded gender."""
    return reports.age_gender_risk_summary(
        marts.dim_customers(staging(spark, source_dir, as_of), as_of=as_of))


def engagement_status_counts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Patients per engagement status, with their mean number of checkups."""
    return reports.engagement_status_counts(
        marts.dim_customers(staging(spark, source_dir, as_of), as_of=as_of))


def monthly_bp_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged pressure readings per month of measurement and pressure category."""
    return reports.monthly_bp_category_counts(staging(spark, source_dir))


def monthly_checkup_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged checkups and distinct patients per month and checkup type."""
    return reports.monthly_checkup_volume(staging(spark, source_dir))


def reading_quality_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reading table: staged, quality-flagged and filtered-out rows."""
    return reports.reading_quality_rates(SourceTables(spark, source_dir))


def hypertensive_crisis_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pressure readings at critical cardiovascular risk, with patient and checkup."""
    return reports.hypertensive_crisis_alerts(staging(spark, source_dir))


def critical_sodium_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sodium readings at critical or high risk, with urgency and patient."""
    return reports.critical_sodium_alerts(staging(spark, source_dir))


def high_risk_worklist(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The 100 patients with the highest composite risk score."""
    return reports.high_risk_worklist(marts.clinical_risk_profile(staging(spark, source_dir, as_of)))


def statin_candidates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Patients whose latest lipid panel recommends a statin."""
    return reports.statin_candidates(staging(spark, source_dir, as_of))


def recall_worklist(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """High-risk patients not seen for six months or more."""
    return reports.recall_worklist(
        marts.dim_customers(staging(spark, source_dir, as_of), as_of=as_of), as_of=as_of)


def diabetes_screening_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per age group: patients, diabetes and prediabetes indicators, and screened patients."""
    stg = staging(spark, source_dir, as_of)
    return reports.diabetes_screening_summary(marts.dim_customers(stg, as_of=as_of), stg)


def metabolic_syndrome_by_age_group(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Share of tested patients per age group with a metabolic syndrome indicator."""
    return reports.metabolic_syndrome_by_age_group(staging(spark, source_dir, as_of))


def approx_distinct_patients_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per month of checkup (sketch error about 0.4%)."""
    return reports.approx_distinct_patients_per_month(staging(spark, source_dir))


def approx_reading_quantiles(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Approximate median and 90th percentile systolic pressure per age group."""
    return reports.approx_reading_quantiles(staging(spark, source_dir, as_of))


def approx_glucose_percentiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile glucose per measurement type."""
    return reports.approx_glucose_percentiles_by_type(staging(spark, source_dir))


def orphan_readings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings that cannot reach a patient, by reason."""
    raw = SourceTables(spark, source_dir)
    return reports.orphan_readings_report(raw, staging(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late rows reach the source, per table."""
    return reports.late_arrival_report(SourceTables(spark, source_dir))


def suspect_unit_checkups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkups whose height looks typed in inches or weight in pounds."""
    from ..sources.tables import read_table

    return reports.suspect_unit_checkups(read_table(spark, source_dir, "medical_checkups"))


def systolic_trend_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the yearly trend of systolic pressure from a least-squares fit."""
    return reports.systolic_trend_per_patient(staging(spark, source_dir))


def reading_completeness_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: reading kinds at the latest checkup and checkups since each kind was last measured."""
    return reports.reading_completeness_per_patient(staging(spark, source_dir))


def care_gap_after_critical_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical pressure or sodium readings not followed by a checkup within 30 days."""
    return reports.care_gap_after_critical_reading(staging(spark, source_dir))
