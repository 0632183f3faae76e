"""The six staging datasets: one ``select`` per raw table.

Every derived column reads the *raw* input columns, not the cleaned outputs of
the same name, so a padded type such as ' Fasting ' is output cleaned but
classified as unrecognised.  Each dataset is a single projection (plus a row
filter), so Catalyst pushes the filter into the Parquet scan and prunes unused
columns; nothing here shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body, glucose, lipids, pressure, sodium
from ..functions.common import as_of_date, cached_columns, clean_lower, clean_text
from ..functions.demographics import age_group, age_years


def run_stamp(run_ts: _dt.datetime | Column | None = None) -> Column:
    """The model run time: a fixed timestamp shared by one run, else the query time."""
    if run_ts is None:
        return F.current_timestamp().alias("dbt_updated_at")
    if isinstance(run_ts, Column):
        return run_ts.alias("dbt_updated_at")
    return F.lit(run_ts).cast("timestamp").alias("dbt_updated_at")


def _projection(name: str, build) -> list[Column]:
    return cached_columns(name, build)


def stg_customers(customers: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    c = customers
    age = age_years(c.date_of_birth, as_of_date(as_of))
    return c.select(
        c.customer_id,
        clean_text(c.first_name).alias("first_name"),
        clean_text(c.last_name).alias("last_name"),
        clean_lower(c.email).alias("email"),
        c.date_of_birth,
        c.gender,
        age.alias("age_years"),
        age_group(age).alias("age_group"),
        c.created_at,
        c.updated_at,
        run_stamp(run_ts),
    )


def _checkup_columns() -> list[Column]:
    m = F.col
    b = body.bmi_value(m("height_cm"), m("weight_kg"))
    return [
        m("checkup_id"), m("customer_id"), m("checkup_date"),
        F.coalesce(m("checkup_type"), F.lit("General")).alias("checkup_type"),
        clean_text(m("notes")).alias("notes"),
        m("height_cm").cast("decimal(5,2)").alias("height_cm"),
        m("weight_kg").cast("decimal(5,2)").alias("weight_kg"),
        body.bmi_decimal(b).alias("bmi"),
        body.bmi_category(b).alias("bmi_category"),
        body.health_risk_level(b).alias("health_risk_level"),
        m("created_at"),
    ]


def stg_medical_checkups(checkups: DataFrame, run_ts=None) -> DataFrame:
    cols = _projection("stg_medical_checkups", _checkup_columns)
    return checkups.where(STAGING_FILTERS["medical_checkups"](checkups)).select(*cols, run_stamp(run_ts))


def _pressure_columns() -> list[Column]:
    c = F.col
    s, d, h = c("systolic_pressure"), c("diastolic_pressure"), c("heart_rate")
    return [
        c("reading_id"), c("checkup_id"),
        s.cast("int").alias("systolic_pressure"),
        d.cast("int").alias("diastolic_pressure"),
        h.cast("int").alias("heart_rate"),
        c("measurement_time"),
        clean_text(c("notes")).alias("notes"),
        pressure.bp_category(s, d).alias("bp_category"),
        pressure.bp_risk_level(s, d).alias("bp_risk_level"),
        pressure.heart_rate_category(h).alias("heart_rate_category"),
        pressure.overall_cardiovascular_risk(s, d, h).alias("overall_cardiovascular_risk"),
        pressure.pressure_quality_flag(s, d, h).alias("data_quality_flag"),
        c("created_at"),
    ]


def stg_blood_pressure_readings(readings: DataFrame, run_ts=None) -> DataFrame:
    cols = _projection("stg_blood_pressure_readings", _pressure_columns)
    return readings.where(STAGING_FILTERS["blood_pressure_readings"](readings)).select(
        *cols, run_stamp(run_ts))


def _glucose_columns() -> list[Column]:
    c = F.col
    g, t = c("glucose_level"), c("measurement_type")
    return [
        c("reading_id"), c("checkup_id"),
        g.cast("decimal(6,2)").alias("glucose_level"),
        clean_lower(t).alias("measurement_type"),
        c("measurement_time"),
        clean_text(c("notes")).alias("notes"),
        glucose.glucose_category(g, t).alias("glucose_category"),
        glucose.glucose_risk_level(g, t).alias("glucose_risk_level"),
        glucose.glucose_in_normal_range(g, t).alias("is_normal_range"),
        glucose.indicates_diabetes(g, t).alias("indicates_diabetes"),
        glucose.indicates_prediabetes(g, t).alias("indicates_prediabetes"),
        glucose.glucose_quality_flag(g, t).alias("data_quality_flag"),
        c("created_at"),
    ]


def stg_blood_sugar_readings(readings: DataFrame, run_ts=None) -> DataFrame:
    cols = _projection("stg_blood_sugar_readings", _glucose_columns)
    return readings.where(STAGING_FILTERS["blood_sugar_readings"](readings)).select(
        *cols, run_stamp(run_ts))


def _lipid_columns() -> list[Column]:
    c = F.col
    tc, ldl, hdl, tg = (c("total_cholesterol"), c("ldl_cholesterol"), c("hdl_cholesterol"),
                        c("triglycerides"))
    return [
        c("reading_id"), c("checkup_id"),
        tc.cast("decimal(6,2)").alias("total_cholesterol"),
        ldl.cast("decimal(6,2)").alias("ldl_cholesterol"),
        hdl.cast("decimal(6,2)").alias("hdl_cholesterol"),
        tg.cast("decimal(6,2)").alias("triglycerides"),
        c("fasting_hours"), c("measurement_time"),
        clean_text(c("notes")).alias("notes"),
        lipids.total_cholesterol_category(tc).alias("total_cholesterol_category"),
        lipids.ldl_cholesterol_category(ldl).alias("ldl_cholesterol_category"),
        lipids.hdl_cholesterol_category(hdl).alias("hdl_cholesterol_category"),
        lipids.triglycerides_category(tg).alias("triglycerides_category"),
        lipids.cardiovascular_risk_level(ldl, hdl, tg).alias("cardiovascular_risk_level"),
        lipids.metabolic_syndrome_indicator(hdl, tg).alias("metabolic_syndrome_indicator"),
        lipids.lipid_ratio(tc, hdl).alias("total_hdl_ratio"),
        lipids.lipid_ratio(ldl, hdl).alias("ldl_hdl_ratio"),
        lipids.ratio_risk_category(tc, hdl).alias("ratio_risk_category"),
        lipids.treatment_recommendation(ldl, hdl, tg).alias("treatment_recommendation"),
        lipids.lipid_quality_flag(tc, ldl, hdl, tg).alias("data_quality_flag"),
        lipids.fasting_status(c("fasting_hours")).alias("fasting_status"),
        c("created_at"),
    ]


def stg_cholesterol_readings(readings: DataFrame, run_ts=None) -> DataFrame:
    cols = _projection("stg_cholesterol_readings", _lipid_columns)
    return readings.where(STAGING_FILTERS["cholesterol_readings"](readings)).select(
        *cols, run_stamp(run_ts))


def _sodium_columns() -> list[Column]:
    c = F.col
    n, t = c("sodium_level"), c("test_type")
    return [
        c("reading_id"), c("checkup_id"),
        n.cast("decimal(6,2)").alias("sodium_level"),
        F.coalesce(clean_text(t), F.lit("Standard")).alias("test_type"),
        c("measurement_time"),
        clean_text(c("notes")).alias("notes"),
        sodium.sodium_category(n).alias("sodium_category"),
        sodium.severity_category(n).alias("severity_category"),
        sodium.clinical_risk_level(n).alias("clinical_risk_level"),
        sodium.sodium_in_normal_range(n).alias("is_normal_range"),
        sodium.deviation_from_normal(n).alias("deviation_from_normal"),
        sodium.treatment_urgency(n).alias("treatment_urgency"),
        sodium.potential_causes(n).alias("potential_causes"),
        sodium.monitoring_recommendation(n).alias("monitoring_recommendation"),
        sodium.sodium_quality_flag(n, t).alias("data_quality_flag"),
        sodium.distance_from_optimal(n).alias("distance_from_optimal"),
        sodium.normal_range_percentile(n).alias("normal_range_percentile"),
        c("created_at"),
    ]


def stg_sodium_readings(readings: DataFrame, run_ts=None) -> DataFrame:
    cols = _projection("stg_sodium_readings", _sodium_columns)
    return readings.where(STAGING_FILTERS["sodium_readings"](readings)).select(
        *cols, run_stamp(run_ts))


# Row filters of the staging datasets, as predicates on the raw table.
STAGING_FILTERS = {
    "medical_checkups": lambda m: (m.height_cm > 0) & (m.weight_kg > 0),
    "blood_pressure_readings": lambda r: (r.systolic_pressure.isNotNull()
                                          & r.diastolic_pressure.isNotNull()
                                          & r.heart_rate.isNotNull()),
    "blood_sugar_readings": lambda r: r.glucose_level.isNotNull() & r.measurement_type.isNotNull(),
    "cholesterol_readings": lambda r: (r.total_cholesterol.isNotNull() & r.ldl_cholesterol.isNotNull()
                                       & r.hdl_cholesterol.isNotNull()
                                       & r.triglycerides.isNotNull()),
    "sodium_readings": lambda r: r.sodium_level.isNotNull(),
}

# Data-quality flags of the reading datasets, as expressions on the raw table.
QUALITY_FLAGS = {
    "blood_pressure_readings": lambda r: pressure.pressure_quality_flag(
        r.systolic_pressure, r.diastolic_pressure, r.heart_rate),
    "blood_sugar_readings": lambda r: glucose.glucose_quality_flag(r.glucose_level,
                                                                   r.measurement_type),
    "cholesterol_readings": lambda r: lipids.lipid_quality_flag(
        r.total_cholesterol, r.ldl_cholesterol, r.hdl_cholesterol, r.triglycerides),
    "sodium_readings": lambda r: sodium.sodium_quality_flag(r.sodium_level, r.test_type),
}

STAGING_BUILDERS = {
    "stg_customers": ("customers", stg_customers),
    "stg_medical_checkups": ("medical_checkups", stg_medical_checkups),
    "stg_blood_pressure_readings": ("blood_pressure_readings", stg_blood_pressure_readings),
    "stg_blood_sugar_readings": ("blood_sugar_readings", stg_blood_sugar_readings),
    "stg_cholesterol_readings": ("cholesterol_readings", stg_cholesterol_readings),
    "stg_sodium_readings": ("sodium_readings", stg_sodium_readings),
}


class Staging:
    """The six staging datasets over one set of raw tables, built lazily once each."""

    def __init__(self, raw, as_of=None, run_ts=None):
        self.raw = raw
        self.as_of = as_of
        self.run_ts = run_ts
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            table, builder = STAGING_BUILDERS[name]
            if name == "stg_customers":
                df = builder(self.raw[table], as_of=self.as_of, run_ts=self.run_ts)
            else:
                df = builder(self.raw[table], run_ts=self.run_ts)
            self._cache[name] = df
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self["stg_customers"]

    @property
    def checkups(self) -> DataFrame:
        return self["stg_medical_checkups"]

    @property
    def pressure(self) -> DataFrame:
        return self["stg_blood_pressure_readings"]

    @property
    def glucose(self) -> DataFrame:
        return self["stg_blood_sugar_readings"]

    @property
    def cholesterol(self) -> DataFrame:
        return self["stg_cholesterol_readings"]

    @property
    def sodium(self) -> DataFrame:
        return self["stg_sodium_readings"]
