"""Patient-level datasets built from the staging outputs.

Shuffle plan.  Readings are first reduced per ``checkup_id`` (partial
aggregation absorbs hot checkups), then joined 1:1 to their checkup, then
reduced per ``customer_id``.  The marts therefore never join two reading
tables at row level, and the reading kinds share one join and one patient
aggregation instead of one each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body, glucose, lipids, pressure, scoring
from ..functions import sodium as sodium_rules
from ..functions.body import average_bmi_category
from ..functions.common import as_of_date, cached_columns, clean_lower, mean_of_two_place_decimals, round2_double
from ..operators.latest import latest_per_key
from ..operators.rollup import as_flag, flags_per_key, flags_per_parent
from .staging import STAGING_FILTERS, Staging, run_stamp

HIGH_OR_CRITICAL = ("High", "Critical")
HIGH_OR_VERY_HIGH = ("High", "Very High")

# Lifetime flags per reading kind: output name -> condition on the staged reading.
PRESSURE_FLAGS = {
    "has_hypertension_risk": lambda: F.col("bp_risk_level").isin(*HIGH_OR_CRITICAL),
    "has_high_cardiovascular_risk": lambda: F.col("overall_cardiovascular_risk").isin(*HIGH_OR_CRITICAL),
}
GLUCOSE_FLAGS = {
    "has_diabetes_indicators": lambda: F.col("indicates_diabetes"),
    "has_prediabetes_indicators": lambda: F.col("indicates_prediabetes"),
}
CHOLESTEROL_FLAGS = {
    "has_high_cholesterol_risk": lambda: F.col("cardiovascular_risk_level").isin(*HIGH_OR_VERY_HIGH),
}


def _conditions(flags) -> dict[str, Column]:
    return {name: make() for name, make in flags.items()}


KINDS = ("pressure", "glucose", "cholesterol", "sodium")

# Columns each "latest reading" carries, per kind.
LATEST_COLUMNS = {
    "pressure": ["systolic_pressure", "diastolic_pressure", "heart_rate", "bp_category",
                 "bp_risk_level", "overall_cardiovascular_risk"],
    "glucose": ["glucose_level", "measurement_type", "glucose_category", "glucose_risk_level",
                "indicates_diabetes", "indicates_prediabetes"],
    "cholesterol": ["total_cholesterol", "ldl_cholesterol", "hdl_cholesterol", "triglycerides",
                    "total_hdl_ratio", "cardiovascular_risk_level", "treatment_recommendation"],
    "sodium": ["sodium_level", "sodium_category", "clinical_risk_level"],
}


# --- lifetime history ---------------------------------------------------------------


def checkup_metrics(checkups: DataFrame) -> DataFrame:
    """Per patient: visit count, first and latest visit, mean BMI, any high BMI risk."""
    return checkups.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_checkups"),
        F.min("checkup_date").alias("first_checkup_date"),
        F.max("checkup_date").alias("latest_checkup_date"),
        mean_of_two_place_decimals(F.sum("bmi"), F.count("bmi")).alias("avg_bmi"),
        F.max(as_flag(F.col("health_risk_level") == "High")).cast("int").alias("has_high_health_risk"),
    )


def _reading_flags(checkups: DataFrame, readings: DataFrame, flags) -> DataFrame:
    per_checkup = flags_per_key(readings, "checkup_id", _conditions(flags))
    return flags_per_parent(per_checkup, checkups, "checkup_id", "customer_id", list(flags))


def bp_risk_flags(stg: Staging) -> DataFrame:
    return _reading_flags(stg.checkups, stg.pressure, PRESSURE_FLAGS)


def glucose_risk_flags(stg: Staging) -> DataFrame:
    return _reading_flags(stg.checkups, stg.glucose, GLUCOSE_FLAGS)


def cholesterol_risk_flags(stg: Staging) -> DataFrame:
    return _reading_flags(stg.checkups, stg.cholesterol, CHOLESTEROL_FLAGS)


def patient_history(stg: Staging) -> DataFrame:
    """Checkup metrics and all five reading flags per patient in one aggregation.

    The three reading kinds are projected to per-reading flag columns, unioned
    and reduced per checkup in a single shuffle, then joined once to checkups.
    """
    flag_sets = [(stg.pressure, PRESSURE_FLAGS), (stg.glucose, GLUCOSE_FLAGS),
                 (stg.cholesterol, CHOLESTEROL_FLAGS)]
    names = [n for _, flags in flag_sets for n in flags]
    parts = []
    for readings, flags in flag_sets:
        conds = _conditions(flags)
        cols = [as_flag(conds[n]).alias(n) if n in conds else F.lit(None).cast("int").alias(n)
                for n in names]
        parts.append(readings.select("checkup_id", *cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_checkup = union.groupBy("checkup_id").agg(*[F.max(n).alias(n) for n in names])
    visits = stg.checkups.select("checkup_id", "customer_id", "checkup_date", "bmi",
                                 "health_risk_level")
    joined = visits.join(per_checkup, "checkup_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_checkups"),
        F.min("checkup_date").alias("first_checkup_date"),
        F.max("checkup_date").alias("latest_checkup_date"),
        mean_of_two_place_decimals(F.sum("bmi"), F.count("bmi")).alias("mean_bmi"),
        F.max(as_flag(F.col("health_risk_level") == "High")).cast("int").alias("has_high_health_risk"),
        *[F.coalesce(F.max(n), F.lit(0)).cast("int").alias(n) for n in names],
    )


DIM_FLAG_COLUMNS = ["has_high_health_risk", "has_hypertension_risk", "has_high_cardiovascular_risk",
                    "has_diabetes_indicators", "has_prediabetes_indicators",
                    "has_high_cholesterol_risk"]


def dim_customers(stg: Staging, as_of=None, run_ts=None) -> DataFrame:
    """One row per staged patient with lifetime history, engagement and risk flags."""
    history = patient_history(stg).where(F.col("customer_id").isNotNull())
    return dim_customers_from(stg.customers, history, as_of=as_of, run_ts=run_ts)


def dim_customers_from(customers: DataFrame, history: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """``dim_customers`` from staged patients and per-patient history columns."""
    c = customers.drop("dbt_updated_at")
    j = c.join(history.select("customer_id", "total_checkups", "first_checkup_date",
                              "latest_checkup_date", "mean_bmi", *DIM_FLAG_COLUMNS),
               "customer_id", "left")
    flags = [F.coalesce(F.col(n), F.lit(0)).cast("int") for n in DIM_FLAG_COLUMNS]
    total_flags = flags[0]
    for f in flags[1:]:
        total_flags = total_flags + f
    latest = F.col("latest_checkup_date")
    first = F.col("first_checkup_date")
    return j.select(
        "customer_id", "first_name", "last_name", "email", "date_of_birth", "gender",
        "age_years", "age_group",
        F.coalesce(F.col("total_checkups"), F.lit(0)).cast("bigint").alias("total_checkups"),
        latest.alias("latest_checkup_date"),
        first.alias("first_checkup_date"),
        scoring.engagement_status(latest, as_of_date(as_of)).alias("engagement_status"),
        F.coalesce(round2_double(F.col("mean_bmi")), F.lit(0.0)).alias("avg_bmi"),
        average_bmi_category(F.col("mean_bmi")).alias("avg_bmi_category"),
        *[f.alias(n) for f, n in zip(flags, DIM_FLAG_COLUMNS)],
        total_flags.cast("int").alias("total_risk_flags"),
        scoring.lifetime_risk_category(total_flags).alias("overall_risk_category"),
        F.datediff(latest.cast("date"), first.cast("date")).cast("bigint").alias("days_as_patient"),
        F.col("created_at").alias("customer_created_at"),
        run_stamp(run_ts),
    )


# --- latest state -------------------------------------------------------------------


# Source table of each reading kind and the raw measures that decide its classes.
MEASURES = {
    "pressure": ("blood_pressure_readings", ["systolic_pressure", "diastolic_pressure", "heart_rate"]),
    "glucose": ("blood_sugar_readings", ["glucose_level", "measurement_type"]),
    "cholesterol": ("cholesterol_readings",
                    ["total_cholesterol", "ldl_cholesterol", "hdl_cholesterol", "triglycerides"]),
    "sodium": ("sodium_readings", ["sodium_level"]),
}


def reading_measures(stg: Staging, kind: str, *columns: str) -> DataFrame:
    """Checkup and raw measures, as one struct column, of every reading that staging keeps; then ``columns``."""
    table, measures = MEASURES[kind]
    raw = stg.raw[table]
    return raw.where(STAGING_FILTERS[table](raw)).select(
        "checkup_id", F.struct("reading_id", *measures).alias(kind), *columns)


def _reading_classes(kind: str, raw: Column) -> list[Column]:
    """The ``LATEST_COLUMNS`` of a reading, in order, from the struct of its raw measures."""
    m = [raw[name] for name in MEASURES[kind][1]]
    if kind == "pressure":
        s, d, h = m
        return [*[v.cast("int") for v in m], pressure.bp_category(s, d), pressure.bp_risk_level(s, d),
                pressure.overall_cardiovascular_risk(s, d, h)]
    if kind == "glucose":
        g, t = m
        return [g.cast("decimal(6,2)"), clean_lower(t), glucose.glucose_category(g, t), glucose.glucose_risk_level(g, t),
                glucose.indicates_diabetes(g, t), glucose.indicates_prediabetes(g, t)]
    if kind == "cholesterol":
        tc, ldl, hdl, tg = m
        return [*[v.cast("decimal(6,2)") for v in m], lipids.lipid_ratio(tc, hdl),
                lipids.cardiovascular_risk_level(ldl, hdl, tg), lipids.treatment_recommendation(ldl, hdl, tg)]
    n = m[0]
    return [n.cast("decimal(6,2)"), sodium_rules.sodium_category(n), sodium_rules.clinical_risk_level(n)]


def _classified_reading(kind: str) -> Column:
    """A patient's latest reading with its classes; null if there is none."""
    k = F.col(kind)
    classes = zip(LATEST_COLUMNS[kind], _reading_classes(kind, k["r"]), strict=True)
    return F.when(k.isNotNull(), F.struct(
        *[k[c].alias(c) for c in ("checkup_date", "reading_id", "checkup_id")],
        F.struct(*[c.alias(name) for name, c in classes]).alias("r"))).alias(kind)


def _classified_checkup() -> Column:
    """A patient's latest checkup with its BMI classes."""
    c = F.col("checkup")
    b = body.bmi_value(c["height_cm"], c["weight_kg"])
    return F.struct(*[c[name].alias(name) for name in ("checkup_date", "checkup_id", "bmi")],
                    body.bmi_category(b).alias("bmi_category"),
                    body.health_risk_level(b).alias("health_risk_level")).alias("checkup")


def latest_classes() -> list[Column]:
    """Columns ``checkup`` and ``<kind>`` with their classes in place of raw measures."""
    return [_classified_checkup(), *[_classified_reading(k) for k in KINDS]]


def patient_visits(checkups: DataFrame) -> DataFrame:
    return checkups.where(F.col("customer_id").isNotNull()).select(
        "checkup_id", "customer_id", "checkup_date", "height_cm", "weight_kg", "bmi", "bmi_category",
        "health_risk_level")


def latest_readings_per_patient(stg: Staging, kinds=("pressure", "glucose", "cholesterol", "sodium"),
                                with_checkup: bool = True) -> DataFrame:
    """Per patient, the latest checkup and the latest reading of each kind.

    A reading's rank is (its checkup's date, NULL lowest; then reading_id).
    All kinds travel through one per-checkup aggregation, one join to the
    checkups and one per-patient aggregation.  Returns ``customer_id``, a
    ``checkup`` struct and one ``<kind>`` struct per kind (NULL when missing),
    each reading struct carrying ``checkup_id`` and ``checkup_date``.  Only raw
    measures are shuffled; classes are worked out on the one row per patient.
    """
    parts = []
    for kind in kinds:
        s = reading_measures(stg, kind)
        parts.append(s.select("checkup_id", *[
            F.col(kind) if k == kind else F.lit(None).alias(k) for k in kinds]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    per_checkup = union.groupBy("checkup_id").agg(*[F.max(k).alias(k) for k in kinds])
    visits = patient_visits(stg.checkups)
    how = "left" if with_checkup else "inner"
    joined = visits.join(per_checkup, "checkup_id", how)
    aggs = []
    if with_checkup:
        aggs.append(F.max(F.struct("checkup_date", "checkup_id", "bmi", "height_cm", "weight_kg")).alias("checkup"))
    for k in kinds:
        ranked = F.struct(F.col("checkup_date"), F.col(k)["reading_id"].alias("reading_id"),
                          F.col("checkup_id"), F.col(k).alias("r"))
        aggs.append(F.max(F.when(F.col(k).isNotNull(), ranked)).alias(k))
    classes = [_classified_checkup()] if with_checkup else []
    return joined.groupBy("customer_id").agg(*aggs).select(
        "customer_id", *classes, *[_classified_reading(k) for k in kinds])


def latest_checkups(stg: Staging) -> DataFrame:
    visits = patient_visits(stg.checkups)
    return latest_per_key(visits, ["customer_id"], ["checkup_date", "checkup_id"],
                          ["bmi", "bmi_category", "health_risk_level"]).select(
        "customer_id", "checkup_id", "checkup_date", "bmi", "bmi_category", "health_risk_level")


def _latest_of_kind(stg: Staging, kind: str, columns: list[str]) -> DataFrame:
    latest = latest_readings_per_patient(stg, kinds=(kind,), with_checkup=False)
    k = F.col(kind)
    return latest.select(
        "customer_id",
        k["reading_id"].alias("reading_id"),
        k["checkup_id"].alias("checkup_id"),
        k["checkup_date"].alias("checkup_date"),
        *[k["r"][c].alias(c) for c in columns],
    )


def latest_bp_readings(stg: Staging) -> DataFrame:
    return _latest_of_kind(stg, "pressure", LATEST_COLUMNS["pressure"])


def latest_glucose_readings(stg: Staging) -> DataFrame:
    return _latest_of_kind(stg, "glucose", LATEST_COLUMNS["glucose"])


def latest_cholesterol_readings(stg: Staging) -> DataFrame:
    return _latest_of_kind(stg, "cholesterol", LATEST_COLUMNS["cholesterol"])


def latest_sodium_readings(stg: Staging) -> DataFrame:
    return _latest_of_kind(stg, "sodium", LATEST_COLUMNS["sodium"])


def latest_bp_category(stg: Staging) -> DataFrame:
    """Every staged patient's age group with the class of their latest pressure reading."""
    latest = latest_bp_readings(stg).select("customer_id", "bp_category", "bp_risk_level")
    return stg.customers.select("customer_id", "age_group").join(latest, "customer_id", "left")


def _profile_columns() -> list[Column]:
    chk, bp, gl, ch, na = (F.col("checkup"), F.col("pressure")["r"], F.col("glucose")["r"],
                           F.col("cholesterol")["r"], F.col("sodium")["r"])
    scores = {
        "bmi_risk_score": scoring.bmi_risk_score(chk["health_risk_level"]),
        "bp_risk_score": scoring.bp_risk_score(bp["bp_risk_level"]),
        "glucose_risk_score": scoring.glucose_risk_score(gl["glucose_risk_level"]),
        "cholesterol_risk_score": scoring.cholesterol_risk_score(ch["cardiovascular_risk_level"]),
        "sodium_risk_score": scoring.sodium_risk_score(na["clinical_risk_level"]),
    }
    composite = scoring.composite_risk_score(*scores.values())
    return [
        F.col("customer_id"), F.col("age_years"), F.col("gender"),
        chk["checkup_date"].alias("latest_checkup_date"),
        chk["bmi"].alias("bmi"),
        chk["bmi_category"].alias("bmi_category"),
        bp["systolic_pressure"].alias("systolic_pressure"),
        bp["diastolic_pressure"].alias("diastolic_pressure"),
        bp["heart_rate"].alias("heart_rate"),
        bp["bp_category"].alias("bp_category"),
        gl["glucose_level"].alias("glucose_level"),
        gl["measurement_type"].alias("glucose_measurement_type"),
        gl["glucose_category"].alias("glucose_category"),
        ch["total_cholesterol"].alias("total_cholesterol"),
        ch["ldl_cholesterol"].alias("ldl_cholesterol"),
        ch["hdl_cholesterol"].alias("hdl_cholesterol"),
        ch["triglycerides"].alias("triglycerides"),
        ch["total_hdl_ratio"].alias("total_hdl_ratio"),
        na["sodium_level"].alias("sodium_level"),
        na["sodium_category"].alias("sodium_category"),
        chk["health_risk_level"].alias("bmi_health_risk"),
        bp["bp_risk_level"].alias("bp_risk_level"),
        gl["glucose_risk_level"].alias("glucose_risk_level"),
        ch["cardiovascular_risk_level"].alias("cholesterol_cardiovascular_risk"),
        na["clinical_risk_level"].alias("sodium_risk_level"),
        gl["indicates_diabetes"].alias("indicates_diabetes"),
        gl["indicates_prediabetes"].alias("indicates_prediabetes"),
        ch["treatment_recommendation"].alias("treatment_recommendation"),
        *[v.alias(k) for k, v in scores.items()],
        composite.alias("composite_risk_score"),
        scoring.current_risk_category(composite).alias("overall_risk_category"),
        scoring.primary_clinical_recommendation(
            gl["indicates_diabetes"], gl["indicates_prediabetes"], bp["bp_risk_level"],
            ch["cardiovascular_risk_level"], na["clinical_risk_level"],
            chk["health_risk_level"]).alias("primary_clinical_recommendation"),
        scoring.care_priority(composite).alias("care_priority"),
    ]


def clinical_risk_profile(stg: Staging, run_ts=None) -> DataFrame:
    """One row per staged patient: latest readings, component scores and the composite."""
    return clinical_risk_profile_from(stg.customers, latest_readings_per_patient(stg), run_ts=run_ts)


def clinical_risk_profile_from(customers: DataFrame, latest: DataFrame, run_ts=None) -> DataFrame:
    """``clinical_risk_profile`` from staged patients and per-patient latest structs."""
    c = customers.select("customer_id", "age_years", "gender")
    j = c.join(latest.select("customer_id", "checkup", *KINDS), "customer_id", "left")
    return j.select(*cached_columns("clinical_risk_profile", _profile_columns), run_stamp(run_ts))


def patient_summary(stg: Staging) -> DataFrame:
    """Everything both marts need per patient, from one pass over the readings.

    Each reading contributes its lifetime flags and its raw measures to
    a single per-checkup aggregation; one join to the checkups and one
    per-patient aggregation then give the history columns of ``dim_customers``
    and the latest structs of ``clinical_risk_profile``.  Building both marts
    from this frame reads every reading table once instead of twice.
    """
    flag_sets = {"pressure": PRESSURE_FLAGS, "glucose": GLUCOSE_FLAGS,
                 "cholesterol": CHOLESTEROL_FLAGS, "sodium": {}}
    names = [n for flags in flag_sets.values() for n in flags]
    parts = []
    for kind in KINDS:
        conds = _conditions(flag_sets[kind])
        classes = zip(LATEST_COLUMNS[kind], _reading_classes(kind, F.col(kind)), strict=True)
        r = reading_measures(stg, kind).select("checkup_id", kind, *[c.alias(n) for n, c in classes])
        parts.append(r.select("checkup_id", kind, *[as_flag(c).alias(n) for n, c in conds.items()]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    per_checkup = union.groupBy("checkup_id").agg(*[F.max(n).alias(n) for n in names],
                                                  *[F.max(k).alias(k) for k in KINDS])
    joined = patient_visits(stg.checkups).join(per_checkup, "checkup_id", "left")
    latest = []
    for k in KINDS:
        ranked = F.struct(F.col("checkup_date"), F.col(k)["reading_id"].alias("reading_id"),
                          F.col("checkup_id"), F.col(k).alias("r"))
        latest.append(F.max(F.when(F.col(k).isNotNull(), ranked)).alias(k))
    history = {
        "total_checkups": F.count(F.lit(1)),
        "first_checkup_date": F.min("checkup_date"),
        "latest_checkup_date": F.max("checkup_date"),
        "mean_bmi": mean_of_two_place_decimals(F.sum("bmi"), F.count("bmi")),
        "has_high_health_risk": F.max(as_flag(F.col("health_risk_level") == "High")).cast("int"),
        **{n: F.coalesce(F.max(n), F.lit(0)).cast("int") for n in names},
    }
    return joined.groupBy("customer_id").agg(
        *[c.alias(n) for n, c in history.items()],
        F.max(F.struct("checkup_date", "checkup_id", "bmi", "height_cm", "weight_kg")).alias("checkup"),
        *latest).select("customer_id", *history, *latest_classes())


def care_priority_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Patients whose care priority differs between two risk profiles, or who are new in the second."""
    old = before.select("customer_id", F.col("care_priority").alias("old_priority"), F.col("composite_risk_score").alias("old_score"))
    new = after.select("customer_id", F.col("care_priority").alias("new_priority"), F.col("composite_risk_score").alias("new_score"))
    return new.join(old, "customer_id", "left").where(~F.col("old_priority").eqNullSafe(F.col("new_priority"))).select(
        "customer_id", "old_priority", "new_priority", "old_score", "new_score")


# --- history views ------------------------------------------------------------------

TIMELINE_MEASURES = {
    "pressure": ["systolic_pressure", "diastolic_pressure", "heart_rate"],
    "glucose": ["glucose_level"],
    "cholesterol": ["total_cholesterol", "ldl_cholesterol", "hdl_cholesterol", "triglycerides"],
    "sodium": ["sodium_level"],
}


def patient_measurement_timeline(stg: Staging) -> DataFrame:
    """Every staged measurement as one long (patient, measure, value) table.

    Each reading kind is unpivoted with ``stack`` (a narrow generator), the
    four are unioned and joined once to checkups on ``checkup_id``.  A task
    holds only its checkups and lets the measurements pass by unsorted, so its
    memory does not grow with a checkup that carries a large share of them.
    """
    sources = {"pressure": stg.pressure, "glucose": stg.glucose,
               "cholesterol": stg.cholesterol, "sodium": stg.sodium}
    parts = []
    for kind, measures in TIMELINE_MEASURES.items():
        pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in measures)
        parts.append(sources[kind].selectExpr(
            "checkup_id", "reading_id", "measurement_time",
            f"stack({len(measures)}, {pairs}) AS (measure, value)"))
    longs = parts[0]
    for p in parts[1:]:
        longs = longs.unionByName(p)
    visits = stg.checkups.select("checkup_id", "customer_id", "checkup_date")
    return longs.join(visits.hint("shuffle_hash"), "checkup_id", "inner").select(
        "customer_id", "checkup_id", "checkup_date", "reading_id", "measure", "value",
        "measurement_time")


def bmi_change_per_patient(stg: Staging) -> DataFrame:
    """BMI at the first and latest checkup per patient, and the change between them."""
    v = stg.checkups.where(F.col("customer_id").isNotNull() & F.col("checkup_date").isNotNull())
    point = F.struct("checkup_date", "checkup_id", "bmi")
    agg = v.groupBy("customer_id").agg(F.min(point).alias("f"), F.max(point).alias("l"))
    return agg.select(
        "customer_id",
        F.col("f.checkup_date").alias("first_checkup_date"),
        F.col("l.checkup_date").alias("latest_checkup_date"),
        F.col("f.bmi").alias("first_bmi"),
        F.col("l.bmi").alias("latest_bmi"),
        (F.col("l.bmi") - F.col("f.bmi")).cast("decimal(6,2)").alias("bmi_change"),
    )
