"""Analytic summaries over the staging datasets and the marts.

Each is a short aggregation; group keys are low-cardinality (months, labels,
age groups), so the partial aggregates before the shuffle are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import as_of_date, month_difference, month_start, round2_double
from ..functions.glucose import MEASUREMENT_TYPES
from ..operators.spread import spread_join
from ..schemas import READING_TABLES
from .marts import latest_cholesterol_readings
from .staging import QUALITY_FLAGS, STAGING_FILTERS, Staging


def risk_category_distribution(profile: DataFrame) -> DataFrame:
    return profile.groupBy("overall_risk_category", "care_priority").agg(
        F.count(F.lit(1)).alias("patients"))


def age_gender_risk_summary(dim: DataFrame) -> DataFrame:
    return dim.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(F.col("total_risk_flags").cast("double")).alias("mean_risk_flags"),
        F.count_if(F.col("overall_risk_category") == "High Risk").cast("bigint").alias("high_risk_patients"),
        F.count_if(F.col("engagement_status") == "Never").cast("bigint").alias("never_seen"),
    )


def engagement_status_counts(dim: DataFrame) -> DataFrame:
    return dim.groupBy("engagement_status").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(F.col("total_checkups").cast("double")).alias("mean_checkups"))


def monthly_bp_category_counts(stg: Staging) -> DataFrame:
    bp = stg.pressure
    return bp.groupBy(month_start(F.col("measurement_time")).alias("month"), "bp_category").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("checkup_id").alias("distinct_checkups"))


def monthly_checkup_volume(stg: Staging) -> DataFrame:
    return stg.checkups.groupBy(month_start(F.col("checkup_date")).alias("month"),
                                "checkup_type").agg(
        F.count(F.lit(1)).alias("checkups"),
        F.count_distinct("customer_id").alias("patients"))


def reading_quality_rates(raw) -> DataFrame:
    """Staged, flagged and dropped rows per reading table, each from one scan of the raw table."""
    parts = []
    for name in READING_TABLES:
        raw_df = raw[name]
        keep = STAGING_FILTERS[name](raw_df)
        flagged = keep & QUALITY_FLAGS[name](raw_df)
        counts = raw_df.agg(F.count(F.lit(1)).alias("raw_rows"),
                            F.count_if(keep).cast("bigint").alias("staged_rows"),
                            F.count_if(flagged).cast("bigint").alias("flagged_rows"))
        parts.append(counts.select(
            F.lit(name).alias("table_name"), "staged_rows", "flagged_rows",
            F.when(F.col("staged_rows") > 0,
                   F.col("flagged_rows").cast("double") / F.col("staged_rows").cast("double"))
            .alias("flagged_share"),
            (F.col("raw_rows") - F.col("staged_rows")).alias("dropped_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_patient(readings: DataFrame, stg: Staging, cols: list[str]) -> DataFrame:
    visits = stg.checkups.select("checkup_id", "customer_id", "checkup_date")
    return readings.select(*cols).join(visits, "checkup_id", "inner")


def hypertensive_crisis_alerts(stg: Staging) -> DataFrame:
    crit = stg.pressure.where(F.col("overall_cardiovascular_risk") == "Critical")
    cols = ["reading_id", "checkup_id", "measurement_time", "systolic_pressure",
            "diastolic_pressure", "heart_rate", "bp_category", "data_quality_flag"]
    j = _with_patient(crit.dropDuplicates(["reading_id"]), stg, cols)
    return j.select("reading_id", "customer_id", "checkup_date", "measurement_time",
                    "systolic_pressure", "diastolic_pressure", "heart_rate", "bp_category",
                    "data_quality_flag")


def critical_sodium_alerts(stg: Staging) -> DataFrame:
    crit = stg.sodium.where(F.col("clinical_risk_level").isin("Critical", "High"))
    cols = ["reading_id", "checkup_id", "sodium_level", "clinical_risk_level",
            "treatment_urgency", "monitoring_recommendation"]
    j = _with_patient(crit.dropDuplicates(["reading_id"]), stg, cols)
    return j.select("reading_id", "customer_id", "checkup_date", "sodium_level",
                    "clinical_risk_level", "treatment_urgency", "monitoring_recommendation")


def high_risk_worklist(profile: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("composite_risk_score").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = profile.select("customer_id", "composite_risk_score", "care_priority",
                         "primary_clinical_recommendation").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "customer_id", "composite_risk_score", "care_priority",
                      "primary_clinical_recommendation")


def statin_candidates(stg: Staging) -> DataFrame:
    latest = latest_cholesterol_readings(stg).where(
        F.col("treatment_recommendation") == "Statin Recommended")
    groups = stg.customers.select("customer_id", "age_group")
    return latest.join(groups, "customer_id", "left").select(
        "customer_id", "age_group", "reading_id", "checkup_date", "ldl_cholesterol",
        "cardiovascular_risk_level")


def recall_worklist(dim: DataFrame, as_of=None) -> DataFrame:
    due = dim.where((F.col("overall_risk_category") == "High Risk")
                    & F.col("engagement_status").isin("Overdue", "Inactive"))
    return due.select("customer_id", "email", "engagement_status", "latest_checkup_date",
                      "total_risk_flags",
                      month_difference(F.col("latest_checkup_date"), as_of_date(as_of))
                      .alias("months_since_visit"))


def diabetes_screening_summary(dim: DataFrame, stg: Staging) -> DataFrame:
    screened = (stg.glucose.select("checkup_id").distinct()
                .join(stg.checkups.select("checkup_id", "customer_id"), "checkup_id")
                .select("customer_id").distinct().withColumn("_screened", F.lit(1)))
    d = dim.join(screened, "customer_id", "left")
    return d.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("has_diabetes_indicators") == 1).cast("bigint").alias("diabetes"),
        F.count_if(F.col("has_prediabetes_indicators") == 1).cast("bigint").alias("prediabetes"),
        F.count_if((F.col("has_diabetes_indicators") == 1)
                   & (F.col("has_prediabetes_indicators") == 1)).cast("bigint").alias("both"),
        F.count_if(F.col("_screened") == 1).cast("bigint").alias("screened"))


def metabolic_syndrome_by_age_group(stg: Staging) -> DataFrame:
    per_checkup = stg.cholesterol.groupBy("checkup_id").agg(
        F.max(F.col("metabolic_syndrome_indicator").cast("int")).alias("ind"))
    per_patient = (per_checkup.join(stg.checkups.select("checkup_id", "customer_id"), "checkup_id")
                   .groupBy("customer_id").agg(F.max("ind").alias("ind")))
    j = per_patient.join(stg.customers.select("customer_id", "age_group"), "customer_id", "inner")
    return j.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("tested_patients"),
        F.count_if(F.col("ind") == 1).cast("bigint").alias("indicated_patients")).withColumn(
        "share", F.col("indicated_patients").cast("double") / F.col("tested_patients").cast("double"))


# Size of the distinct-count sketches: 2^16 buckets, about 0.4% relative standard error.
HLL_LG_K = 16


def approx_distinct_patients_per_month(stg: Staging, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct patients per month from mergeable HyperLogLog sketches.

    The sketches count small sets exactly (coupon list mode) and keep about
    ``1.04 / sqrt(2^lg_k)`` relative error for large ones; partial sketches are
    merged after the shuffle, so no patient list is ever gathered in one place.
    """
    v = stg.checkups.where(F.col("checkup_date").isNotNull())
    return v.groupBy(month_start(F.col("checkup_date")).alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"),
        F.count(F.lit(1)).alias("checkups")).select(
        "month", F.hll_sketch_estimate("sketch").cast("double").alias("patients_estimate"),
        "checkups")


# Rank accuracy of the quantile sketches: rank error at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_reading_quantiles(stg: Staging) -> DataFrame:
    """Median and 90th percentile systolic pressure per age group.

    Checkups are mapped to their patient's age group first (a checkup-sized
    join), so the readings meet a single join on ``checkup_id``.
    """
    groups = (stg.checkups.select("checkup_id", "customer_id")
              .join(stg.customers.select("customer_id", "age_group"), "customer_id", "inner")
              .select("checkup_id", "age_group"))
    j = stg.pressure.select("checkup_id", "systolic_pressure").join(groups, "checkup_id", "inner")
    q = F.percentile_approx("systolic_pressure", [0.5, 0.9], QUANTILE_ACCURACY)
    return j.groupBy("age_group").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "age_group", "readings", F.col("q")[0].cast("double").alias("p50_systolic"),
        F.col("q")[1].cast("double").alias("p90_systolic"))


def approx_glucose_percentiles_by_type(stg: Staging) -> DataFrame:
    g = stg.glucose.where(F.col("measurement_type").isin(*MEASUREMENT_TYPES))
    q = F.percentile_approx("glucose_level", [0.5, 0.95], QUANTILE_ACCURACY)
    return g.groupBy("measurement_type").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "measurement_type", "readings", F.col("q")[0].cast("double").alias("p50_glucose"),
        F.col("q")[1].cast("double").alias("p95_glucose"))


def orphan_readings_report(raw, stg: Staging) -> DataFrame:
    """Readings that cannot reach a patient: checkup missing, or filtered out of staging.

    The checkup ids that readings name are compared with the stored ones first,
    as a set.  Readings then meet only the orphan ids, spread over several tasks
    per id, as one checkup can hold a large part of all readings.
    """
    readings = None
    for name in READING_TABLES:
        part = raw[name].select(F.lit(name).alias("table_name"), "reading_id", "checkup_id")
        readings = part if readings is None else readings.unionByName(part)
    known = (raw["medical_checkups"].select("checkup_id", F.lit(False).alias("staged"))
             .unionByName(stg.checkups.select("checkup_id", F.lit(True).alias("staged")))
             .groupBy("checkup_id").agg(F.max("staged").alias("staged")))
    orphans = (readings.select("checkup_id").distinct().join(known, "checkup_id", "left")
               .where(~F.coalesce("staged", F.lit(False)))
               .select("checkup_id", F.when(F.col("staged").isNull(), "missing_checkup")
                       .otherwise("checkup_filtered").alias("reason")))
    named = spread_join(readings, orphans.where("checkup_id is not null"), "checkup_id", ["reading_id"], "left")
    return (named.withColumn("reason", F.when(F.col("checkup_id").isNull(), "missing_checkup").otherwise(F.col("reason")))
            .where("reason is not null").groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("distinct_readings")))


LATE_EVENT_TIME = {"medical_checkups": "checkup_date", **{t: "measurement_time" for t in READING_TABLES}}
MICROS_PER_DAY = 86_400_000_000


def late_arrival_report(raw) -> DataFrame:
    """How late rows reach the source: created_at versus the event time, per table."""
    parts = []
    for name, event in LATE_EVENT_TIME.items():
        df = raw[name].where(F.col("created_at").isNotNull() & F.col(event).isNotNull())
        delay = F.timestamp_diff("MICROSECOND", F.col(event), F.col("created_at"))
        # Floor division on integers: subtract the non-negative remainder first.
        days = ((delay - F.pmod(delay, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows_compared"),
            F.count_if(delay > F.lit(MICROS_PER_DAY)).cast("bigint").alias("late_rows"),
            F.count_if(delay < 0).cast("bigint").alias("early_rows"),
            F.max(days).cast("bigint").alias("max_delay_days"),
        ).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- data-quality and trend reports of this library ---------------------------------

# A stored height between these bounds (cm) is more plausibly a height in inches.
INCH_HEIGHT_RANGE = (58, 77)
CM_PER_INCH = 2.54
LB_PER_KG = 2.20462


def suspect_unit_checkups(checkups: DataFrame) -> DataFrame:
    """Checkups whose measures look typed in the wrong unit.

    A height of 58 to 77 "cm" may be an adult height in inches, and a weight in
    pounds gives a BMI above 50.  A checkup is suspect if correcting the height,
    the weight or both gives a BMI of 15 to 45; an infant who really measures 72
    cm is not, since no correction gives a plausible one.  Returns each suspect
    checkup with its reason and the BMI as recorded and after the correction.
    """
    h, w = F.col("height_cm").cast("double"), F.col("weight_kg").cast("double")
    inches = F.col("height_cm").between(*INCH_HEIGHT_RANGE)
    recorded = w / F.pow(h / 100.0, 2)
    tall, light = h * CM_PER_INCH, w / LB_PER_KG
    fixes = [("height_in_inches", inches, w / F.pow(tall / 100.0, 2)),
             ("height_in_inches_and_weight_in_pounds", inches, light / F.pow(tall / 100.0, 2)),
             ("weight_in_pounds", ~inches & (recorded > 50), light / F.pow(h / 100.0, 2))]
    chosen = F.coalesce(*[F.when(applies & bmi.between(15, 45), F.struct(F.lit(reason).alias("reason"), bmi.alias("bmi")))
                          for reason, applies, bmi in fixes])
    usable = (F.col("height_cm") > 0) & (F.col("weight_kg") > 0)
    return checkups.where(usable).withColumn("fix", chosen).where("fix is not null").select(
        "checkup_id", "customer_id", "checkup_date", "height_cm", "weight_kg", F.col("fix.reason").alias("reason"),
        round2_double(recorded).alias("bmi_as_recorded"), round2_double(F.col("fix.bmi")).alias("bmi_corrected"))


DAYS_PER_YEAR = 365.25


def systolic_trend_per_patient(stg: Staging, min_readings: int = 3, min_span_days: int = 30) -> DataFrame:
    """Least-squares slope of systolic pressure (mmHg per year of measurement time).

    Sums of x, y, xy and x^2 are accumulated per checkup, joined once to the
    checkups and summed per patient, so the fit never gathers a patient's
    readings in one place.  x is years since 2000-01-01 to keep the sums well
    conditioned.  Patients with fewer than ``min_readings`` timed readings, or
    whose readings span less than ``min_span_days`` (a yearly rate from readings
    minutes apart means nothing), are left out.
    """
    r = stg.pressure.where(F.col("measurement_time").isNotNull()).dropDuplicates(["reading_id"])
    epoch = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    x = F.timestamp_diff("MICROSECOND", epoch, F.col("measurement_time")) / F.lit(86_400e6 * DAYS_PER_YEAR)
    y = F.col("systolic_pressure").cast("double")
    per_checkup = r.select("checkup_id", x.alias("x"), y.alias("y")).groupBy("checkup_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.min("x").alias("x0"), F.max("x").alias("x1"))
    visits = stg.checkups.where(F.col("customer_id").isNotNull()).select("checkup_id", "customer_id")
    per_patient = per_checkup.join(visits, "checkup_id").groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxy", "sxx")],
        F.min("x0").alias("x0"), F.max("x1").alias("x1"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
    span = (F.col("x1") - F.col("x0")) * F.lit(DAYS_PER_YEAR)
    return per_patient.where((F.col("n") >= min_readings) & (span >= min_span_days)).select(
        "customer_id", F.col("n").alias("readings"),
        (F.col("sy") / F.col("n")).alias("mean_systolic"),
        slope.alias("systolic_slope_per_year"))


def reading_completeness_per_patient(stg: Staging) -> DataFrame:
    """Per staged patient: which reading kinds the latest checkup carries, and how
    many of the patient's checkups came after the latest reading of each kind.

    Built without per-patient windows: one per-checkup presence aggregation,
    one per-patient aggregation for the latest checkup and the latest reading
    date of each kind, then one pass over the checkups counting later visits
    (a patient with a third of all checkups is still combined map-side).
    ``<kind>_checkups_since`` is NULL when the kind was never measured or its
    latest reading's checkup has no date.
    """
    from .marts import KINDS

    sources = {"pressure": stg.pressure, "glucose": stg.glucose,
               "cholesterol": stg.cholesterol, "sodium": stg.sodium}
    parts = [sources[k].select("checkup_id", *[F.lit(1 if j == k else 0).alias(j) for j in KINDS])
             for k in KINDS]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    present = u.groupBy("checkup_id").agg(*[F.max(k).alias(k) for k in KINDS])
    visits = stg.checkups.where(F.col("customer_id").isNotNull()).select(
        "checkup_id", "customer_id", "checkup_date").join(present, "checkup_id", "left")
    has = {k: F.coalesce(F.col(k), F.lit(0)) == 1 for k in KINDS}
    latest = visits.groupBy("customer_id").agg(
        F.max(F.struct("checkup_date", "checkup_id", *[has[k].alias(k) for k in KINDS])).alias("last"),
        *[F.max(F.when(has[k], F.struct(F.col("checkup_date").alias("d")))).alias(f"{k}_last") for k in KINDS])
    later = spread_join(
        visits.select("customer_id", "checkup_id", "checkup_date"),
        latest.select("customer_id", *[F.col(f"{k}_last.d").alias(f"{k}_d") for k in KINDS]),
        "customer_id", ["checkup_id"])
    counts = later.groupBy("customer_id").agg(*[
        F.when(F.first(F.col(f"{k}_d"), ignorenulls=True).isNotNull(),
               F.count_if(F.col("checkup_date") > F.col(f"{k}_d"))).cast("bigint").alias(f"{k}_checkups_since")
        for k in KINDS])
    out = stg.customers.select("customer_id").join(latest, "customer_id", "left").join(
        counts, "customer_id", "left")
    return out.select(
        "customer_id",
        F.col("last.checkup_id").alias("latest_checkup_id"),
        F.col("last.checkup_date").alias("latest_checkup_date"),
        *[x for k in KINDS for x in (F.col(f"last.{k}").alias(f"has_{k}_at_latest"),
                                     F.col(f"{k}_checkups_since"))])


FOLLOW_UP_DAYS = 30


def care_gap_after_critical_reading(stg: Staging, days: int = FOLLOW_UP_DAYS, as_of=None) -> DataFrame:
    """Critical readings whose patient had no checkup in the following ``days`` days.

    Readings whose ``days`` are not over by the date ``as_of`` (today by default) are left out.

    A critical reading is a staged pressure reading at 'Critical' overall risk
    or a staged sodium reading at 'Critical' risk, dated by its checkup.  A
    follow-up is any staged checkup of the same patient dated after it and at
    most ``days`` days later.  Instead of pairing readings with visits, visits
    are reduced to the first and last date per patient and ``days``-long time
    bucket; a reading in bucket b is followed up exactly when bucket b holds a
    later visit or bucket b + 1 starts with one inside the window.  Both sides
    meet once per (patient, bucket), so no patient's visits are ever expanded.
    """
    span = F.lit(days * 86_400_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def bucket(ts):
        micros = F.timestamp_diff("MICROSECOND", epoch, ts)
        return ((micros - F.pmod(micros, span)) / span).cast("bigint")

    visits = stg.checkups.where(F.col("customer_id").isNotNull() & F.col("checkup_date").isNotNull())
    per_bucket = visits.groupBy("customer_id", bucket(F.col("checkup_date")).alias("b")).agg(
        F.min("checkup_date").alias("first_d"), F.max("checkup_date").alias("last_d"))
    dated = visits.select("checkup_id", "customer_id", "checkup_date")
    bp = stg.pressure.where(F.col("overall_cardiovascular_risk") == "Critical").select(
        F.lit("blood_pressure_readings").alias("reading_table"), "reading_id", "checkup_id",
        F.col("overall_cardiovascular_risk").alias("label"))
    na = stg.sodium.where(F.col("clinical_risk_level") == "Critical").select(
        F.lit("sodium_readings").alias("reading_table"), "reading_id", "checkup_id",
        F.col("treatment_urgency").alias("label"))
    events = (bp.unionByName(na).dropDuplicates(["reading_table", "reading_id"])
              .join(dated, "checkup_id").withColumn("b", bucket(F.col("checkup_date"))))
    same = per_bucket.select("customer_id", "b", F.col("last_d").alias("same_last"))
    nxt = per_bucket.select("customer_id", (F.col("b") - 1).alias("b"), F.col("first_d").alias("next_first"))
    j = events.join(same, ["customer_id", "b"], "left").join(nxt, ["customer_id", "b"], "left")
    limit = F.col("checkup_date") + F.expr(f"INTERVAL {int(days)} DAYS")
    followed = ((F.col("same_last") > F.col("checkup_date"))
                | (F.col("next_first") <= limit))
    today = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return j.where(~F.coalesce(followed, F.lit(False)) & (F.to_date(limit) < today)).select(
        "reading_table", "reading_id", "customer_id", "checkup_date", "label")
