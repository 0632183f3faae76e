"""Views of patients as persons: over linked records, over time until control, and without identity."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import scoring
from ..functions.common import as_of_date
from ..operators.spread import tasks_for
from ..schemas import READING_TABLES
from ..session import Scratch
from .analysis import duplicate_patient_groups
from .marts import DIM_FLAG_COLUMNS, TIMELINE_MEASURES, patient_history, patient_measurement_timeline
from .staging import Staging

GENDERS = ("Male", "Female", "Other", "Prefer not to say")

# --- linked records as one person ---------------------------------------------------------


def unified_patient_mart(stg: Staging, as_of=None) -> DataFrame:
    """Lifetime history and risk per person, with all linked records of a person pooled.

    Each record's history is summed up first.  Counts, dates and flags can be
    merged, so pooling takes one more aggregation over records, not readings.
    ``understated`` marks persons whose risk no single record shows in full.
    """
    customers = stg.raw["customers"]
    groups = duplicate_patient_groups(customers).select("customer_id", "group_id")
    flags = {n: F.coalesce(F.col(n), F.lit(0)) for n in DIM_FLAG_COLUMNS}
    records = (customers.select("customer_id").join(groups, "customer_id", "left")
               .join(patient_history(stg), "customer_id", "left").select(
        F.coalesce("group_id", "customer_id").alias("person_id"), "total_checkups", "first_checkup_date", "latest_checkup_date",
        *[f.alias(n) for n, f in flags.items()], sum(flags.values(), F.lit(0)).alias("own_flags")))
    persons = records.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("total_checkups"), F.lit(0)).alias("total_checkups"),
        F.min("first_checkup_date").alias("first_checkup_date"), F.max("latest_checkup_date").alias("latest_checkup_date"),
        *[F.max(n).alias(n) for n in flags], F.max("own_flags").alias("own_flags"))
    total = sum(map(F.col, flags), F.lit(0)).cast("int")
    return persons.select(
        "person_id", "records", "total_checkups", "first_checkup_date", "latest_checkup_date",
        scoring.engagement_status(F.col("latest_checkup_date"), as_of_date(as_of)).alias("engagement_status"),
        total.alias("total_risk_flags"), scoring.lifetime_risk_category(total).alias("overall_risk_category"),
        (total > F.col("own_flags")).alias("understated"))


# --- time until pressure is controlled -----------------------------------------------------


def time_to_pressure_control(stg: Staging) -> DataFrame:
    """Kaplan-Meier estimate of the days from a patient's first high pressure to controlled pressure.

    A day is high if any reliable reading of it is.  Readings are reduced to days
    per checkup, then per patient.  After that a patient has a row for each day
    and the estimate one for each length, so both are bounded by the calendar.
    """
    high = (F.col("systolic_pressure") >= 140) | (F.col("diastolic_pressure") >= 90)
    readings = stg.pressure.where("not data_quality_flag and measurement_time is not null")
    per_checkup = readings.groupBy("checkup_id", F.to_date("measurement_time").alias("day")).agg(F.bool_or(high).alias("high"))
    visits = stg.checkups.where("customer_id is not null").select("checkup_id", "customer_id")
    days = per_checkup.join(visits, "checkup_id").groupBy("customer_id", "day").agg(F.bool_or("high").alias("high"))
    start = F.min(F.when(F.col("high"), F.col("day"))).over(Window.partitionBy("customer_id"))
    followed = days.withColumn("start", start).where("day >= start").groupBy("customer_id").agg(
        F.min("start").alias("start"), F.min(F.when(~F.col("high"), F.col("day"))).alias("reached"), F.max("day").alias("last"))
    lengths = followed.groupBy(F.datediff(F.coalesce("reached", "last"), "start").alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("reached").alias("controlled"))
    by_length = Window.partitionBy(F.lit(0)).orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(by_length.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("controlled") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("days", "at_risk", "controlled", stay.alias("share_uncontrolled")).where("controlled > 0")


# --- measurements without identities ---------------------------------------------------------


def pseudonyms(secret: bytes):
    """A function from patient ids to pseudonyms, which nobody can work out without ``secret``.

    The secret travels with the function's code.  An expression would show it in
    printed plans and logs.
    """
    def named(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest() for i in batch], pa.string())

    return F.arrow_udf(named, T.StringType())


def deidentified_measurements(stg: Staging, secret: bytes, scratch: Scratch, k: int = 10) -> DataFrame:
    """Every measurement with a pseudonym in place of the patient and days in place of dates.

    Patients are withheld if fewer than ``k`` with measurements share their age
    group and gender.  Rows are sorted by what is published, so their order tells
    nothing; a patient with very many rows is cut over several tasks.  Intermediate tables in ``scratch`` hold patient ids: drop them
    (``measured``, ``published``) once the result is stored.
    """
    timeline = patient_measurement_timeline(stg).where("customer_id is not null")
    most = sum(len(measures) * stg.raw[table].count()
               for table, measures in zip(READING_TABLES, TIMELINE_MEASURES.values(), strict=True))
    once = timeline.repartition(tasks_for(most), "reading_id", "measure").distinct()
    measured = scratch.save(once.select("customer_id", "measure", "value", "measurement_time"), "measured")
    first = stg.checkups.groupBy("customer_id").agg(F.to_date(F.min("checkup_date")).alias("first_day"))
    gender = F.when(F.col("gender").isin(*GENDERS), F.col("gender")).otherwise("Unknown").alias("gender")
    patients = measured.select("customer_id").distinct().join(
        stg.customers.select("customer_id", "age_group", gender), "customer_id").join(first, "customer_id", "left")
    common = patients.groupBy(F.col("age_group").alias("age"), F.col("gender").alias("sex")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    published = scratch.save(
        patients.join(common, F.col("age_group").eqNullSafe(F.col("age")) & (F.col("gender") == F.col("sex")), "left_semi")
        .withColumn("pseudonym", pseudonyms(secret)("customer_id")), "published")
    order = ["pseudonym", "measure", "day", "value"]
    return measured.join(published.hint("shuffle_hash"), "customer_id").select(
        "pseudonym", "age_group", "gender", F.datediff(F.to_date("measurement_time"), "first_day").alias("day"), "measure", "value",
    ).repartitionByRange(tasks_for(measured.count()), *order).sortWithinPartitions(*order)
