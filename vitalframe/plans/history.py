"""How patient records and patients' risk developed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import scoring
from ..schemas import TableSpec
from ..session import Scratch
from ..sources.store import TableStore
from .ingest import replace_rows
from .marts import KINDS, latest_classes, patient_visits, reading_measures
from .staging import Staging

# --- record versions ------------------------------------------------------------------


def number_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows of a table with ``version``, ``valid_to`` and ``is_current``.

    A key's versions follow each other by the cursor column, then by the other
    columns in table order, NULL first.  Each is valid until the next begins.
    """
    key, cursor = spec.primary_key, spec.cursor
    order = [cursor, *[c for c in spec.non_key_columns if c != cursor]]
    versions = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return rows.select(
        "*", F.row_number().over(versions).alias("version"), F.lead(cursor).over(versions).alias("valid_to"),
        F.lead(F.lit(True)).over(versions).isNull().alias("is_current"))


def extend_history(store: TableStore, name: str, spec: TableSpec, rows: DataFrame, load_id: str) -> dict:
    """Add the versions in ``rows`` to a stored history; those it has already change nothing.

    Only the buckets of the given keys are read and numbered anew, so a late
    version takes its place in the past without touching other records.
    """
    def combine(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
        both = stored.select(*spec.columns, F.lit(True).alias("known")).union(new.select(*spec.columns, F.lit(False)))
        distinct = both.groupBy(*spec.columns).agg(F.bool_or("known").alias("known"))
        origin = F.when(F.col("known"), "kept").otherwise("inserted").alias("_origin")
        return number_versions(distinct, spec).select(*new.columns, origin)

    scratch = Scratch(store.spark, "history")
    numbered = number_versions(rows.select(*spec.columns).distinct(), spec)
    result = replace_rows(store, name, scratch.save(numbered, "rows"), [spec.primary_key], load_id, combine)
    scratch.drop("rows")
    return result


# --- risk at the end of each year --------------------------------------------------------


def yearly_risk_history(stg: Staging, first_year: int, last_year: int) -> DataFrame:
    """Every patient's current-state risk as it stood at the end of each year.

    A snapshot sees the staged checkups up to then and, of their readings, those
    measured up to then.  Each row therefore enters at the year in which both
    its dates have passed.  Readings are reduced per checkup and year of entry,
    then per patient and year.  A running maximum carries the latest values
    forward, so each table is read once however many snapshots there are.
    """
    def entry(time: str):
        return F.greatest(F.year(time), F.lit(first_year))

    parts = [reading_measures(stg, kind, "measurement_time").where("measurement_time is not null").select(
        "checkup_id", entry("measurement_time").alias("year"), kind) for kind in KINDS]
    readings = parts[0]
    for p in parts[1:]:
        readings = readings.unionByName(p, allowMissingColumns=True)
    per_checkup = readings.where(F.col("year") <= last_year).groupBy("checkup_id", "year").agg(
        *[F.max(k).alias(k) for k in KINDS])

    visits = patient_visits(stg.checkups).where("checkup_date is not null").withColumn("seen", entry("checkup_date"))
    visit = F.struct("checkup_date", "checkup_id", "bmi", "height_cm", "weight_kg").alias("checkup")
    events = visits.select("customer_id", F.col("seen").alias("year"), visit).unionByName(
        visits.join(per_checkup, "checkup_id").select(
            "customer_id", F.greatest("seen", "year").alias("year"),
            *[F.when(F.col(k).isNotNull(), F.struct("checkup_date", F.col(k)["reading_id"].alias("reading_id"), "checkup_id",
                                                    F.col(k).alias("r"))).alias(k) for k in KINDS]), allowMissingColumns=True)
    columns = ["checkup", *KINDS]
    per_year = events.where(F.col("year") <= last_year).groupBy("customer_id", "year").agg(*[F.max(c).alias(c) for c in columns])

    # At most one row per patient and year is left.
    years = Window.partitionBy("customer_id").orderBy("year")
    so_far = years.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_year.join(stg.customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "year", F.lead("year", 1, last_year + 1).over(years).alias("next"),
        *[F.max(c).over(so_far).alias(c) for c in columns])
    score = scoring.composite_risk_score(
        scoring.bmi_risk_score(F.col("checkup.health_risk_level")), scoring.bp_risk_score(F.col("pressure.r.bp_risk_level")),
        scoring.glucose_risk_score(F.col("glucose.r.glucose_risk_level")),
        scoring.cholesterol_risk_score(F.col("cholesterol.r.cardiovascular_risk_level")),
        scoring.sodium_risk_score(F.col("sodium.r.clinical_risk_level")))
    scored = state.select("customer_id", "year", "next", *latest_classes()).select("customer_id", "year", "next", score.alias("score"))
    snapshots = scored.select("customer_id", "score", F.explode(F.sequence("year", F.col("next") - 1)).alias("year"))
    return snapshots.select(
        F.make_date("year", F.lit(12), F.lit(31)).alias("snapshot_date"), "customer_id",
        F.col("score").alias("composite_risk_score"), scoring.current_risk_category(F.col("score")).alias("overall_risk_category"),
        (F.col("score") - F.lag("score").over(years)).cast("decimal(5,2)").alias("score_change"))
