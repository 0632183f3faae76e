"""Streaming jobs fed by the source tables, read as streams of arriving files.

Each job processes everything that has arrived (``availableNow``) and returns
the sink's contents.  Sinks and checkpoints live in a new folder under the
session's checkpoint root; passing the same folders again resumes a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.ingest import full_refresh_table
from ..plans.staging import stg_medical_checkups
from ..schemas import BLOOD_SUGAR_READINGS, CUSTOMERS, READING_TABLES, spec_for
from ..session import scratch_dir
from ..sources.store import TableStore, new_load_id
from ..sources.tables import read_table
from ..streaming import attach, jobs


def arriving(spark: SparkSession, source_dir: str, name: str,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream (the glob matches exactly the table's dataset)."""
    path = f"{source_dir.rstrip('/')}/{name}.parque[t]"
    return jobs.read_stream(spark, path, spec_for(name), max_files_per_trigger)


def _folder(spark: SparkSession, label: str, work_dir: str | None) -> str:
    return work_dir or scratch_dir(spark, label)


def stream_classify_bp_readings(spark: SparkSession, source_dir: str,
                                work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify arriving pressure readings and append staged rows to a Parquet sink."""
    root = _folder(spark, "stream-classify", work_dir)
    stream = jobs.classified_pressure(arriving(spark, source_dir, "blood_pressure_readings", max_files_per_trigger))
    jobs.append_to_files(stream, f"{root}/sink", f"{root}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{root}/sink")


def stream_critical_reading_alerts(spark: SparkSession, source_dir: str,
                                   work_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per arriving pressure or sodium reading at critical risk."""
    root = _folder(spark, "stream-alerts", work_dir)
    alerts = jobs.critical_alerts(arriving(spark, source_dir, "blood_pressure_readings", max_files_per_trigger),
                                  arriving(spark, source_dir, "sodium_readings", max_files_per_trigger))
    jobs.append_to_files(alerts, f"{root}/sink", f"{root}/checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{root}/sink")


def stream_dedupe_readings(spark: SparkSession, source_dir: str,
                           work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop re-delivered copies of arriving glucose readings."""
    root = _folder(spark, "stream-dedupe", work_dir)
    firsts = jobs.first_arrivals(arriving(spark, source_dir, "blood_sugar_readings", max_files_per_trigger), "reading_id")
    jobs.append_to_files(firsts, f"{root}/sink", f"{root}/checkpoint")
    return spark.read.schema(BLOOD_SUGAR_READINGS.schema).parquet(f"{root}/sink")


def stream_upsert_customers(spark: SparkSession, source_dir: str,
                            work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply arriving patient changes to the stored patient table by customer_id."""
    root = _folder(spark, "stream-upsert", work_dir)
    store = TableStore(spark, f"{root}/raw")
    if not store.exists("customers"):
        full_refresh_table(store, CUSTOMERS, read_table(spark, source_dir, "customers"),
                           new_load_id())
    changes = arriving(spark, source_dir, "customers_batch", max_files_per_trigger)
    w = (changes.writeStream.foreachBatch(jobs.upsert_batches(store, CUSTOMERS, "customers_stream_versions"))
         .option("checkpointLocation", f"{root}/checkpoint"))
    jobs.run(w)
    return store.read("customers")


def stream_latest_bp_per_patient(spark: SparkSession, source_dir: str,
                                 work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each patient's latest pressure reading current as readings arrive."""
    root = _folder(spark, "stream-latest", work_dir)
    store = TableStore(spark, f"{root}/state")
    checkups = stg_medical_checkups(read_table(spark, source_dir, "medical_checkups"))
    latest = jobs.latest_pressure_per_patient(
        arriving(spark, source_dir, "blood_pressure_readings", max_files_per_trigger), checkups)
    w = (latest.writeStream.outputMode("update")
         .foreachBatch(jobs.replace_by_key(store, "latest_bp", ["customer_id"], latest.schema))
         .option("checkpointLocation", f"{root}/checkpoint"))
    jobs.run(w)
    return store.read("latest_bp", latest.schema)


def stream_attach_readings_to_visits(spark: SparkSession, source_dir: str,
                                     work_dir: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Attach arriving readings to their visit and patient, also when the visit arrives later."""
    root = _folder(spark, "stream-attach", work_dir)
    store = TableStore(spark, f"{root}/state")
    arrivals = attach.arrivals({n: arriving(spark, source_dir, n, max_files_per_trigger)
                                for n in (*READING_TABLES, *attach.VISIT_TABLES)})
    jobs.run(arrivals.writeStream.foreachBatch(attach.attach_batches(store)).option("checkpointLocation", f"{root}/checkpoint"))
    return attach.attached_readings(store)


def stream_monthly_reading_counts(spark: SparkSession, source_dir: str,
                                  work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running reading counts per kind and month of measurement, late rows included."""
    root = _folder(spark, "stream-monthly", work_dir)
    store = TableStore(spark, f"{root}/state")
    counts = jobs.monthly_counts({n: arriving(spark, source_dir, n, max_files_per_trigger) for n in READING_TABLES})
    w = (counts.writeStream.outputMode("update")
         .foreachBatch(jobs.replace_by_key(store, "monthly_counts", ["reading_table", "month"],
                                           counts.schema))
         .option("checkpointLocation", f"{root}/checkpoint"))
    jobs.run(w)
    return store.read("monthly_counts", counts.schema)
