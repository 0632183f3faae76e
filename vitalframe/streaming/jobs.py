"""Streaming pipelines over arriving reading and patient rows.

Each builder takes streaming DataFrames and returns either a transformed
stream or a started query.  Progress lives in the checkpoint folder, so a
restarted query resumes where it stopped; file sinks and idempotent
``foreachBatch`` merges make re-run batches change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.common import month_start
from ..plans.ingest import dedupe_by_key, merge_table, replace_rows
from ..plans.marts import LATEST_COLUMNS
from ..plans.staging import stg_blood_pressure_readings, stg_sodium_readings
from ..schemas import TableSpec
from ..session import Scratch
from ..sources.store import TableStore, new_load_id


def read_stream(spark: SparkSession, path: str, spec: TableSpec,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with the declared schema."""
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run(query_builder, trigger_available_now: bool = True) -> StreamingQuery:
    """Start a query; with ``availableNow`` it processes what has arrived and stops."""
    writer = query_builder
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if trigger_available_now:
        q.awaitTermination()
    return q


# --- stateless ----------------------------------------------------------------------


def classified_pressure(readings: DataFrame) -> DataFrame:
    """Staged pressure rows; the run stamp is each micro-batch's processing time."""
    return stg_blood_pressure_readings(readings)


def append_to_files(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append to a Parquet folder; the file sink's log makes each batch land once."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    return run(w, available_now)


def critical_alerts(pressure: DataFrame, sodium: DataFrame) -> DataFrame:
    """One alert per (reading table, reading id) at critical risk; repeats alert once.

    De-duplication keeps the alerted keys in state (critical readings are a
    small fraction of all readings), so a restart does not alert again.
    """
    bp = stg_blood_pressure_readings(pressure).where(F.col("overall_cardiovascular_risk") == "Critical")
    na = stg_sodium_readings(sodium).where(F.col("clinical_risk_level") == "Critical")
    cols = ["reading_table", "reading_id", "checkup_id", "measurement_time", "label"]
    alerts = bp.select(F.lit("blood_pressure_readings").alias("reading_table"), "reading_id",
                       "checkup_id", "measurement_time",
                       F.col("overall_cardiovascular_risk").alias("label")).unionByName(
        na.select(F.lit("sodium_readings").alias("reading_table"), "reading_id", "checkup_id",
                  "measurement_time", F.col("treatment_urgency").alias("label")))
    return alerts.dropDuplicates(["reading_table", "reading_id"]).select(*cols)


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, however far apart its copies arrive.

    The state holds every key seen (no watermark, so nothing is dropped for
    lateness); configure the RocksDB state store provider for large key sets.
    """
    return stream.dropDuplicates([key])


# --- stateful via foreachBatch merges -----------------------------------------------


def _beats(new: DataFrame, old: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``new`` that are strictly greater than the stored version of their key."""
    rest = [c for c in spec.non_key_columns if c != spec.cursor]
    order = [spec.cursor, *rest]
    key = spec.primary_key
    old_rank = old.select(key, F.struct(*order).alias("_old"))
    j = new.join(old_rank, key, "left")
    return j.where(F.col("_old").isNull() | (F.struct(*order) > F.col("_old"))).select(*spec.columns)


def upsert_batches(store: TableStore, spec: TableSpec, versions_table: str) -> Callable:
    """A ``foreachBatch`` function merging each micro-batch into ``store``.

    A key's incoming version replaces the stored row only if it is the greatest
    version seen on the stream so far (cursor, then remaining columns), so the
    final table equals one merge of the whole stream regardless of how it was
    split or ordered.  Re-running a batch finds nothing greater and changes
    nothing.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        latest = dedupe_by_key(batch, spec)
        seen = store.read(versions_table, spec.schema)
        scratch = Scratch(batch.sparkSession, "micro-batch")
        winners = scratch.save(_beats(latest, seen, spec), "winners")
        if winners.isEmpty():
            return
        load_id = f"{new_load_id()}-epoch{epoch_id}"
        merge_table(store, spec, winners, load_id)
        merge_table(store, spec, winners, load_id, name=versions_table)
        scratch.drop("winners")
        store.remove_superseded()

    return apply


def latest_pressure_per_patient(readings: DataFrame, checkups: DataFrame) -> DataFrame:
    """Each patient's latest staged pressure reading, as a running aggregate.

    Readings join the static staged checkups, then ``max(struct(checkup_date,
    reading_id, ...))`` per patient keeps the greatest reading in state; the
    aggregate combines partially before its shuffle.
    """
    staged = stg_blood_pressure_readings(readings)
    visits = checkups.where(F.col("customer_id").isNotNull()).select(
        "checkup_id", "customer_id", "checkup_date")
    j = staged.join(visits, "checkup_id", "inner")
    cols = LATEST_COLUMNS["pressure"]
    best = j.groupBy("customer_id").agg(
        F.max(F.struct("checkup_date", "reading_id", "checkup_id", *cols)).alias("b"))
    return best.select("customer_id", F.col("b.reading_id").alias("reading_id"),
                       F.col("b.checkup_id").alias("checkup_id"),
                       F.col("b.checkup_date").alias("checkup_date"),
                       *[F.col(f"b.{c}").alias(c) for c in cols])


def replace_by_key(store: TableStore, table: str, keys: list[str], schema) -> Callable:
    """A ``foreachBatch`` function replacing stored rows by key with each batch's rows."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        scratch = Scratch(batch.sparkSession, "micro-batch")
        replace_rows(store, table, scratch.save(batch.select(*schema.names), "rows"), keys, f"{new_load_id()}-epoch{epoch_id}")
        scratch.drop("rows")
        store.remove_superseded()

    return apply


def monthly_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """Running counts per (reading table, month of measurement), late rows included.

    No watermark: a late row updates its month's count instead of being dropped.
    State is one row per table and month.
    """
    parts = [df.select(F.lit(name).alias("reading_table"), "measurement_time", "created_at")
             for name, df in streams.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.where(F.col("measurement_time").isNotNull())
    late = F.col("created_at") > F.col("measurement_time") + F.expr("INTERVAL 1 DAY")
    return u.groupBy("reading_table", month_start(F.col("measurement_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(late).cast("bigint").alias("late_readings"))
