"""Splitting readings into those fit for analysis and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.spread import SLOTS
from ..schemas import READING_TABLES, SOURCE_TABLES
from ..session import Scratch
from ..sources.store import TableStore
from .staging import QUALITY_FLAGS, STAGING_FILTERS

#: What may be wrong with a reading, in the order in which it is reported.
REASONS = ("incomplete", "implausible", "missing_checkup", "checkup_filtered", "missing_patient")


def checkup_states(customers: DataFrame, checkups: DataFrame) -> DataFrame:
    """Per checkup, whether staging drops it and whether its patient is unknown."""
    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    return checkups.select("checkup_id", "customer_id", STAGING_FILTERS["medical_checkups"](checkups).alias("usable")).join(
        known, "customer_id", "left").select(
        "checkup_id", (~F.coalesce("usable", F.lit(False))).alias("filtered"), F.col("known").isNull().alias("no_patient"))


def with_reasons(readings: DataFrame, table: str, states: DataFrame) -> DataFrame:
    """Each distinct reading once, with all raw columns and ``reasons`` ('' if it is fit for analysis).

    Readings are dealt over slots by their id, so a checkup with very many of
    them is spread over tasks.  Copies of a reading share checkup and slot, and
    are dropped where the join has brought them together, without a shuffle.
    """
    columns = SOURCE_TABLES[table].columns
    complete = STAGING_FILTERS[table](readings)
    own = readings.select(*columns, (~complete).alias("incomplete"), (complete & QUALITY_FLAGS[table](readings)).alias("implausible"),
                          F.pmod(F.xxhash64("reading_id"), F.lit(SLOTS)).cast("int").alias("slot"))
    dealt = states.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    joined = own.join(dealt, ["checkup_id", "slot"], "left").dropDuplicates(["checkup_id", "slot", "reading_id"])
    holds = dict(zip(REASONS, [F.col("incomplete"), F.col("implausible"), F.col("filtered").isNull(), F.col("filtered"),
                               F.col("no_patient")], strict=True))
    return joined.select(*columns, F.concat_ws(",", *[F.when(c, reason) for reason, c in holds.items()]).alias("reasons"))


def split_readings(store: TableStore, raw, load_id: str) -> None:
    """Store ``accepted_<table>`` and ``quarantined_<table>`` for all reading tables, published together.

    One pass over a table writes both sets: a reading is in the one or the other.
    """
    scratch = Scratch(store.spark, "quarantine")
    states = scratch.save(checkup_states(raw["customers"], raw["medical_checkups"]), "states")
    paths = {}
    for table in READING_TABLES:
        rows = with_reasons(raw[table], table, states)
        path, _ = store.write_version(f"split_{table}", rows, load_id, bucket=(F.col("reasons") != "").cast("int"))
        sets = store.written_buckets(path)
        paths |= {f"accepted_{table}": sets.get(0), f"quarantined_{table}": sets.get(1)}
    store.publish(paths, load_id)
    scratch.drop("states")


def quarantined_readings(store: TableStore) -> DataFrame:
    """All quarantined readings of a store with their reasons."""
    parts = []
    for table in READING_TABLES:
        schema = SOURCE_TABLES[table].schema
        rows = store.read(f"quarantined_{table}", type(schema)([*schema.fields]).add("reasons", "string"))
        parts.append(rows.select(F.lit(table).alias("table_name"), "reading_id", "checkup_id", "reasons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
