"""Attaching arriving readings to visits, whichever of the two arrives first.

All readings are kept in a stored table, those whose visit has not arrived as
waiting, for as long as it takes.  Each micro-batch touches only the buckets of
checkups that it names: new readings look up their visit there, and a new or
changed visit updates the readings that it has already.  What is stored depends
on the rows seen so far, not on their order or on how often a micro-batch ran,
so a restart neither loses nor doubles a reading.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.spread import SLOTS, tasks_for
from ..plans.ingest import replace_rows, stored_rows
from ..schemas import struct_of
from ..session import Scratch
from ..sources.store import TableStore, new_load_id

#: Tables that visits arrive from; a row of a later one replaces those of earlier ones.
VISIT_TABLES = ("medical_checkups", "medical_checkups_batch")
VISITS = struct_of("checkup_id bigint, rank int, checkup_date timestamp_ntz, customer_id bigint")
READINGS = struct_of("checkup_id bigint, slot int, table_name string, reading_id bigint, customer_id bigint, "
                     "checkup_date timestamp_ntz, attached boolean")
#: Readings of a checkup lie in several buckets, as one checkup may have very many.
PLACE = ["checkup_id", "slot"]


def arrivals(streams: dict[str, DataFrame]) -> DataFrame:
    """Readings and visits as one stream, so that one checkpoint covers both."""
    parts = []
    for name, rows in streams.items():
        if name in VISIT_TABLES:
            row = rows.select("checkup_id", F.lit(VISIT_TABLES.index(name)).alias("rank"), "checkup_date", "customer_id")
        else:
            row = rows.select("checkup_id", F.lit(name).alias("table_name"), "reading_id")
        parts.append(row.where("checkup_id is not null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _latest_visits(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Per checkup the visit of the latest table, then of the latest date, then of the greatest patient."""
    version = F.struct(*[f.name for f in VISITS.fields if f.name not in keys])
    return stored.unionByName(new).groupBy(*keys).agg(F.max(version).alias("v")).select(
        *keys, "v.*", F.lit("kept").alias("_origin"))


def _attach(visits: DataFrame) -> Callable:
    """Stored and new readings, copies once, with what ``visits`` says of their checkups.

    A task holds only its visits while readings pass by, as one checkup may have very many.
    """
    known = visits.select("checkup_id", F.struct("customer_id", "checkup_date").alias("visit")).hint("shuffle_hash")

    def combine(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
        before = F.when(F.col("attached"), F.struct("customer_id", "checkup_date"))
        rows = stored.unionByName(new.where("reading_id is not null")).repartition(tasks_for(stored.count() + new.count()), *keys)
        readings = rows.groupBy(*keys, "table_name", "reading_id").agg(F.max(before).alias("before"))
        now = F.coalesce("visit", "before")
        return readings.join(known, "checkup_id", "left").select(
            *keys, "table_name", "reading_id", now["customer_id"].alias("customer_id"), now["checkup_date"].alias("checkup_date"),
            now.isNotNull().alias("attached"), F.lit("kept").alias("_origin"))

    return combine


def attach_batches(store: TableStore) -> Callable:
    """A ``foreachBatch`` function that keeps the stored visits and readings up to date."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        scratch, load_id = Scratch(batch.sparkSession, "micro-batch"), f"{new_load_id()}-epoch{epoch_id}"
        rows = scratch.save(batch, "rows")
        new = scratch.save(_latest_visits(batch.sparkSession.createDataFrame([], VISITS), rows.where("rank is not null").select(
            *VISITS.names), ["checkup_id"]).select(*VISITS.names), "visits")
        replace_rows(store, "visits", new, ["checkup_id"], load_id, _latest_visits)

        named = rows.select("checkup_id").distinct()
        visits = stored_rows(store, "visits", VISITS, named, ["checkup_id"]).join(named, "checkup_id", "left_semi")
        places = new.select("checkup_id", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
        readings = rows.where("reading_id is not null").select(
            "checkup_id", "table_name", "reading_id", F.pmod(F.xxhash64("reading_id"), F.lit(SLOTS)).cast("int").alias("slot"))
        touched = readings.unionByName(places, allowMissingColumns=True).select(
            *[F.col(f.name) if f.name in ("checkup_id", "table_name", "reading_id", "slot") else F.lit(None).cast(f.dataType).alias(f.name)
              for f in READINGS.fields])
        replace_rows(store, "readings", scratch.save(touched, "touched"), PLACE, load_id, _attach(scratch.save(visits, "known")))
        for name in ("rows", "visits", "touched", "known"):
            scratch.drop(name)
        store.remove_superseded()

    return apply


def attached_readings(store: TableStore) -> DataFrame:
    """The readings whose visit has arrived, with its patient and date."""
    return store.read("readings", READINGS).where("attached").select(
        "table_name", "reading_id", "checkup_id", "customer_id", "checkup_date")
