"""Whole model builds: staging views, both marts as tables, and the validated load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import ingest, marts, quality
from ..plans.check_catalog import ALL_CHECKS
from ..plans.staging import STAGING_BUILDERS, Staging
from ..schemas import SOURCE_TABLES
from ..session import checkpoint_root
from ..sources.store import TableStore, new_load_id
from ..sources.tables import SourceTables
from .ingest import BATCHES, extract_merge_all, merge_batch, open_warehouse


class StoreTables:
    """Raw tables read from a table store, by name."""

    def __init__(self, store: TableStore):
        self.store = store

    def __getitem__(self, name: str) -> DataFrame:
        return self.store.read(name, SOURCE_TABLES[name].schema)


def build_models(spark: SparkSession, raw, analytics: TableStore, as_of=None,
                 run_ts: dt.datetime | None = None) -> dict[str, int]:
    """Publish the six staging views and write both marts, stamped with one run time.

    Both marts are written as new versions first and published only when both
    writes have succeeded, in one step, so a failure leaves both previous marts in place.
    If there was a risk profile before, ``care_priority_changes`` is stored with
    them: the patients whose care priority is not what it was in that profile.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    stg = Staging(raw, as_of=as_of, run_ts=run_ts)
    counts: dict[str, int] = {}
    for view in STAGING_BUILDERS:
        stg[view].createOrReplaceTempView(view)
    view_counts = ingest.row_counts({v: spark.table(v) for v in STAGING_BUILDERS},
                                    "model_name", "row_count").collect()
    counts.update({r["model_name"]: r["row_count"] for r in view_counts})
    load_id = new_load_id()
    written = {}
    # One pass over the readings feeds both marts; the per-patient summary is
    # checkpointed to the shared folder so neither mart recomputes it.
    checkpoint_root(spark)
    summary = marts.patient_summary(stg).checkpoint(eager=True)
    models = {"dim_customers": marts.dim_customers_from(stg.customers, summary, as_of=as_of,
                                                        run_ts=run_ts),
              "clinical_risk_profile": marts.clinical_risk_profile_from(stg.customers, summary,
                                                                        run_ts=run_ts)}
    for name, df in models.items():
        path, observed = analytics.write_version(name, df, load_id)
        written[name] = path
        counts[name] = observed["rows"]
    base = {name: analytics.current_path(name) for name in models}
    if base["clinical_risk_profile"]:
        after = spark.read.parquet(written["clinical_risk_profile"])
        changes = marts.care_priority_changes(analytics.read("clinical_risk_profile", after.schema), after)
        written["care_priority_changes"], _ = analytics.write_version("care_priority_changes", changes, load_id)
    analytics.publish(written, load_id, {name: counts.get(name) for name in written}, base=base)
    return counts


def build_marts(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Build the six staging views and both marts; report rows per model.

    The marts are stored as tables of ``warehouse``, or of a new folder if none is given.
    """
    analytics = open_warehouse(spark, warehouse)
    counts = build_models(spark, SourceTables(spark, source_dir), analytics, as_of=as_of)
    return spark.createDataFrame(list(counts.items()), "model_name string, row_count bigint")


def care_priority_changes_after_load(spark: SparkSession, source_dir: str, as_of=None,
                                     warehouse: str | None = None) -> DataFrame:
    """Load the change batches, rebuild the marts, and list patients whose care priority changed.

    A ``warehouse`` without marts is filled from the source tables first.  The
    changes are those since its previous build, so the same batches loaded again
    give none.  If a load or build fails, the previous marts stay.
    """
    store = open_warehouse(spark, warehouse)
    if not store.exists("clinical_risk_profile"):
        extract_merge_all(spark, source_dir, store)
        build_models(spark, StoreTables(store), store, as_of=as_of)
    for table in BATCHES:
        merge_batch(spark, source_dir, table, store)
    build_models(spark, StoreTables(store), store, as_of=as_of)
    return store.read("care_priority_changes")


def load_build_validate(spark: SparkSession, source_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Merge the change batches, rebuild staging and marts, and run all 199 checks.

    The report is stored as a table; failing checks are reported, not raised.
    """
    store = open_warehouse(spark, warehouse)
    for name, spec in SOURCE_TABLES.items():
        if not store.exists(name):
            ingest.full_refresh_table(store, spec, SourceTables(spark, source_dir)[name], new_load_id())
    for table in BATCHES:
        merge_batch(spark, source_dir, table, store)
    raw = StoreTables(store)
    build_models(spark, raw, store, as_of=as_of)
    stg = Staging(raw, as_of=as_of)
    tables = {n: raw[n] for n in SOURCE_TABLES}
    tables.update({n: stg[n] for n in STAGING_BUILDERS})
    tables["dim_customers"] = store.read("dim_customers")
    tables["clinical_risk_profile"] = store.read("clinical_risk_profile")
    report = quality.run_checks(tables, ALL_CHECKS)
    store.write_table("check_report", report, new_load_id())
    return store.read("check_report")
