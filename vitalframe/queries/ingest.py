"""Extraction and load jobs over a folder of source tables.

Load jobs take a ``warehouse`` folder, in which tables live on between runs: a
table that it holds already is merged into, not loaded again.  Without one, a
job starts an empty warehouse in a new folder inside the session's checkpoint
root (``spark.checkpoint.dir``), which on a cluster is a shared file system.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import ingest
from ..plans.audit import batch_change_audit as _batch_change_audit
from ..plans.history import extend_history
from ..plans.quarantine import quarantined_readings, split_readings
from ..plans.staging import STAGING_BUILDERS, Staging
from ..schemas import CUSTOMERS, MEDICAL_CHECKUPS, READING_TABLES, SOURCE_TABLES
from ..session import scratch_dir
from ..sources.store import TableStore, new_load_id
from ..sources.tables import SourceTables, read_table

log = logging.getLogger(__name__)

DEFAULT_FILTERS = {"medical_checkups": "checkup_date >= TIMESTAMP_NTZ '2020-01-01 00:00:00'"}
DEFAULT_LIMITS = {"medical_checkups": 5000, **{t: 10000 for t in READING_TABLES}}


#: Change batches and the stored tables that they are merged into.
BATCHES = {"customers": "customers_batch", "medical_checkups": "medical_checkups_batch"}


def open_warehouse(spark: SparkSession, warehouse: str | None) -> TableStore:
    """The tables of a lasting folder, or of a new one if none is named."""
    return TableStore(spark, warehouse or scratch_dir(spark, "warehouse"))


def source_table_scan(spark: SparkSession, source_dir: str,
                      table: str = "blood_pressure_readings") -> DataFrame:
    """Read one whole source table under its declared schema, in parallel splits."""
    return read_table(spark, source_dir, table)


def extract_selected_tables(spark: SparkSession, source_dir: str,
                            names: list[str] | None = None) -> DataFrame:
    """Open the named source tables (all six by default) and count rows per table."""
    opened, _ = ingest.extract_tables(spark, source_dir, names)
    return ingest.row_counts(opened, "table_name", "rows")


def filtered_extract_checkups(spark: SparkSession, source_dir: str,
                              predicate: str = DEFAULT_FILTERS["medical_checkups"]) -> DataFrame:
    """Checkups satisfying the source predicate (by default visits from 2020 on)."""
    return ingest.apply_filter(read_table(spark, source_dir, "medical_checkups"), predicate)


def top_k_extract_checkups(spark: SparkSession, source_dir: str,
                           limit: int = DEFAULT_LIMITS["medical_checkups"]) -> DataFrame:
    """The most recent checkups from 2020 on, newest first, with their position."""
    df = filtered_extract_checkups(spark, source_dir)
    order = [F.col("checkup_date").desc_nulls_last(), F.col("checkup_id").asc_nulls_last()]
    top = ingest.top_k(df, order, limit)
    return top.select("position", *MEDICAL_CHECKUPS.columns)


def top_k_extract_readings(spark: SparkSession, source_dir: str,
                           limit: int = DEFAULT_LIMITS["blood_pressure_readings"]) -> DataFrame:
    """The most recently created rows of each reading table, with their position."""
    parts = []
    for name in READING_TABLES:
        df = read_table(spark, source_dir, name)
        order = [F.col("created_at").desc_nulls_last(), F.col("reading_id").asc_nulls_last()]
        top = ingest.top_k(df, order, limit)
        parts.append(top.select(F.lit(name).alias("table_name"), "position", "reading_id",
                                "checkup_id", "created_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three repeatable sample rows of each raw table (smallest keys first)."""
    parts = []
    for name, spec in SOURCE_TABLES.items():
        p = ingest.preview(read_table(spark, source_dir, name), spec.primary_key, 3)
        parts.append(p.select(F.lit(name).alias("table_name"), "position", "key_value", "row_text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_with_table_options(spark: SparkSession, source_dir: str, options: dict[str, ingest.ExtractOptions] | None = None,
                               warehouse: str | None = None) -> DataFrame:
    """Extract all source tables, each by its own filter, order and limit; report rows, first and last key.

    By default checkups are those from 2020 on, newest first, and readings go by
    creation, newest first.  The ordered extracts are stored as ``extract_<table>``.
    """
    if options is None:
        options = {t: ingest.ExtractOptions(order=["created_at desc"]) for t in READING_TABLES}
        options["medical_checkups"] = ingest.ExtractOptions(DEFAULT_FILTERS["medical_checkups"], ["checkup_date desc"])
    store = open_warehouse(spark, warehouse)
    tables = {n: read_table(spark, source_dir, n) for n in SOURCE_TABLES}
    return spark.createDataFrame(ingest.extract_all(store, tables, options, new_load_id()),
                                 "table_name string, rows bigint, first_key bigint, last_key bigint")


def patient_version_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each patient record with its period of validity, kept as a table that loads extend."""
    store = open_warehouse(spark, warehouse)
    for name in ("customers", BATCHES["customers"]):
        extend_history(store, "customers_history", CUSTOMERS, read_table(spark, source_dir, name), new_load_id())
    return store.read("customers_history").select(
        "customer_id", "version", *CUSTOMERS.non_key_columns, "valid_to", "is_current")


def quarantine_bad_readings(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Split the readings into those fit for analysis and a quarantine; list the latter with all reasons."""
    store = open_warehouse(spark, warehouse)
    split_readings(store, SourceTables(spark, source_dir), new_load_id())
    return quarantined_readings(store)


def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw tables with their row counts."""
    tables = {n: read_table(spark, source_dir, n) for n in SOURCE_TABLES}
    return ingest.row_counts(tables, "table_name", "row_count")


def dedupe_batch_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patient change batch collapsed to its latest version per customer_id."""
    return ingest.dedupe_by_key(read_table(spark, source_dir, "customers_batch"), CUSTOMERS)


def batch_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored patient in the batch, which columns a merge would change."""
    stored = read_table(spark, source_dir, "customers")
    batch = read_table(spark, source_dir, "customers_batch")
    return _batch_change_audit(stored, batch, CUSTOMERS)


def _seed(store: TableStore, spark: SparkSession, source_dir: str, name: str) -> None:
    """Load a source table as the stored raw table (full refresh) unless there is one."""
    if store.exists(name):
        return
    spec = SOURCE_TABLES[name]
    ingest.full_refresh_table(store, spec, read_table(spark, source_dir, name), new_load_id())


def merge_batch(spark: SparkSession, source_dir: str, table: str, store: TableStore) -> dict:
    """Upsert a table's change batch into the stored table, which is loaded first if there is none."""
    _seed(store, spark, source_dir, table)
    return ingest.merge_table(store, SOURCE_TABLES[table], read_table(spark, source_dir, BATCHES[table]), new_load_id())


def merge_customers_batch(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the patient change batch into the stored patient table by customer_id."""
    store = open_warehouse(spark, warehouse)
    merge_batch(spark, source_dir, "customers", store)
    return store.read("customers", CUSTOMERS.schema)


def merge_checkups_batch(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the checkup change batch into the stored checkup table by checkup_id."""
    store = open_warehouse(spark, warehouse)
    merge_batch(spark, source_dir, "medical_checkups", store)
    return store.read("medical_checkups", MEDICAL_CHECKUPS.schema)


def load_metrics_report(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per target table, how merging its change batch changed it."""
    store = open_warehouse(spark, warehouse)
    load_id = new_load_id()
    rows = []
    for table, batch in BATCHES.items():
        _seed(store, spark, source_dir, table)
        try:
            m = ingest.merge_table(store, SOURCE_TABLES[table],
                                   read_table(spark, source_dir, batch), load_id)
            rows.append((load_id, table, "loaded", m["rows_received"], m["keys_inserted"],
                         m["keys_updated"], m["rows_after"]))
        except Exception as exc:
            log.error("merge of %s failed: %s", table, exc)
            rows.append((load_id, table, "failed", None, None, None, None))
    return spark.createDataFrame(rows, "load_id string, table_name string, status string, "
                                       "rows_received bigint, keys_inserted bigint, "
                                       "keys_updated bigint, rows_after bigint")


def _incremental(spark: SparkSession, source_dir: str, table: str, warehouse: str | None) -> DataFrame:
    store = open_warehouse(spark, warehouse)
    _seed(store, spark, source_dir, table)
    spec = SOURCE_TABLES[table]
    report = ingest.incremental_load(store, spec, read_table(spark, source_dir, BATCHES[table]),
                                     new_load_id())
    log.info("incremental load of %s: %s", table, report)
    return store.read(table, spec.schema)


def incremental_load_customers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge only patient rows at or after the stored updated_at mark."""
    return _incremental(spark, source_dir, "customers", warehouse)


def incremental_load_checkups(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge only checkup rows at or after the stored checkup_date mark."""
    return _incremental(spark, source_dir, "medical_checkups", warehouse)


def extract_merge_all(spark: SparkSession, source_dir: str, store: TableStore,
                      names: list[str] | None = None) -> list[tuple[str, int, int]]:
    """Extract source tables and merge each into its raw table by primary key.

    Failed tables are recorded under the shared load id; the job raises after
    all tables have been attempted if any failed.
    """
    opened, skipped = ingest.extract_tables(spark, source_dir, names)
    load_id = new_load_id()
    results, failed = [], []
    for name, df in opened.items():
        try:
            m = ingest.merge_table(store, SOURCE_TABLES[name], df, load_id)
            results.append((name, m["rows_received"], m["rows_after"]))
        except Exception as exc:
            log.error("load %s: table %s failed: %s", load_id, name, exc)
            failed.append(name)
    if failed:
        raise ingest.LoadError(f"load {load_id} failed for tables {failed}")
    return results


def extract_merge_all_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Extract the six source tables and merge each into its raw table by key."""
    store = open_warehouse(spark, warehouse)
    results = extract_merge_all(spark, source_dir, store)
    return spark.createDataFrame(results, "table_name string, source_rows bigint, raw_rows bigint")


def full_refresh_all(spark: SparkSession, source_dir: str, store: TableStore) -> list[tuple[str, int]]:
    load_id = new_load_id()
    out = []
    for name, spec in SOURCE_TABLES.items():
        m = ingest.full_refresh_table(store, spec, read_table(spark, source_dir, name), load_id)
        out.append((name, m["raw_rows"]))
    return out


def full_refresh_all_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace every raw table with its source table's current rows."""
    store = open_warehouse(spark, warehouse)
    results = full_refresh_all(spark, source_dir, store)
    return spark.createDataFrame(results, "table_name string, raw_rows bigint")


def _export(spark: SparkSession, source_dir: str, file_format: str,
            output_dir: str | None = None) -> DataFrame:
    output_dir = output_dir or scratch_dir(spark, f"export-{file_format}")
    tables = {n: read_table(spark, source_dir, n) for n in SOURCE_TABLES}
    written = ingest.export_tables(tables, output_dir, file_format)
    return spark.createDataFrame(
        [(w["table_name"], w["file_format"], w["rows_written"]) for w in written],
        "table_name string, file_format string, rows_written bigint")


def export_tables_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the six raw tables as Parquet, one folder per table and load."""
    return _export(spark, source_dir, "parquet")


def export_tables_jsonl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the six raw tables as JSON lines, one folder per table and load."""
    return _export(spark, source_dir, "jsonl")


def export_tables_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the six raw tables as CSV with a header, one folder per table and load."""
    return _export(spark, source_dir, "csv")


def publish_staging_views(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Register the six staging datasets as session views and count their rows."""
    stg = Staging(SourceTables(spark, source_dir), as_of=as_of)
    counts = {}
    for view in STAGING_BUILDERS:
        stg[view].createOrReplaceTempView(view)
        counts[view] = spark.table(view)
    return ingest.row_counts(counts, "view_name", "row_count")
