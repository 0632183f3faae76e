"""Data-check jobs over the raw tables, the staging datasets and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import marts, quality
from ..plans.check_catalog import ALL_CHECKS, MART_CHECKS, RAW_CHECKS, STAGING_CHECKS, Check
from ..plans.staging import STAGING_BUILDERS, Staging
from ..schemas import SOURCE_TABLES
from ..session import checkpoint_root, scratch_dir
from ..sources.store import TableStore, new_load_id
from ..sources.tables import SourceTables


def layer_tables(spark: SparkSession, source_dir: str, as_of=None,
                 layers=("raw", "staging", "mart"), raw=None) -> dict[str, DataFrame]:
    """Name -> DataFrame for every table the requested layers check."""
    raw = raw or SourceTables(spark, source_dir)
    tables: dict[str, DataFrame] = {}
    stg = Staging(raw, as_of=as_of)
    if "raw" in layers:
        tables.update({n: raw[n] for n in SOURCE_TABLES})
    if "staging" in layers or "mart" in layers:
        tables.update({n: stg[n] for n in STAGING_BUILDERS})
    if "mart" in layers:
        # Both marts from one per-patient summary, checkpointed so that the readings
        # are read once (left lazy, each mart would prune it differently and
        # recompute it).
        checkpoint_root(spark)
        summary = marts.patient_summary(stg).checkpoint(eager=True)
        tables["dim_customers"] = marts.dim_customers_from(stg.customers, summary, as_of=as_of)
        tables["clinical_risk_profile"] = marts.clinical_risk_profile_from(stg.customers, summary)
    return tables


def _counts(tables, checks: list[Check], count_name: str) -> DataFrame:
    report = quality.run_checks(tables, checks)
    return report.select("table_name", "column_name", F.col("failures").alias(count_name))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every raw column declared not-null (passing ones included)."""
    checks = [c for c in RAW_CHECKS if c.check == "not_null"]
    return _counts(layer_tables(spark, source_dir, layers=("raw",)), checks, "failing_rows")


def check_range(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Staged values outside their declared inclusive ranges, per declaration."""
    checks = [c for c in STAGING_CHECKS if c.check == "range"]
    return _counts(layer_tables(spark, source_dir, as_of, layers=("staging",)), checks,
                   "failing_rows")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value repeated in a raw column declared unique, with its occurrences."""
    checks = [c for c in RAW_CHECKS if c.check == "unique"]
    out = quality.list_violations(layer_tables(spark, source_dir, layers=("raw",)), checks)
    return out.select("table_name", "column_name", "value", F.col("rows").alias("occurrences"))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the accepted list in raw columns that declare one."""
    checks = [c for c in RAW_CHECKS if c.check == "accepted_values"]
    return quality.list_violations(layer_tables(spark, source_dir, layers=("raw",)), checks)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw child keys without a parent row, with the number of child rows."""
    checks = [c for c in RAW_CHECKS if c.check == "relationships"]
    out = quality.list_violations(layer_tables(spark, source_dir, layers=("raw",)), checks)
    return out.select("table_name", "column_name", F.col("value").cast("bigint").alias("key_value"),
                      "rows")


def raw_layer_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 47 raw-layer checks with failure counts and verdicts."""
    return quality.run_checks(layer_tables(spark, source_dir, layers=("raw",)), RAW_CHECKS)


def staging_layer_checks(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The 84 staging-layer checks with failure counts and verdicts."""
    return quality.run_checks(layer_tables(spark, source_dir, as_of, layers=("staging",)),
                              STAGING_CHECKS)


def mart_layer_checks(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The 68 mart checks with failure counts and verdicts."""
    return quality.run_checks(layer_tables(spark, source_dir, as_of, layers=("mart",)),
                              MART_CHECKS)


def full_check_suite(spark: SparkSession, source_dir: str, as_of=None,
                     store: TableStore | None = None) -> DataFrame:
    """All 199 checks in one report, stored as a table and read back."""
    report = quality.run_checks(layer_tables(spark, source_dir, as_of), ALL_CHECKS)
    store = store or TableStore(spark, scratch_dir(spark, "analytics"))
    store.write_table("check_report", report, new_load_id())
    return store.read("check_report")
