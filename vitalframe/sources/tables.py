"""Read source tables from a folder of Parquet datasets under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import spec_for


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with the table's declared schema.

    Supplying the schema skips inference and fixes column order and types;
    Parquet splits give the parallelism and filters reach the scan.
    """
    spec = spec_for(name)
    return spark.read.schema(spec.schema).parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy access to the source tables of one folder, by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def get(self, name: str) -> DataFrame:
        return self[name]
