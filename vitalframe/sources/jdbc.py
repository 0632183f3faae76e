"""Parallel reads of a database table in primary-key ranges over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TableSpec


def key_range_predicates(column: str, low: int, high: int, ranges: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``ranges`` contiguous key ranges.

    Every value falls in exactly one clause: the first also takes everything
    below ``low`` and NULL keys, the last everything from its start upwards, so
    keys at a range edge are read once and none are lost.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    if ranges == 1 or high <= low:
        return ["1 = 1"]
    span = high - low + 1
    bounds = [low + (span * i) // ranges for i in range(1, ranges)]
    bounds = sorted(set(b for b in bounds if low < b <= high))
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc_table(spark: SparkSession, url: str, spec: TableSpec, ranges: int,
                    properties: dict[str, str] | None = None, schema_name: str = "public") -> DataFrame:
    """Read one source table in ``ranges`` parallel primary-key ranges.

    The key bounds come from an aggregate pushed to the database; each range is
    one task's query.  Columns are cast to the table's declared types.
    """
    props = dict(properties or {})
    table = f"{schema_name}.{spec.name}" if schema_name else spec.name
    pk = spec.primary_key
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({pk}) AS lo, MAX({pk}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        preds = ["1 = 1"]
    else:
        preds = key_range_predicates(pk, int(bounds["lo"]), int(bounds["hi"]), ranges)
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Load a DataFrame into a database table (each task writes its partition in batches)."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)
