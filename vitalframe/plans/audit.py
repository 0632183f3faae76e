"""Which stored values a batch merge would change, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TableSpec
from .ingest import dedupe_by_key


def as_text(c: Column, data_type: T.DataType) -> Column:
    """Render a value as text: dates yyyy-MM-dd, timestamps with microseconds."""
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def batch_change_audit(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (key, column) whose value differs between stored and incoming.

    The batch is first collapsed to one row per key as a merge would.  Values
    compare NULL-safely on their native types; keys present on one side only
    give no rows.
    """
    key = spec.primary_key
    incoming = dedupe_by_key(batch, spec)
    cols = spec.non_key_columns
    s = stored.select(key, *[F.col(c).alias(f"o_{c}") for c in cols])
    b = incoming.select(key, *[F.col(c).alias(f"n_{c}") for c in cols])
    both = s.join(b, key, "inner")
    types = {f.name: f.dataType for f in spec.schema.fields}
    changes = F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")),
               F.struct(F.lit(c).alias("column_name"),
                        as_text(F.col(f"o_{c}"), types[c]).alias("old_value"),
                        as_text(F.col(f"n_{c}"), types[c]).alias("new_value")))
        for c in cols])
    exploded = both.select(key, F.explode(changes).alias("d")).where(F.col("d").isNotNull())
    return exploded.select(key, "d.column_name", "d.old_value", "d.new_value")
