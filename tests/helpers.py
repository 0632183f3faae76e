"""Small builders of raw rows for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vitalframe.schemas import spec_for


def raw(spark, table: str, rows: list[dict]):
    """A DataFrame of the table's declared schema; missing columns are NULL."""
    spec = spec_for(table)
    cols = spec.columns
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def d(x) -> Decimal:
    return Decimal(str(x))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
