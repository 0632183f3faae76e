"""Pick one row per key by an ordering, as a partial (map-side combined) aggregate.

``max(struct(order..., values...))`` compares the struct field by field with
NULL lowest, so "greatest by a, then b, NULLs last" is one aggregate.  Unlike a
``row_number`` window it combines rows before the shuffle, so a key holding a
third of all rows still sends only one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c) -> str:
    if isinstance(c, str):
        return c
    raise TypeError("pass column names so the result can be unpacked")


def greatest_row(order: Sequence[str], values: Sequence[str]) -> Column:
    """The struct compared by :func:`latest_per_key`, ordered fields first."""
    fields = list(dict.fromkeys([*order, *values]))
    return F.struct(*[F.col(c) for c in fields])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] = (), smallest: bool = False) -> DataFrame:
    """One row per key: the row greatest (or smallest) by ``order``, then ``values``.

    NULLs in the ordering columns rank lowest.  Rows tied on every ordering and
    value column are interchangeable, so the result is deterministic.
    Returns the key columns followed by the ordering and value columns.
    """
    fields = list(dict.fromkeys([_name(c) for c in (*order, *values) if c not in keys]))
    agg = F.min if smallest else F.max
    picked = df.groupBy(*keys).agg(agg(F.struct(*[F.col(c) for c in fields])).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in fields])
