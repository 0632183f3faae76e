"""Lifetime "ever" flags, aggregated per parent before joining upward.

Readings are reduced to one row per checkup before they meet the checkup table,
so the join input shrinks from readings to checkups and a checkup carrying a
large share of all readings cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (NULL conditions give 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flags_per_key(df: DataFrame, key: str, flags: dict[str, Column]) -> DataFrame:
    """One row per key with each flag 1 if any row satisfies it."""
    return df.groupBy(key).agg(*[F.max(as_flag(c)).alias(n) for n, c in flags.items()])


def flags_per_parent(children_flags: DataFrame, parents: DataFrame, child_key: str,
                     parent_key: str, names: list[str]) -> DataFrame:
    """Lift per-child flags to parents; parents without children get 0.

    ``parents`` maps ``child_key`` to ``parent_key`` (a checkup to its patient);
    every parent key value present there gets a row, NULL included.
    """
    joined = parents.select(child_key, parent_key).join(children_flags, child_key, "left")
    return joined.groupBy(parent_key).agg(
        *[F.coalesce(F.max(n), F.lit(0)).cast("int").alias(n) for n in names])
