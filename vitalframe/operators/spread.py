"""Dealing rows out so that tasks stay small, also when some keys hold very many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 16
#: Rows that one task should sort or compare with each other: 100 to 250 MB of memory.
TASK_ROWS = 1_000_000


def tasks_for(rows: int) -> int:
    """Number of partitions to deal ``rows`` out to, so that the memory of a task stays the same as they grow."""
    return max(1, -(-rows // TASK_ROWS))


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, spread_by: Sequence[str], how: str = "inner",
                slots: int = SLOTS) -> DataFrame:
    """Join ``rows`` to ``per_key``, which has at most one row per ``key``.

    Rows of one key are dealt over ``slots`` by a hash of ``spread_by``, and the
    one-row side is repeated for each slot, so a key that holds a third of all
    rows does not end up in one task.  An aggregation by ``key`` afterwards
    combines each slot before its own shuffle.
    """
    copies = per_key.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    slot = F.pmod(F.xxhash64(*spread_by), F.lit(slots)).cast("int")
    return rows.withColumn("_slot", slot).join(copies, [key, "_slot"], how).drop("_slot")
