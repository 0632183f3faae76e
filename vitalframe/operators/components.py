"""Connected components of records linked through shared keys.

Records sharing a key (an email, a name and birth date) belong to the same
component, transitively.  Links are never expanded into record pairs: every
record is linked to the smallest record of each of its keys.  Two steps then
alternate until no link changes.  The first links all larger neighbours of a
record to the smallest record around it, the second does the same for its
smaller neighbours.  Together they shorten a chain of links by a constant
factor each time, so the number of rounds grows with the logarithm of the
longest chain.

Every round's links and per-record minimums are stored before they are joined.
That keeps a lost executor from costing more than one round, and lets adaptive
execution split the join when a third of all records share one key: it only
splits joins whose sides both come straight from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, key)`` memberships -> ``(node, component)`` for every node with a key.

    ``component`` is the smallest node id in the node's component.
    """
    scratch = Scratch(memberships.sparkSession, "components")
    members = scratch.save(memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).where(
        F.col("n").isNotNull() & F.col("k").isNotNull()), "members")
    heads = scratch.save(members.groupBy("k").agg(F.min("n").alias("head")), "heads")
    links = scratch.save(
        members.join(heads, "k").where("n > head").select(F.col("n").alias("hi"), F.col("head").alias("lo"))
        .distinct(), "links-0")
    scratch.drop("heads")
    state, turn = _state(links), 0
    while state[0]:
        turn += 1
        links = _relink(scratch, links, turn)
        before, state = state, _state(links)
        scratch.drop(f"links-{turn - 1}")
        if state == before:
            break
    # Every link now leads from a record straight to the smallest of its component.
    return members.select(F.col("n").alias("hi")).distinct().join(links, "hi", "left").select(
        F.col("hi").alias(node), F.coalesce("lo", "hi").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum, to see whether a round changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())


def _relink(scratch: Scratch, links: DataFrame, turn: int) -> DataFrame:
    """One round: larger neighbours to the smallest record around, then smaller ones."""
    around = scratch.save(
        links.select(F.col("hi").alias("at"), "lo")
        .union(links.select(F.col("lo").alias("at"), "lo"))
        .groupBy("at").agg(F.min("lo").alias("least")), f"around-{turn}")
    larger = scratch.save(
        links.join(around, F.col("lo") == F.col("at"))
        .select("hi", F.col("least").alias("lo")).distinct(), f"larger-{turn}")
    below = scratch.save(larger.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("least")), f"below-{turn}")
    joined = larger.join(below, F.col("hi") == F.col("at"))
    links = scratch.save(
        joined.where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .union(below.select(F.col("at").alias("hi"), F.col("least").alias("lo"))).distinct(), f"links-{turn}")
    for name in ("around", "larger", "below"):
        scratch.drop(f"{name}-{turn}")
    return links
