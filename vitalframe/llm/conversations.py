"""Formatting logged conversations for training, one copy of each.

Chat services often log a conversation after every turn, so the log holds each
conversation many times, every snapshot a prefix of the next.  Each turn gets a
hash of all turns up to it.  A conversation whose last hash is an earlier hash
of another one is a snapshot and is left out; what remains is rendered.

Turns are hashed in blocks of consecutive turn numbers, which spreads a very
long conversation over many tasks.  Only its rendered text comes together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import Scratch

#: Turn numbers in one block.
BLOCK = 512


def _turns(log: DataFrame) -> DataFrame:
    """Turns with their number (null counts as -1) and block."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return log.where("conv_id is not null").select(
        "conv_id", turn.alias("turn"), F.floor(turn / BLOCK).alias("block"), "role", "text")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn the number and two hashes of all turns up to it; ``final`` marks the last.

    A turn's hash covers its number, role and text, and exclusive-or combines
    them, which needs no order and lets blocks be summed up apart.
    """
    shown = [F.col("turn"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    each = turns.select("conv_id", "block", "turn", F.xxhash64(*shown).alias("h"),
                        F.xxhash64(F.lit(1), *shown).alias("g")).distinct()
    sums = {"n": F.count(F.lit(1)), "h": F.bit_xor("h"), "g": F.bit_xor("g")}
    order = W.partitionBy("conv_id").orderBy("block")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    blocks = each.groupBy("conv_id", "block").agg(*[f.alias(k) for k, f in sums.items()]).select(
        "conv_id", "block", F.lead("block").over(order).isNull().alias("last_block"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
        *[F.coalesce(F.bit_xor(k).over(before), F.lit(0)).alias(f"{k}0") for k in "hg"])
    inside = W.partitionBy("conv_id", "block")
    upto = inside.orderBy("turn").rangeBetween(W.unboundedPreceding, 0)
    here = each.select("conv_id", "block", "turn", F.max("turn").over(inside).alias("end"),
                       *[f.over(upto).alias(k) for k, f in sums.items()]).distinct()
    return here.join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("n") + F.col("n0")).alias("n"), F.col("h").bitwiseXOR(F.col("h0")).alias("h"),
        F.col("g").bitwiseXOR(F.col("g0")).alias("g"),
        (F.col("last_block") & (F.col("turn") == F.col("end"))).alias("final"))


def maximal_conversations(log: DataFrame) -> DataFrame:
    """Ids of the conversations that no longer one begins with; of equal ones the smallest id."""
    hashes = Scratch(log.sparkSession, "prefixes").save(prefix_hashes(_turns(log)), "hashes")
    whole = hashes.where("final").groupBy("n", "h", "g").agg(F.min("conv_id").alias("conv_id"))
    begun = hashes.where("not final").select("n", "h", "g").distinct()
    return whole.join(begun, ["n", "h", "g"], "left_anti").select("conv_id")


def chat_markup(role: Column, text: Column) -> Column:
    """One turn between start and end marks; a missing role is ``unknown``, a missing text empty."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"),
                    F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def format_conversations(log: DataFrame, markup=chat_markup) -> DataFrame:
    """Rendered maximal conversations: ``conv_id``, ``n_turns``, ``text``.

    ``log`` has the columns conv_id, turn, role and text; others are ignored.
    Each conversation is one row, however long it is.  Repeated rows count once.
    Turns with the same number are ordered by their markup.  Rows without a
    conversation id belong to no conversation and are left out.
    """
    turns = _turns(log)
    kept = maximal_conversations(log)
    shown = F.struct("turn", markup(F.col("role"), F.col("text")).alias("line"))
    lines = F.array_sort(F.collect_set(shown))
    return turns.join(kept, "conv_id").groupBy("conv_id").agg(lines.alias("lines")).select(
        "conv_id", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
