"""Near duplicates by SimHash, found through an inverted index of fingerprint bytes.

A text's 64-bit fingerprint takes each bit from the majority of its shingles'
hashes.  Texts are linked if their fingerprints differ in three bits at most.
Three bits touch three of the eight bytes at most, so linked fingerprints agree
in five positional bytes or more.  The index therefore has one posting list for
every choice of five positions and every value of those bytes.  Fingerprints
that reach the guaranteed count meet in one list, others never do, and those
that meet are verified bit by bit.

Equal fingerprints are one entry, so copies cost nothing, and a list cannot hold
more than the 2^24 values of its other three bytes.  Long lists are not compared
pair by pair: every entry looks up the values that are three bits or less away.
A list returns one link for each entry, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..operators.components import connected_components
from ..session import Scratch

SHINGLE, SEED, DISTANCE = 3, 42, 3
#: Bytes of which a posting list holds one value each.
SHARED = 8 - DISTANCE
#: Fingerprints in a list from which on neighbours are looked up instead of compared in pairs.
LONG_LIST = 4096
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; zero for a text without words."""
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    n = max(len(words) - SHINGLE + 1, min(len(words), 1))
    shingles = zip(*[words[k:] for k in range(SHINGLE)], strict=False) if len(words) >= SHINGLE else [words][:n]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED):
        ones += np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


@F.arrow_udf(LongType())
def _fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([fingerprint(t.as_py()) for t in batch.cast(pa.large_binary())], pa.int64())


def _settle(head: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give both ends of every link the smallest head that is reachable."""
    while True:
        low = np.minimum(head[i], head[j])
        new = head.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == head).all():
            return head
        head = new


def _heads(lists: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each entry of whole posting lists the first entry that it is linked to, over others too.

    ``lists`` numbers the lists in order; ``prints`` ascends within each.
    """
    head = np.arange(len(lists))
    starts = np.flatnonzero(np.diff(lists, prepend=-1))
    sizes = np.diff(starts, append=len(lists))
    left, links, step = np.flatnonzero(np.repeat(sizes <= LONG_LIST, sizes)), [], 0
    while len(left):
        step += 1
        left = left[left + step < len(lists)]
        left = left[lists[left + step] == lists[left]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= DISTANCE]
        links.append((near, near + step))
    if links:
        head = _settle(head, *map(np.concatenate, zip(*links, strict=True)))
    for start, size in zip(starts[sizes > LONG_LIST], sizes[sizes > LONG_LIST], strict=True):
        head[start:start + size] = start + _look_up(prints[start:start + size])
    return head


def _look_up(prints: np.ndarray) -> np.ndarray:
    """``_heads`` of one long list: each entry asks for all values within reach."""
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    bits = [np.uint64(1 << b) for b in range(64) if int(varying) >> b & 1]
    masks = [np.bitwise_or.reduce(c) for k in range(1, DISTANCE + 1) for c in combinations(bits, k)]
    head, before = np.arange(len(prints)), None
    while before is None or (head != before).any():
        before = head.copy()
        for mask in masks:
            wanted = prints ^ mask
            at = np.minimum(np.searchsorted(prints, wanted), len(prints) - 1)
            head = np.where(prints[at] == wanted, np.minimum(head, head[at]), head)
        head = head[head]
    return head


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from sorted rows of (positions, shared, print), read list by list."""

    def found(parts: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(parts, axis=1)
        change = (np.diff(rows[:2], axis=1) != 0).any(0)
        prints = rows[2].view(np.uint64)
        head = _heads(np.concatenate(([0], np.cumsum(change))), prints)
        linked = np.flatnonzero(head != np.arange(len(head)))
        return pa.RecordBatch.from_arrays([pa.array(rows[2][linked]), pa.array(rows[2][head[linked]])], ["print", "head"])

    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        if not rows.shape[1]:
            continue
        # The last list of a batch may go on in the next one.
        last = int(np.flatnonzero((rows[:2] != rows[:2, -1:]).any(0)).max(initial=-1)) + 1
        if last or (held and (held[-1][:2, -1] != rows[:2, 0]).any()):
            yield found([*held, rows[:, :last]])
            held = []
        held.append(rows[:, last:])
    if held:
        yield found(held)


def _linked_prints(prints: DataFrame) -> DataFrame:
    """One row per posting list and fingerprint that is linked there: ``print``, ``head``."""
    masks = [int.from_bytes(bytes(255 if p in kept else 0 for p in range(8)), "big", signed=True)
             for kept in combinations(range(8), SHARED)]
    shared = F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
    postings = prints.select(shared.alias("positions", "shared"), "print")
    return postings.repartition("positions", "shared").sortWithinPartitions("positions", "shared", "print").mapInArrow(
        _links, "print long, head long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits), ``component_id``.

    Texts are lower-cased (A to Z), and words lie between ASCII white space.
    Shingles are three words, repeats included; a shorter text is one shingle.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  ``component_id`` is the smallest key that a document reaches over
    links, itself included; it is null if no document there has a key.  Repeated
    rows each keep their row.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.save(docs.select(F.col(key).alias("key"), _fingerprints(F.col(text)).alias("print")), "rows")
    entries = scratch.save(rows.groupBy("print").agg(F.min("key").alias("first")), "entries")
    links = scratch.save(_linked_prints(entries.select("print")).distinct(), "links")
    joined = connected_components(links.union(links.select("head", "head")), "print", "head")
    placed = scratch.save(entries.join(joined, "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")), "placed")
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    # Stored, so that the last join can be split where very many documents share a fingerprint.
    named = scratch.save(placed.join(names, "component").select("print", "component_id"), "named")
    return rows.join(named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
