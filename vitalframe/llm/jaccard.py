"""Similarity join of documents on word shingles, with Bayesian pruning.

Documents with the same set of shingles are joined into one entry first, so
exact copies cost one row however many there are.  Entries that agree on a band
of MinHash values are candidates; connected candidates form a neighbourhood.
Within it, MinHash values are compared a few at a time.  A pair is dropped once
it is almost certain that its similarity stays below the threshold, and every
pair that remains is checked on the full shingle sets.

No pair is written out.  Large neighbourhoods are cut into parts, and each two
parts are compared in a task of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import Scratch

BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
#: MinHash values compared between two looks at the odds.
STEP = 25
#: Characters of text that one task compares at a time.
PART_CHARS = 2_000_000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, (2, HASHES, 1), dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive lower-case words.

    Words lie between ASCII white space.  A text of fewer words is one shingle,
    a text without words has none.
    """
    b = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    solid = np.concatenate(([False], (b != 32) & ((b < 9) | (b > 13)), [False]))
    turns = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = turns[::2], turns[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), _MIX, np.uint64))
    letters = (b[solid[1:-1]].astype(np.uint64) + np.uint64(1)) * powers[place]
    w = _scramble(np.add.reduceat(letters, np.cumsum(lengths) - lengths))
    n = max(len(w) - size + 1, 1)
    joined = np.zeros(n, np.uint64)
    for k in range(min(size, len(w))):
        joined = _scramble(joined + w[k:k + n])
    return np.unique(joined)


def minhash(items: np.ndarray) -> np.ndarray:
    """The smallest of each of ``HASHES`` hashes over a non-empty set."""
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(items), 4096):
        h = (items[None, i:i + 4096] * _FACTORS[0] + _FACTORS[1]) >> np.uint64(32)
        least = np.minimum(least, h.min(1).astype(np.uint32))
    return least


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """Matches needed after each step to stay in the race.

    With every similarity equally likely beforehand, m matches of n leave the
    similarity at ``threshold`` or above with the probability that n + 1 throws
    of that chance succeed at most m times.
    """
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _sketch(size: int):
    kind = pa.struct([("entry", pa.binary()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<entry:binary,bands:array<bigint>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                items = shingles(text.as_py(), size)
                if not len(items):
                    rows.append({"entry": None, "bands": []})
                    continue
                bands = np.arange(BANDS, dtype=np.uint64)
                for part in minhash(items).reshape(BANDS, ROWS).T.astype(np.uint64):
                    bands = _scramble(bands + part)
                rows.append({"entry": hashlib.blake2b(items.tobytes(), digest_size=16).digest(),
                             "bands": bands.view(np.int64).tolist()})
            yield pa.array(rows, kind)

    return sketch


class _Group:
    """Texts of one neighbourhood, ready to be compared."""

    def __init__(self, texts: list[str], size: int):
        sets = [shingles(t, size) for t in texts]
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.signs = np.array([minhash(s) for s in sets])
        known, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(known), bool)

    def similar(self, i: int, others: np.ndarray, needed: list[int], threshold: float) -> np.ndarray:
        """Those of ``others`` whose similarity with text ``i`` reaches the threshold."""
        matches = np.zeros(len(others), int)
        for k, least in enumerate(needed):
            at = slice(k * STEP, (k + 1) * STEP)
            matches += (self.signs[others, at] == self.signs[i, at]).sum(1)
            stay = matches >= least
            others, matches = others[stay], matches[stay]
            if not len(others):
                return others
        own = self.flat[self.starts[i]:self.starts[i] + self.sizes[i]]
        self.marked[own] = True
        if len(others) * 4 > len(self.sizes):
            shared = np.add.reduceat(self.marked[self.flat], self.starts)[others]
        else:
            shared = np.array([self.marked[self.flat[s:s + n]].sum()
                               for s, n in zip(self.starts[others], self.sizes[others], strict=True)])
        self.marked[own] = False
        return others[shared >= threshold * (self.sizes[i] + self.sizes[others] - shared) - 1e-9]


def _compare(size: int, threshold: float, tolerance: float):
    needed = fewest_matches(threshold, tolerance)

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        group, n = _Group(rows["text"].tolist(), size), len(rows)
        weight, part = rows["copies"].to_numpy(), rows["part"].to_numpy()
        whole = rows["a"].iloc[0] == rows["b"].iloc[0]
        head, links = np.arange(n), np.zeros(n, np.int64)

        def top(i: int) -> int:
            while head[i] != i:
                head[i] = head[head[i]]
                i = head[i]
            return i

        for i in range(n):
            others = np.arange(i + 1, n)
            if not whole:  # pairs inside a part belong to the task of that part alone
                others = others[part[others] != part[i]]
            for j in group.similar(i, others, needed, threshold) if len(others) else ():
                links[i] += weight[j]
                links[j] += weight[i]
                x, y = top(i), top(j)
                head[max(x, y)] = min(x, y)
        entries = rows["entry"].to_numpy()
        return pd.DataFrame({"entry": entries, "head": [entries[top(i)] for i in range(n)], "links": links})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([one(g) for _, g in rows.groupby(["hood", "a", "b"], sort=False)])

    return compare


def row_key(key: str, text: str) -> Column:
    """A number for a document row that is the same in every scan of the table."""
    return F.xxhash64(F.col(key), F.col(text))


def similarity_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                       threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document: ``key``, ``row`` (see ``row_key``), ``class``, ``class_id``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their word shingles
    is at least ``threshold``.  ``n_links`` counts a document's links to others,
    copies included.  Linked documents, also over several links, share a class,
    and ``class_id`` is its smallest key.  Documents without words have no links
    and a class of their own.  Rows without a key take part; ``class_id`` is null
    if a class has no other.
    """
    scratch = Scratch(docs.sparkSession, "similarity")
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), row_key(key, text).alias("row"))
    sketch = _sketch(size)
    rows = scratch.save(read.withColumn("s", sketch("text")).select(
        "key", "row", F.length("text").alias("chars"), "s.*"), "rows")
    entries = scratch.save(rows.where("entry is not null").groupBy("entry").agg(
        F.min(F.struct("key", "row", "bands", "chars")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("entry", "first.*", "copies"), "entries")

    # Neighbourhoods of two entries or more, cut into parts by size.
    hoods = connected_components(entries.select("entry", F.explode("bands").alias("band")), "entry", "band")
    hoods = scratch.save(hoods.join(entries.drop("bands"), "entry"), "hoods")
    sizes = hoods.groupBy(F.col("component").alias("hood")).agg(
        F.count(F.lit(1)).alias("n"), F.ceil(F.sum("chars") / PART_CHARS).cast("int").alias("parts")).where("n > 1")
    sizes = scratch.save(sizes, "sizes")
    placed = scratch.save(hoods.join(sizes, F.col("component") == F.col("hood")).select(
        "hood", "entry", "row", "copies", "parts", "chars",
        F.pmod(F.xxhash64("entry"), "parts").cast("int").alias("part")), "placed")
    bundles = max(1, -(-(placed.agg(F.sum("chars")).first()[0] or 0) // PART_CHARS))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # Texts are shuffled whatever the number of candidates, so that disk use grows in step with the input.
    tasks = (placed.hint("merge").join(read.select("row", "text"), "row").dropDuplicates(["row"]).withColumn("o", other)
             .withColumn("a", F.least("part", "o")).withColumn("b", F.greatest("part", "o"))
             .withColumn("bundle", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("hood"), F.lit(bundles)))
                         .otherwise(F.xxhash64("hood", "a", "b"))))
    found = scratch.save(
        tasks.select("bundle", "hood", "a", "b", "part", "entry", "copies", "text").groupBy("bundle").applyInPandas(
            _compare(size, threshold, tolerance), "entry binary, head binary, links long"), "found")

    joined = connected_components(found.select("entry", "head").union(found.select("head", "head")), "entry", "head")
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    named = (entries.select("entry", "key", "copies").join(joined, "entry", "left").join(links, "entry", "left")
             .withColumn("class", F.coalesce("component", "entry")))
    # Stored, so that the join can be split where very many entries share a class.
    names = scratch.save(named.groupBy("class").agg(F.min("key").alias("class_id")), "names")
    classes = scratch.save(named.join(names, "class").select(
        "entry", F.hex("class").alias("class"), "class_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    linked = rows.where("entry is not null").select("key", "row", "entry").join(classes, "entry").drop("entry")
    alone = rows.where("entry is null").select(
        "key", "row", F.concat(F.lit("row "), "row").alias("class"), F.col("key").alias("class_id"),
        F.lit(0).cast("long").alias("n_links"))
    return linked.union(alone).withColumnRenamed("key", key)


def one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents with one row left of each similarity class, all columns as they were.

    The row with the smallest key stays, and a row without key only if none has
    one.  Documents without words stay.  Of exact repeats of a row one stays.
    """
    scratch = Scratch(docs.sparkSession, "one-per-class")
    first = F.min(F.struct(F.col(key).isNull(), key, "row")).alias("first")
    kept_row = "kept_row" + "_" * max(map(len, docs.columns))  # longer than any name of the documents
    keep = scratch.save(similarity_classes(docs, key, text, **settings).groupBy("class").agg(first).select(
        F.col("first.row").alias(kept_row)), "keep")
    return docs.join(keep, row_key(key, text) == F.col(kept_row)).dropDuplicates([kept_row]).drop(kept_row)
