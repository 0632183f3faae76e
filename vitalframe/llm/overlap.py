"""Benchmark decontamination with one automaton over all benchmark windows.

Every benchmark item is cut into windows of consecutive normalised words.  All
windows go into one Aho-Corasick automaton, and each document is scanned once.
Normalising replaces bytes one for one, so hits map back to the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z; every other ASCII character that is no digit or letter becomes a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))

RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(FOLD)


def _automaton(items: list[tuple[int, str | None]], window: int) -> ahocorasick.Automaton | None:
    owners: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        w = _folded(text).split()
        for i in range(max(len(w) - window, 0) + 1 if w else 0):
            part = w[i:i + window]
            owners.setdefault(b" " + b" ".join(part) + b" ", (len(part), set()))[1].add(item)
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for phrase, owner in owners.items():
        found.add_word(phrase.decode("latin-1"), owner)
    found.make_automaton()
    return found


def _scan(text: str | None, automaton: ahocorasick.Automaton | None) -> dict:
    folded = _folded(text)
    w = folded.split()
    result = {"n_words": len(w), "n_hit": 0, "items": [], "spans": []}
    line = " " + b" ".join(w).decode("latin-1") + " "
    hits = list(automaton.iter(line)) if automaton and w else []
    if not hits:
        return result
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in hits])  # the word before the closing space
    edge = np.zeros(len(w) + 1, np.int64)
    np.add.at(edge, ends - [n for _, (n, _) in hits], 1)
    np.add.at(edge, ends, -1)
    hit = np.cumsum(edge[:-1]) > 0
    result["n_hit"] = int(hit.sum())
    result["items"] = sorted(set().union(*(items for _, (_, items) in hits)))
    # Runs of hit words, from bytes of the folded text to code points of the original.
    raw = np.frombuffer(folded, np.uint8)
    solid = np.concatenate(([0], (raw != 32).astype(np.int8), [0]))
    turns = np.flatnonzero(np.diff(solid))
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    result["spans"] = [{"start": int(points[turns[2 * a]]), "end": int(points[turns[2 * b - 1]])}
                       for a, b in zip(runs[::2], runs[1::2], strict=True)]
    return result


def fit_overlap(benchmark: DataFrame, window: int = 10, max_words: int = 2_000_000, key: str = "item_id",
                text: str = "text") -> Callable[[Column], Column]:
    """Load the benchmark; returns text -> (n_words, n_hit, items, spans).

    An item of fewer words than ``window`` is one window; items without words
    or without a key match nothing.  ``items`` lists the keys of the items found,
    ``spans`` the hit passages in code points of the original text.  Null and
    empty texts have no words.  The benchmark is sent to every task, so one of
    more than ``max_words`` words is refused; pass it in parts instead.
    """
    used = benchmark.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    size = used.agg(F.sum(F.size(F.split(text, r"[^0-9A-Za-z\x80-\x{10FFFF}]+")))).first()[0] or 0
    if size > max_words:
        raise ValueError(f"the benchmark has {size} words, more than {max_words}; pass it in parts")
    items = [(r[0], r[1]) for r in used.select(F.col(key).cast("long"), text).collect()]

    @F.arrow_udf("struct<n_words:bigint,n_hit:bigint,items:array<bigint>,spans:array<struct<start:int,end:int>>>")
    def overlap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(items, window)
        for batch in batches:
            yield pa.array([_scan(t.as_py(), automaton) for t in batch], RESULT)

    return overlap
