"""SimHash groups against all pairs; texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from vitalframe.llm import simhash
from vitalframe.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(prints):
    """Position of the first entry that each one reaches over links of three bits at most."""
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    head = np.arange(len(prints))
    while True:
        new = np.where(near, head[None], len(prints)).min(1)
        if (new == head).all():
            return head
        head = new


def test_groups_match_all_pairs(spark, texts):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(300)]
    near = []
    for _ in range(60):
        copy = base[:]
        copy[rng.randrange(300)] = rng.choice(base)
        near.append(" ".join(copy[:rng.choice((300, 299, 40))]))
    rows = [(i, t, 0) for i, t in enumerate([*texts, *near, *near[:5], "One TWO", "one two", "É", "é"])]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    rows.sort()
    prints = np.array([plain_fingerprint(t) for _, t, _ in rows], np.uint64)
    head = all_pairs(prints)
    assert len(set(head)) < len(rows) - 20
    got = sorted(tuple(r) for r in near_duplicates(docs).collect())
    assert got == [(i, f"{prints[i]:016x}", head[i]) for i in range(len(rows))]


@pytest.mark.parametrize("limit", [5, 4096])
def test_long_lists_link_the_same_fingerprints(monkeypatch, limit):
    monkeypatch.setattr(simhash, "LONG_LIST", limit)
    rng = np.random.default_rng(4)
    parts = [np.unique(rng.integers(0, 1 << bits, n).astype(np.uint64) << np.uint64(9)) for bits, n in ((23, 900), (9, 100), (2, 2))]
    got = simhash._heads(np.repeat(range(3), [len(p) for p in parts]), np.concatenate(parts))
    starts = np.cumsum([0, *[len(p) for p in parts[:-1]]])
    assert (got == np.concatenate([all_pairs(p) + s for p, s in zip(parts, starts, strict=True)])).all()


def test_long_text_is_counted_whole(monkeypatch):
    text = " ".join(map(str, range(500)))
    whole = fingerprint(text.encode())
    monkeypatch.setattr(simhash, "COUNTED", 7)
    assert fingerprint(text.encode()) == whole and whole % 2**64 == plain_fingerprint(text)


def test_repeated_rows_missing_keys_and_no_rows(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("4", "4")] * 2 + [("None", "4"), ("None", "None")]
    assert near_duplicates(docs.limit(0)).count() == 0
