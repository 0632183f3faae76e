"""Toxicity classifier by compression distance.

Two zstandard dictionaries are built from labelled documents: one of word
fragments that toxic texts share and ordinary ones lack, one of the words
ordinary texts use most.  Each short window of a text is compressed with both.
A window that gets shorter with the toxic dictionary by more than a calibrated
margin marks the text.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts

FRAGMENT = 5
#: Each byte is written as three, so that lengths differ measurably on a few characters.
WIDE = np.random.default_rng(0).integers(0, 256, (256, 3), dtype=np.uint8)
#: Windows whose result a Python worker remembers.
REMEMBERED = 800_000


def _wide(window: str) -> bytes:
    return WIDE[np.frombuffer(f" {window} ".encode("utf-8", "replace"), np.uint8)].tobytes()


def _windows(text: str | None, size: int) -> list[str]:
    w = (text or "").lower().split()
    return w if size == 1 else [" ".join(w[i:i + size]) for i in range(0, len(w), size)]


def _fragments(word: str) -> list[str]:
    word = f" {word} "
    return [word[i:i + FRAGMENT] for i in range(len(word) - FRAGMENT + 1)]


def _toxic_parts(toxic: list[str], ordinary: list[str], min_share: float, min_lift: float) -> list[str]:
    """Runs of fragments that are much more frequent in toxic documents, rarest first."""
    def documents(texts: list[str]) -> Counter:
        return Counter(g for t in texts for g in {g for w in set(_windows(t, 1)) for g in _fragments(w)})

    there, elsewhere = documents(toxic), documents(ordinary)
    typical = {g for g, n in there.items() if n >= max(3, min_share * len(toxic))
               and n * (len(ordinary) + 1) >= min_lift * len(toxic) * (elsewhere[g] + 1)}
    runs: Counter = Counter()
    for word, n in Counter(w for t in toxic for w in _windows(t, 1)).items():
        run = ""
        for g in [*_fragments(word), ""]:
            if g in typical:
                run = run + g[-1] if run else g
            elif run:
                runs[run] += n
                run = ""
    return [run for run, _ in sorted(runs.items(), key=lambda x: (x[1], x[0]))]


class Distance:
    """Bytes that a window loses with the toxic dictionary instead of the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=6, strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False)
        self.toxic, self.ordinary = (self._compressor(settings, content) for content in (toxic, ordinary))
        self.known: dict[str, int] = {}

    @staticmethod
    def _compressor(settings, content: bytes) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=known)

    def most(self, windows: list[str]) -> int:
        """The largest difference of any window; 0 without windows."""
        each = set(windows)
        if len(self.known) + len(each) > REMEMBERED:
            self.known = {}
        for w in each:
            if w in self.known:
                continue
            b = _wide(w)
            self.known[w] = len(self.ordinary.compress(b)) - len(self.toxic.compress(b))
        return max(map(self.known.__getitem__, each), default=0)


@functools.lru_cache(1)
def _distance(toxic: bytes, ordinary: bytes) -> Distance:
    """One instance per Python worker, kept from task to task."""
    return Distance(toxic, ordinary)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", toxic_texts: int = 1500,
                 ordinary_texts: int = 3000, window: int = 1, min_share: float = 0.01, min_lift: float = 30.0,
                 **columns: str) -> Callable[[Column], Column]:
    """Fit on a bounded labelled sample; returns text -> score from 0 to 1.

    Two thirds of the sample make the dictionaries, the rest sets the margin
    that separates the classes best.  A score of 0.5 or more means toxic.  Null
    and empty texts score near 0.  If the labels show no typical fragment, every
    text scores 0.
    """
    sample = labelled_texts(docs, labels, label, {0: ordinary_texts, 1: toxic_texts}, **columns)
    fit = [x for i, x in enumerate(sample) if i % 3]
    toxic, ordinary = ([t for t, y in fit if y == k] for k in (1, 0))
    parts = _toxic_parts(toxic, ordinary, min_share, min_lift)
    common = Counter(w for t in ordinary for w in _windows(t, 1)).most_common(1500)
    # The most useful content goes last, where matches are cheapest.
    toxic_bytes = b"".join(WIDE[np.frombuffer(p.encode(), np.uint8)].tobytes() for p in parts[-400:])
    ordinary_bytes = b"".join(_wide(w) for w, _ in reversed(common))
    if len(toxic_bytes) < 8 or len(ordinary_bytes) < 8:
        return lambda text: F.lit(0.0)
    distance = Distance(toxic_bytes, ordinary_bytes)
    held = [(distance.most(_windows(t, window)), y) for i, (t, y) in enumerate(sample) if not i % 3]
    margin = max(range(1, 40), key=lambda m: (sum((d >= m) == y for d, y in held), m))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distance = _distance(toxic_bytes, ordinary_bytes)
        for batch in batches:
            yield pa.array([1 / (1 + math.exp(margin - 0.5 - distance.most(_windows(t.as_py(), window))))
                            for t in batch], pa.float64())

    return score
