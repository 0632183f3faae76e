"""Removing passages that repeat across documents, by runs of sentences and of words.

At every sentence a run begins: it takes in the next sentences until it has at
least ``min_sentences`` of them and ``min_words`` words.  Where it ends depends
only on its own text, so the same passage gives the same runs in any document.
Passages that start or end inside a sentence, or have no sentence ends, are found
by runs of a fixed number of words.  These begin at the word with the smallest
hash of every ``STEP`` words, so that each passage of ``passage_words`` words
holds a whole run wherever it starts.

Runs are hashed and joined over the whole corpus.  The first document in key
order keeps a repeated run, and all others lose the words it covers.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch

#: A sentence ends after its closing marks and the white space behind them, or with its line.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|$)\s*|\n\s*|[.!?]+|$)")
#: A word with the white space behind it, and before it at the start of a text.
WORD = re.compile(r"\s*\S+\s*")
#: Among so many words one begins a run; up to ``STEP - 1`` words at either end of a passage lie outside its runs.
STEP = 8


def split_sentences(text: str) -> list[str]:
    """Sentences with all that follows them; joined, they give the text again."""
    return [s for s in SENTENCE.findall(text) if s]


@functools.cache
def _factors(size: int) -> np.ndarray:
    """Odd numbers that weigh the words of a run by their place."""
    return np.random.default_rng(0).integers(-2**62, 2**62, size) * 2 + 1


def _starts(hashes: np.ndarray) -> np.ndarray:
    """Places that hold the smallest hash of any ``STEP`` words in a row around them."""
    low, edge = hashes, np.zeros(STEP - 1, np.uint64)
    for half in (1, 2, 4):
        low = np.minimum(low[half:], low[:-half])
    high = np.concatenate((edge, low, edge))
    for half in (1, 2, 4):
        high = np.maximum(high[half:], high[:-half])
    return np.flatnonzero(high == hashes)


def sentence_runs(sentences: list[list[str]], min_sentences: int, min_words: int) -> list[tuple[int, int, int]]:
    """(hash, first word, number of words) of every run of sentences."""
    found, end, words, solid, at = [], 0, 0, 0, 0
    for i, own in enumerate(sentences):
        while end < len(sentences) and (solid < min_sentences or words < min_words):
            words += len(sentences[end])
            solid += bool(sentences[end])
            end += 1
        if solid < min_sentences or words < min_words:
            break
        if own:
            joined = " ".join([w for s in sentences[i:end] for w in s])
            found.append((xxhash.xxh3_64_intdigest(joined.encode("utf-8", "replace")) - 2**63, at, words))
        at += len(own)
        words -= len(own)
        solid -= bool(own)
    return found


def word_runs(words: list[str], passage_words: int) -> list[tuple[int, int, int]]:
    """(hash, first word, number of words) of every run of words.

    Equal runs that overlap, as in a text that says one word over and over, are one long occurrence.
    """
    size = passage_words - STEP + 1
    if len(words) < passage_words:
        return []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    starts = _starts(hashes[:len(words) - size + 1])
    sums = np.correlate(hashes.view(np.int64), _factors(size), "valid")[starts]
    found, last = [], {}
    for run, at in zip(sums.tolist(), starts.tolist(), strict=True):
        i = last.get(run)
        if i is not None and at < found[i][1] + found[i][2]:
            found[i] = (run, found[i][1], at + size - found[i][1])
        else:
            last[run] = len(found)
            found.append((run, at, size))
    return found


def runs(text: str | None, min_sentences: int, min_words: int, passage_words: int) -> list[tuple[int, int, int]]:
    """(hash, first word, number of words) of every run; white space and case don't count."""
    sentences = [s.lower().split() for s in split_sentences(text or "")]
    return sentence_runs(sentences, min_sentences, min_words) + word_runs(
        [w for s in sentences for w in s], passage_words)


def without_words(text: str, gone: set[int]) -> tuple[str, int]:
    """The text without the words at these places, and the number of sentences that lose any."""
    out, at, cut = [], 0, 0
    for sentence in split_sentences(text):
        pieces = WORD.findall(sentence)
        left = [w for i, w in enumerate(pieces, at) if i not in gone]
        out += left if pieces else [sentence]
        cut += len(left) < len(pieces)
        at += len(pieces)
    return "".join(out), cut


def _run_column(min_sentences: int, min_words: int, passage_words: int):
    @F.arrow_udf("array<struct<run:bigint,at:int,n:int>>")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, ends = [], [0]
            for t in batch:
                found += runs(t.as_py(), min_sentences, min_words, passage_words)
                ends.append(len(found))
            fields = zip(*found, strict=True) if found else ((), (), ())
            parts = [pa.array(x, kind) for x, kind in zip(fields, (pa.int64(), pa.int32(), pa.int32()), strict=True)]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["run", "at", "n"]))

    return column


def _cut_column():
    kind = pa.struct([("text", pa.string()), ("removed", pa.int32())])

    @F.arrow_udf("struct<text:string,removed:int>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:
            out = []
            for text, cut in zip(texts, cuts, strict=True):
                text, cut = text.as_py(), cut.as_py()
                gone = {i for c in cut or () for i in range(c["at"], c["at"] + c["n"])}
                text, removed = without_words(text, gone) if gone else (text, 0)
                out.append({"text": text, "removed": removed})
            yield pa.array(out, kind)

    return without


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_sentences: int = 2,
                             min_words: int = 20, passage_words: int = 50) -> DataFrame:
    """One row per document: ``key``, the text without repeated passages, and ``removed`` sentences, whole or in part.

    The first occurrence of a run, by key and then by place, stays, within one
    document too.  Rows without a key come first.  A null text stays null.  Rows
    that agree in key and text count as one document, so a repeated row loses
    nothing to its copy.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.xxhash64(F.col(key), F.col(text)).alias("row"))
    found = read.select("key", "row", F.explode(_run_column(min_sentences, min_words, passage_words)("text")).alias("r")).select(
        "key", "row", "r.*")
    place = F.struct("key", "row", "at")
    repeated = scratch.save(found.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                            .where("first != last").select("run", "first"), "repeated")
    # Merge joins at every size: disk use then grows in step with the input.
    cuts = scratch.save(found.join(repeated.hint("merge"), "run").where(~place.eqNullSafe(F.col("first"))).groupBy("row").agg(
        F.collect_set(F.struct("at", "n")).alias("cuts")), "cuts")
    return read.join(cuts.hint("merge"), "row", "left").withColumn("t", _cut_column()("text", "cuts")).select(
        F.col("key").alias(key), F.col("t.text").alias("text"), F.col("t.removed").alias("removed"))
