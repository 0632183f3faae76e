"""Byte-level BPE encoding and decoding with a published vocabulary.

New pieces of text are encoded together.  All their symbols lie in one array,
and an index maps each adjacent pair to all its positions.  The pair of lowest
rank is merged at every position at once, which adds the positions of the pairs
that arise beside it, until no pair of the vocabulary is left.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The vocabulary's own split pattern.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces whose ids a Python worker remembers at least; it drops the oldest beyond twice as many.
REMEMBERED = 300_000
#: Texts whose new pieces are encoded together.
TOGETHER = 1_000
NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """Ids, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = self._letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_id = [ids[letters[b]] for b in range(256)]
        #: First, second and joined symbol of each merge, by rank.
        self.merges = np.zeros((len(merges), 3), np.int32)
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[rank] = ids[a], ids[b], ids[a + b]
        #: Ranks of all pairs with a symbol in first or second place: the other symbols and the ranks.
        self.pairs = [self._by_symbol(place) for place in (0, 1)]
        self.n_symbols = max(*ids.values(), *self.special.values(), 0) + 1
        value = {c: b for b, c in enumerate(letters)}
        self.bytes = {i: bytes(value[c] for c in token) for token, i in ids.items() if i not in self.special.values()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}

    @staticmethod
    def _letters() -> list[str]:
        """The printable character that stands for each byte in vocabulary files."""
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        spare = iter(range(256, 512))
        return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]

    def _by_symbol(self, place: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self.merges[:, place], kind="stable")
        symbols, starts = np.unique(self.merges[order, place], return_index=True)
        return {int(s): (self.merges[ranks, 1 - place], ranks.astype(np.int32))
                for s, ranks in zip(symbols, np.split(order, starts[1:]), strict=True)}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as 32-bit numbers, all merged together through an index of pair positions."""
        if not pieces:
            return []
        raw = [p.encode("utf-8", "replace") for p in pieces]
        # Every piece ends with a mark that no pair crosses; one more stands before the first.
        ends = np.cumsum([1, *[len(r) + 1 for r in raw]])
        ids = np.full(ends[-1], -1, np.int32)
        inside = np.ones(len(ids), bool)
        inside[ends - 1] = False
        ids[inside] = np.array(self.byte_id, np.int32)[np.frombuffer(b"".join(raw), np.uint8)]
        right, left = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        rank_of = np.full(self.n_symbols + 1, NO_RANK, np.int32)  # the last entry serves the marks
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray, ranks: np.ndarray) -> None:
            """Add the pairs at some positions to the index."""
            known = ranks != NO_RANK
            if not known.any():
                return
            at, ranks = at[known], ranks[known]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, start, end in zip(ranks[[0, *cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[start:end])

        def ranks_with(symbol: int, place: int, others: np.ndarray) -> np.ndarray | None:
            """Ranks of the pairs of ``symbol``, in first or second place, with each of ``others``."""
            if symbol not in self.pairs[place]:
                return None
            partners, ranks = self.pairs[place][symbol]
            rank_of[partners] = ranks
            found = rank_of[others]
            rank_of[partners] = NO_RANK
            return found

        order = np.argsort(ids[:-1], kind="stable")
        symbols, starts = np.unique(ids[order], return_index=True)
        for symbol, at in zip(symbols.tolist(), np.split(order, starts[1:]), strict=True):
            if (ranks := ranks_with(symbol, 0, ids[at + 1])) is not None:
                index(at, ranks)
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            a, b, joined = self.merges[rank].tolist()
            second = right[at]
            here = (ids[at] == a) & (ids[second] == b)  # earlier merges may have taken one of the two
            at, second = at[here], second[here]
            if a == b and len(at) > 1:  # only such a pair can overlap itself; it is merged from the left
                numbers = np.arange(len(at))
                first = np.where(np.concatenate(([True], at[1:] != second[:-1])), numbers, 0)
                free = (numbers - np.maximum.accumulate(first)) % 2 == 0
                at, second = at[free], second[free]
            if not len(at):
                continue
            ids[at], ids[second] = joined, -2
            after = right[second]
            right[at], left[after] = after, at
            if (ranks := ranks_with(joined, 0, ids[after])) is not None:
                index(at, ranks)
            before = left[at]
            if (ranks := ranks_with(joined, 1, ids[before])) is not None:
                index(before, ranks)
        kept = ids >= 0
        cuts = (np.cumsum(kept)[ends - 1] * 4).tolist()
        data = ids[kept].tobytes()
        return [data[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]


class Encoder:
    """Encodes texts, remembering the ids of the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = {t: np.int32(i).tobytes() for t, i in vocabulary.special.items()}
        self.recent = dict(self.special)
        self.older: dict[str, bytes] = {}
        special = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self._pieces(t or "") for t in texts]
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, dict(self.special)
        missing = set().union(*split).difference(self.recent)
        new = [p for p in missing if p not in self.older]
        self.recent.update({p: self.older[p] for p in missing if p in self.older})
        self.recent.update(zip(new, self.vocabulary.encode_pieces(new), strict=True))
        return [np.frombuffer(b"".join(map(self.recent.__getitem__, pieces)), np.int32) for pieces in split]

    def _pieces(self, text: str) -> list[str]:
        if not self.marks or not self.marks.search(text):
            return PIECES.findall(text)
        return [p for part in self.marks.split(text) for p in ([part] if part in self.special else PIECES.findall(part))]


@functools.cache
def _encoder(definition: str) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    return Encoder(Vocabulary(definition))


def _encoded(encoder: Encoder, batch: pa.Array) -> pa.ListArray:
    parts = [ids for i in range(0, len(batch), TOGETHER) for ids in encoder.encode(batch[i:i + TOGETHER].to_pylist())]
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts) if parts else np.zeros(0, np.int32))


def _decoded(encoder: Encoder, batch: pa.ListArray) -> pa.Array:
    token = encoder.vocabulary.bytes.__getitem__
    ids, ends = batch.flatten().to_numpy(), np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
    return pa.array([b"".join(map(token, ids[a:b].tolist())).decode("utf-8", "replace")
                     for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(batch) else [], pa.string())


class Codec(NamedTuple):
    """Functions of a column: text -> ids, ids -> text, and text -> (ids, decoded)."""

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]
    round_trip: Callable[[Column], Column]


def bpe_codec(spark: SparkSession, vocabulary_file: str) -> Codec:
    """Encoding and decoding with a byte-level BPE file.

    Nothing is added to a text or cut from it.  Strings of special tokens become
    their ids.  Null and empty texts have no ids, and no ids decode to an empty
    text.  Bytes that are not valid UTF-8 decode to U+FFFD; unknown ids are an error.
    ``round_trip`` does both steps in one pass, to check what a vocabulary keeps.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _encoded(_encoder(definition.value), batch)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _decoded(_encoder(definition.value), batch)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = _encoded(_encoder(definition.value), batch)
            yield pa.StructArray.from_arrays([ids, _decoded(_encoder(definition.value), ids)], ["ids", "decoded"])

    return Codec(encode, decode, round_trip)
