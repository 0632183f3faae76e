"""Short codes for vectors: each of four parts is replaced by its nearest codebook entry.

Nearest entries are found exactly, with pivots (LAESA).  The distances of every
part to a few fixed pivots are computed once and stored.  Each round needs only
the distances of the codebook entries to the pivots: by the triangle inequality,
the difference of the two distances to a pivot is a lower bound for the distance
of part and entry.  Entries are tried in the order of that bound, and those
whose bound exceeds the best distance so far are never computed.

All distances that decide are sums of squared integers, so results don't depend
on the order of rows, tasks or additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Scratch

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
PIVOTS = 8
#: Entries tried between two looks at the bounds.
TRIED = 8
#: Vectors compared at a time in a task.
ROWS = 2048
#: Largest component: beyond it sums of squares could leave 64 bits.
LARGEST = 1 << 17

Codebooks = np.ndarray  # part, entry, component


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the last axes."""
    return ((a - b) ** 2).sum(-1)


def pivots_of(codebooks: Codebooks) -> np.ndarray:
    """For each part some entries far from each other: part, pivot, component."""
    chosen = []
    for entries in codebooks:
        own = [0]
        near = squares(entries, entries[0])
        while len(own) < min(PIVOTS, len(entries)):
            own.append(int(near.argmax()))
            near = np.minimum(near, squares(entries, entries[own[-1]]))
        chosen.append(entries[own])
    return np.array(chosen)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry; of equally near ones the lowest index."""
    entry_pivots = np.sqrt(squares(entries[:, None], pivots[None]))
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - entry_pivots[None, :, p]), out=bound)
    # The roots are rounded, so bounds are lowered by more than their error.
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    order = np.argsort(bound, axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), np.int64)
    rows = np.arange(len(parts))
    for start in range(0, len(entries), TRIED):
        tried = order[rows, start:start + TRIED]
        rows = rows[bound[rows, tried[:, 0]] <= best[rows]]
        if not len(rows):
            break
        tried = order[rows, start:start + TRIED]
        tried.sort(axis=1)
        found = squares(parts[rows, None], entries[tried])
        at = found.argmin(1)
        least, entry = found[np.arange(len(rows)), at], tried[np.arange(len(rows)), at]
        better = (least < best[rows]) | ((least == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = least[better], entry[better]
    return index, best


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their parts (row, part, component) and pivot distances (row, part, pivot)."""
    for batch in batches:
        for i in range(0, len(batch), ROWS):
            rows = batch.slice(i, ROWS)
            parts, far = (rows[c].flatten().to_numpy().reshape(len(rows), PARTS, -1) for c in ("parts", "to_pivots"))
            yield rows, parts.astype(np.int64), far


def _sums(codebooks: Codebooks, pivots: np.ndarray) -> Callable:
    """Number and sum of the parts nearest to each entry, one row per entry and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for _, parts, to_pivots in _blocks(batches):
            for p in range(PARTS):
                index, _ = nearest(parts[:, p], to_pivots[:, p], codebooks[p], pivots[p])
                np.add.at(totals[p], index, parts[:, p])
                counts[p] += np.bincount(index, minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"])

    return run


def _codes(codebooks: Codebooks, pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts, to_pivots in _blocks(batches):
            found = [nearest(parts[:, p], to_pivots[:, p], codebooks[p], pivots[p]) for p in range(PARTS)]
            index = np.stack([i for i, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows["key"], rows["label"], pa.array([i.tobytes().hex() for i in index], pa.string()),
                 pa.array(sum(d for _, d in found))], ["key", "label", "code", "error"])

    return run


def _pivot_distances(pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                rows = batch.slice(i, ROWS)
                parts = rows["parts"].flatten().to_numpy().astype(np.int64).reshape(len(rows), PARTS, 1, -1)
                far = np.sqrt(squares(parts, pivots[None])).reshape(len(rows), -1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(far), pa.list_(pa.float64()))],
                                                 [*rows.schema.names, "to_pivots"])

    return run


def _integers(vector: Column) -> Column:
    """Components times ``SCALE``, rounded down; null if a component is null or not finite."""
    value = vector.cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger
    whole = F.transform(value, lambda x: F.when(F.abs(x) < LARGEST, F.floor(x * SCALE).cast("int")).otherwise(
        F.raise_error(F.lit(f"components of {LARGEST} or more cannot be coded"))))
    return F.when(usable, whole)


def _first_codebooks(rows: DataFrame) -> Codebooks | None:
    """The parts of the vectors with the smallest keys; at most ``ENTRIES`` rows are read to the driver."""
    keys = [r.key for r in rows.select("key").distinct().orderBy(F.col("key").asc_nulls_last()).limit(ENTRIES).collect()]
    if not keys:
        return None
    wanted = F.lit(True) if keys[-1] is None else F.col("key") <= F.lit(keys[-1])
    first = rows.where(wanted).groupBy("key").agg(F.min("parts").alias("parts")).orderBy(F.col("key").asc_nulls_last())
    vectors = [r.parts for r in first.collect()]
    lengths = {len(v) for v in vectors}
    if len(lengths) > 1 or lengths == {0} or max(lengths) % PARTS:
        raise ValueError(f"vectors have {sorted(lengths)} components; they need one length that {PARTS} equal parts make up")
    vectors = np.array(vectors, np.int64)
    return np.ascontiguousarray(vectors.reshape(len(vectors), PARTS, -1).swapaxes(0, 1))


def _next_codebooks(measured: DataFrame, codebooks: Codebooks, pivots: np.ndarray) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down."""
    sums = measured.mapInArrow(_sums(codebooks, pivots), "part long, entry long, n long, total array<long>")
    total = F.array(*[F.sum(F.col("total")[i]) for i in range(codebooks.shape[2])])
    codebooks = codebooks.copy()
    for r in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        codebooks[r.part, r.entry] = np.array(r.total) // r.n
    return codebooks


def code_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``key``, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    ``code`` has two hex digits for each part, the index of its codebook entry.
    ``error`` is the squared distance between vector and code, and
    ``label_error`` its sum over all vectors of the same label, null included.

    Vectors that are null or hold a null or non-finite component are left out.
    Codebooks start with the vectors of the smallest keys; where a key repeats,
    with its smallest vector.  With fewer keys than entries they are shorter.
    Repeated rows count each.  Vectors of different lengths, of a length that
    cannot be cut into four, or with components of ``LARGEST`` or more are an error.
    """
    scratch = Scratch(vectors.sparkSession, "codes")
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), _integers(F.col(vector)).alias("parts"))
    rows = rows.where("parts is not null")
    codebooks = _first_codebooks(rows)
    if codebooks is None:
        return rows.select(F.col("key").alias(key), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    pivots = pivots_of(codebooks)
    length = F.assert_true(F.size("parts") == codebooks.shape[0] * codebooks.shape[2], "vectors differ in length")
    measured = scratch.save(rows.where(length.isNull()).mapInArrow(
        _pivot_distances(pivots), T.StructType([*rows.schema.fields]).add("to_pivots", T.ArrayType(T.DoubleType()))), "measured")
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(measured, codebooks, pivots)
    kind = measured.schema
    coded = scratch.save(measured.mapInArrow(
        _codes(codebooks, pivots),
        T.StructType([kind["key"], kind["label"]]).add("code", "string").add("error", "long")), "coded")
    # Stored, so that the join can be split where very many vectors share a label.
    sums = scratch.save(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "sums")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
