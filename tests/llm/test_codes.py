"""Vector codes against a plain computation over all codebook entries."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from vitalframe.llm.codes import code_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, parts string"


def plain_codes(rows):
    rows = [(k, [math.floor(1024 * x) for x in v], label) for k, v, label, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    first = {}
    for k, v, _ in sorted(rows, key=lambda r: r[:2]):
        first.setdefault(k, v)
    parts = np.array([v for _, v, _ in rows]).reshape(len(rows), 4, -1)
    books = np.array([first[k] for k in sorted(first)[:256]])
    books = books.reshape(len(books), 4, -1).swapaxes(0, 1).copy()
    for turn in range(5):
        far = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        index = far.argmin(2)
        if turn == 4:
            break
        for p in range(4):
            for e in set(index[:, p]):
                own = parts[index[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    errors = far.min(2).sum(1)
    by_label = Counter()
    for (_, _, label), e in zip(rows, errors, strict=True):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((k, bytes(i.astype(np.uint8)).hex(), int(e), by_label[label], digest)
                  for (k, _, label), i, e in zip(rows, index, errors, strict=True))


@pytest.mark.parametrize("n, length, step", [(700, 16, 0), (400, 8, 0.25), (3, 4, 0)])
def test_codes_match_a_plain_computation(spark, n, length, step):
    """Coarse steps give many ties."""
    values = np.random.default_rng(n).normal(0, 1, (n, length))
    values = np.round(values / step) * step if step else values
    rows = [(i * 7 % n, [float(np.float32(x)) for x in v], i % 3 or None, "x") for i, v in enumerate(values)]
    odd = [None] + [[x, *[0.0] * (length - 1)] for x in (None, math.nan, math.inf, -math.inf)]
    rows += [(n + i, v, 1, "x") for i, v in enumerate(odd)] + rows[:2] + [(rows[0][0], rows[1][1], 1, "x")]
    got = code_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == plain_codes(rows)


def test_no_vectors_and_vectors_that_cannot_be_coded(spark):
    none = spark.createDataFrame([(1, None, 1, None)], SCHEMA)
    assert code_vectors(none).count() == 0 and code_vectors(none.limit(0)).count() == 0
    for vectors in ([[0.0] * 6], [[0.0] * 4, [0.0] * 8], [[1e9] * 4]):
        rows = spark.createDataFrame([(i, v, 0, None) for i, v in enumerate(vectors)], SCHEMA)
        with pytest.raises(Exception, match="vectors|components"):
            code_vectors(rows).count()
