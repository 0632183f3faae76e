"""Quality classifier: a vote of the nearest labelled documents.

Texts become counts of hashed byte triples, weighted by rarity and projected on
the main directions of a labelled sample (latent semantic analysis).  The
sample's vectors are sent to every task.  Each document is compared with all of
them by cosine, block by block, and its nearest neighbours vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts

FEATURES = 4096
BLOCK = 256


def triples(text: str | None) -> np.ndarray:
    """Damped counts of the text's hashed byte triples."""
    b = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(FEATURES, np.float32)
    code = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761)
    return np.log1p(np.bincount(code >> np.uint32(20), minlength=FEATURES)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_neighbour_vote(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500,
                       dimensions: int = 64, neighbours: int = 15, **columns: str) -> Callable[[Column], Column]:
    """Fit on at most ``per_class`` labelled documents of each class; returns text -> score.

    The score, 0 to 1, is the similarity-weighted share of neighbours labelled
    1.  A text of fewer than three bytes scores 0, as nothing speaks for it.
    Without any labelled text every score is 0.
    """
    sample = labelled_texts(docs, labels, label, {0: per_class, 1: per_class}, **columns)
    y = np.array([v for _, v in sample], np.float32)
    counts = np.array([triples(t) for t, _ in sample], np.float32).reshape(len(sample), FEATURES)
    rarity = np.log((1 + len(sample)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    x = _unit(counts * rarity)
    # Main directions by subspace iteration from a fixed start.
    basis = np.random.default_rng(0).standard_normal((FEATURES, dimensions)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    known = _unit(x @ basis)

    def vote(texts: list) -> np.ndarray:
        raw = np.array([triples(t) for t in texts])
        near = _unit(_unit(raw * rarity) @ basis) @ known.T
        k = min(neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, 1), 0)
        score = (weight * y[top]).sum(1) / np.maximum(weight.sum(1), 1e-9)
        return np.where(raw.any(1), np.clip(score, 0, 1), 0).astype(np.float64)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [vote(batch[i:i + BLOCK].to_pylist()) if len(y) else np.zeros(len(batch[i:i + BLOCK]))
                     for i in range(0, len(batch), BLOCK)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score
