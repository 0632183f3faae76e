"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int],
                   max_chars: int = 20000, key: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """Texts and labels of at most ``per_class[label]`` documents of each class.

    The choice depends on the hash of the key alone, so it is the same on every
    run.  Documents with contradictory labels, without text, or longer than
    ``max_chars`` are not chosen, which bounds what reaches the driver.
    """
    clear = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(key).alias("k")).agg(F.min(label).alias("y"), F.max(label).alias("other"))
             .where("y = other"))
    order = F.xxhash64("k")
    # Twice as many keys as needed: some name no document, or one that is too long.
    chosen = None
    for y, n in per_class.items():
        part = clear.where(F.col("y") == y).orderBy(order, "k").limit(2 * n).select("k", "y")
        chosen = part if chosen is None else chosen.union(part)
    found = (docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
             .where(F.length("t").between(1, max_chars))
             .join(F.broadcast(chosen), "k").orderBy(order, "k", "t"))
    rows, left = [], dict(per_class)
    for r in found.collect():
        if left[r["y"]] > 0:
            left[r["y"]] -= 1
            rows.append((r["t"], r["y"]))
    return rows
