"""Quality rules: text statistics and a likelihood ratio against trusted text.

Words and word pairs are hashed into bins.  Two multinomials over the bins are
counted, one from trusted documents and one from the whole corpus.  A document's
score is the mean log-likelihood ratio of its n-grams: dividing by their number
keeps long and short texts comparable.

The bins grow with the square root of the corpus, so that n-grams of poor texts
do not drown among ordinary ones, while the table of ratios stays small beside
the texts.  How far scores spread depends on the corpus, so the threshold comes
from the scores of the trusted documents themselves.  Nothing is drawn at random:
the same tables always give the same verdicts.  Everything runs on built-in
functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .words import bind, words

#: Standard deviations below the mean score of trusted documents at which a document is dropped.
DEVIATIONS = 4.0
SYMBOLS = "#*$%&|<>"


def _bin(key: Column, bins: int) -> Column:
    return F.pmod(key, F.lit(bins)).cast("int")


def bins_for(corpus: DataFrame, text: str = "text") -> int:
    """Number of bins for a corpus: the power of two from twice the root of its characters on."""
    chars = corpus.agg(F.sum(F.length(text).cast("long"))).first()[0] or 1
    return 1 << (round(2 * chars ** 0.5) - 1).bit_length()


def _with_ngrams(docs: DataFrame) -> DataFrame:
    """Add hashes of all words and of all word pairs of the column ``w``."""
    hashed = docs.withColumn("one", F.transform("w", lambda x: F.xxhash64(x)))
    firsts = F.slice("one", 1, F.greatest(F.size("one") - 1, F.lit(0)))
    return hashed.withColumn("two", F.transform(firsts, lambda x, i: F.xxhash64(x, F.get("one", i + 1))))


def _bin_counts(texts: DataFrame, text: str, bins: int) -> DataFrame:
    """N-grams per bin over all rows: ``bin``, ``n``."""
    each = texts.select(words(F.col(text)).alias("w")).select("w", F.posexplode("w").alias("i", "word"))
    one, after = F.xxhash64("word"), F.get("w", F.col("i") + 1)
    pairs = F.when(after.isNotNull(), _bin(F.xxhash64(one, F.xxhash64(after)), bins))
    found = each.select(F.explode(F.array(_bin(one, bins), pairs)).alias("bin"))
    return found.where("bin is not null").groupBy("bin").agg(F.count(F.lit(1)).alias("n"))


def fit_likelihood_ratio(trusted: DataFrame, corpus: DataFrame, text: str = "text") -> Callable[..., Column]:
    """Count both multinomials; returns a function from arrays of n-gram hashes to their mean log ratio.

    Each bin gets one extra count on both sides, so a bin that one side lacks
    stays finite.  No n-grams score 0, as does every text when both sides are empty.
    """
    spark, bins = corpus.sparkSession, bins_for(corpus, text)
    none = F.lit(0).cast("long")
    counts = (spark.range(bins).select(F.col("id").cast("int").alias("bin"), none.alias("good"), none.alias("raw"))
              .union(_bin_counts(trusted, text, bins).select("bin", "n", none))
              .union(_bin_counts(corpus, text, bins).select("bin", none, "n"))
              .groupBy("bin").agg(F.sum("good").alias("good"), F.sum("raw").alias("raw")))
    # One text of about ten characters a bin reaches the driver and becomes part of the plan.
    ratio = F.log1p("good") - F.log1p("raw")
    table, good, raw = counts.agg(
        F.array_sort(F.collect_list(F.struct("bin", F.round(ratio, 6).alias("ratio")))).alias("ordered"),
        F.sum("good").alias("good"), F.sum("raw").alias("raw"),
    ).select(F.array_join(F.col("ordered.ratio").cast("array<string>"), ","), "good", "raw").first()
    ratios = F.split(F.lit(table), ",").cast("array<double>")
    scale = math.log((raw + bins) / (good + bins))

    def score(*ngrams: Column) -> Column:
        total = sum(F.aggregate(x, F.lit(0.0), lambda a, key: a + F.get(ratios, _bin(key, bins))) for x in ngrams)
        n = sum(F.size(x) for x in ngrams)
        return F.when(n > 0, total / n + scale).otherwise(0.0)

    return score


def repeated_words(one: Column, two: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""
    window = 5

    def covered(keys: Column) -> Column:
        def at(ordered: Column) -> Column:
            def is_repeated(x: Column, i: Column) -> Column:
                return ((x["key"] == F.get(ordered, i - 1)["key"]) | (x["key"] == F.get(ordered, i + 1)["key"]))

            starts = F.array_sort(F.transform(
                F.filter(ordered, lambda x, i: F.coalesce(is_repeated(x, i), F.lit(False))), lambda x: x["at"]))
            # Each window adds the words up to the start of the next one, the last adds all of its own.
            return bind(starts, lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
                F.lit(0), lambda a, x: a + x))

        repeats = bind(F.array_sort(F.transform(
            keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))), at)
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(repeats)

    starts = F.slice(two, 1, F.size(one) - window + 1)
    return F.when(F.size(one) < window, F.lit(0)).otherwise(bind(F.transform(
        starts, lambda pair, i: F.xxhash64(pair, F.get(two, i + 2), F.get(one, i + 4))), covered))


def text_statistics(text: Column, w: Column, one: Column, two: Column) -> dict[str, Column]:
    """Counts that the fixed rules use, from a text, its words and their n-gram hashes; 0 for a null or empty text."""
    known = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(known, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(one).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(known, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(one, two).cast("long"),
    }


def quality_rules(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
                  deviations: float = DEVIATIONS) -> DataFrame:
    """One row per document with its statistics, log ratio and verdict.

    ``trusted`` names the documents to trust by their ``key``.
    ``base_failed``: fewer than 10 words, or more than a fifth of them in
    repeated windows.  ``kept``: passes those rules, and its mean log ratio lies
    at most ``deviations`` standard deviations below the mean of the trusted
    documents that pass them.  Null and empty texts fail.  If no trusted document
    passes, the ratio decides nothing.
    """
    keys = trusted.select(key)
    ratio = fit_likelihood_ratio(docs.select(key, text).join(keys, key, "left_semi"), docs, text)
    split = docs.select(F.col(key), F.col(text).alias("text"), words(F.col(text)).alias("w"))
    one, two = F.col("one"), F.col("two")
    rows = _with_ngrams(split).select(
        key, *[c.alias(n) for n, c in text_statistics(F.col("text"), F.col("w"), one, two).items()], ratio(one, two).alias("log_ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = Scratch(docs.sparkSession, "rules").save(rows.withColumn("base_failed", failed), "rows")
    mean, spread = rows.where("not base_failed").join(keys, key, "left_semi").agg(
        F.avg("log_ratio"), F.stddev_pop("log_ratio")).first()
    # The last term covers rounding where all trusted documents score the same.
    least = float("-inf") if mean is None else mean - deviations * spread - 1e-9
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least))
