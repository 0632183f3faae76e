"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents left by the stage before it and the
folder with the other tables, and returns the documents it keeps.  ``run``
stores every stage's result in the shared checkpoint folder before the next one
starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.bpe import bpe_codec
from vitalframe.llm.jaccard import one_per_class
from vitalframe.llm.neighbours import fit_neighbour_vote
from vitalframe.llm.overlap import fit_overlap
from vitalframe.llm.queries import table
from vitalframe.llm.secrets import redact, secret_spans
from vitalframe.session import Scratch

#: Quality score below which a document is rejected.
MIN_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose nearest labelled neighbours are of low quality, and empty ones."""
    score = fit_neighbour_vote(docs, table(spark, sf_dir, "labels"))
    return docs.where(score(F.col("text")) >= MIN_QUALITY)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    overlap = fit_overlap(table(spark, sf_dir, "benchmark"))
    return docs.where(overlap(F.col("text"))["n_hit"] == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count ``n_chars`` anew."""
    text = redact(F.col("text"), secret_spans()(F.col("text")))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's ``token_ids``; a column of that name is replaced."""
    codec = bpe_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.withColumn("token_ids", codec.encode(F.col("text")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{i}")
        if i:
            scratch.drop(f"stage-{i - 1}")
    return docs
