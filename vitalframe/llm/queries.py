"""Jobs over the document tables of a folder: functions of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Scratch
from . import warc
from .bpe import bpe_codec
from .codes import code_vectors
from .conversations import format_conversations
from .jaccard import similarity_classes
from .likelihood import quality_rules
from .neighbours import fit_neighbour_vote
from .overlap import fit_overlap
from .repair import repair_conversations
from .secrets import KINDS, secret_spans
from .sentences import remove_repeated_passages
from .simhash import near_duplicates
from .toxicity import fit_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, n: int) -> Column:
    """A document's fold of ``n``, from its key alone."""
    return F.crc32(F.col(key).cast("string")) % n


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules on every document, with texts labelled good as trusted target."""
    docs = table(spark, folder, "documents")
    # A merge join at every size: disk use then grows in step with the input.
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id").hint("merge")
    return quality_rules(docs, good)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of four is held out from fitting."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    score = fit_neighbour_vote(docs, labels.where(fold("doc_id", 4) != 2))
    return _scored(docs, score, F.coalesce(fold("doc_id", 4) == 2, F.lit(False)), 0.7)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold of five is held out from fitting."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    score = fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return _scored(docs, score, F.coalesce(fold("doc_id", 5) == 0, F.lit(False)), 0.5)


def _scored(docs: DataFrame, score, held_out: Column, limit: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= limit).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    overlap = fit_overlap(table(spark, folder, "benchmark"))
    found = table(spark, folder, "documents").select("doc_id", overlap(F.col("text")).alias("o"))
    items = F.array_join(F.array_sort(F.col("o.items").cast("array<string>")), ",")
    return found.select("doc_id", "o.n_words", "o.n_hit", F.size("o.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("o.n_hit") > 0).alias("contaminated"))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's capture."""
    scratch = Scratch(spark, "archive")
    archive = f"{scratch.root}/warc"
    warc.write_archives(table(spark, folder, "pages"), archive)
    # Stored, as assembling reads the records several times and the archives should be parsed once.
    records = scratch.save(warc.read_records(spark, archive, payloads=False), "records")
    captures = warc.assemble_captures(records)
    fields = F.col("metadata.fields")
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", fields["refers-to-page-id"].cast("long").alias("refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity class of every document and its number of links."""
    return similarity_classes(table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds too."""
    return remove_repeated_passages(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    round_trip = bpe_codec(spark, vocabulary_file).round_trip
    coded = table(spark, folder, "documents").select("doc_id", round_trip(F.col("text")).alias("c"))
    return coded.select(
        "doc_id", F.size("c.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("c.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", secret_spans()(F.col("text")).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("s", lambda s: s["kind"] != "novel")
    counts = [F.size(F.array_remove(F.transform("s", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("s")).alias("spans"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one contains, in chat markup."""
    return format_conversations(table(spark, folder, "conversations"))


def repair_report(log: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired turns."""
    repaired = repair_conversations(log, conversations)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group that it is linked to."""
    return near_duplicates(table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding with its error."""
    return code_vectors(table(spark, folder, "embeddings"))
