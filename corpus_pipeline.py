"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored and read again as the next stage's documents.  All but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm import exact_copies, jobs, mixing, near_copies, packing, quality
from tapewire.plans.storage import store


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Rows that repeat an id share the best score."""
    labels = jobs.table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.quality_scores(docs, labels, jobs.held_out(F.col("doc_id")))
    bad = scored.groupBy("doc_id").agg(F.max("score").alias("score")).where(F.col("score") < jobs.GOOD_SCORE)
    bad = bad.select(F.col("doc_id").alias("_id"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts.  Rows that repeat a kept id and text count once."""
    found = exact_copies.exact_copies(docs)
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), "chars", "text_sha256")
    text = F.coalesce(docs["text"], F.lit(""))
    same = (
        docs["doc_id"].eqNullSafe(gone["_id"])
        & (F.char_length(text) == gone["chars"])
        & (F.sha2(exact_copies.squeezed(docs["text"]), 256) == gone["text_sha256"])
    )
    return docs.join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.  Rows without an id stay.

    Rows that share an id are told apart by their fingerprints.
    """
    found = near_copies.near_copies(docs)
    gone = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id"), "fingerprint")
    bits = near_copies.simhash(F.col("text"), near_copies.SHINGLE_WORDS)
    printed = docs.withColumn("_print", near_copies.in_hex(bits))
    same = (F.col("doc_id") == F.col("_id")) & (F.col("_print") == F.col("fingerprint"))
    return printed.join(gone, same, "left_anti").drop("_print")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their weights.  Rows that repeat an id are taken equally often."""
    sized = mixing.word_counts(docs)
    mixed = mixing.mix_sources(sized, mixing.cycled_weights(sized))
    taken = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    joined = docs.join(taken.where("_copies > 0"), docs["doc_id"].eqNullSafe(taken["_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
