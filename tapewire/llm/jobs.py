"""Corpus jobs over a folder of tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.llm import exact_copies as copies
from tapewire.llm import (
    conversation_repair,
    mixing,
    near_copies,
    near_duplicates,
    packing,
    periodic_runs,
    quality,
    sharding,
    url_filter,
    vector_search,
)

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Embedding components are searched as whole numbers of 1/64.
VECTOR_SCALE = 64
GOOD_SCORE = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """Tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels only test the quality classifier: a quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal texts, to keep one of each."""
    return near_copies.near_copies(table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt out to 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each crawled page, by rules and by the words in its URL."""
    pages = table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.word_counts(pages, "html"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that sources weigh 1, 2, 3, 1, ... in the mix."""
    sized = mixing.word_counts(table(spark, data_dir, "documents"))
    mixed = mixing.mix_sources(sized, mixing.cycled_weights(sized))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from ``labels``."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.quality_scores(table(spark, data_dir, "documents"), labels, held_out(F.col("doc_id")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = table(spark, data_dir, "embeddings").where(vector_search.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return vector_search.top_matches(vectors, vectors.where(F.col("id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return packing.pack_documents(table(spark, data_dir, "documents"), default_tokenizer())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return copies.exact_copies(table(spark, data_dir, "documents"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles, and which one of each stays."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def conversation_reports(conversations: DataFrame) -> DataFrame:
    """The report on each conversation's repair, with a digest of the repaired conversation.

    The digest is SHA-256 of its turns as lines ``role:text``, taken as they pass.
    """
    repaired = conversation_repair.repair_conversations(conversations)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = hashlib.sha256()
        for batch in batches:
            ends, digests = [], []
            columns = (batch.column(c).to_pylist() for c in ("place", "role", "text"))
            for at, (place, role, text) in enumerate(zip(*columns)):
                if place is None:  # the report, a conversation's last row
                    ends.append(at)
                    digests.append(seen.hexdigest())
                    seen = hashlib.sha256()
                else:
                    seen.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            reports = batch.select(["conv_id", "report"]).take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*reports.columns, pa.array(digests, pa.string())], names=["conv_id", "report", "repaired_sha256"])

    kept = repaired.select("conv_id", "report").schema.add("repaired_sha256", "string")
    return repaired.mapInArrow(digest, kept).select("conv_id", "report.*", "repaired_sha256")


def run_reports(docs: DataFrame) -> DataFrame:
    """The strongest run of repeated words in each document, and digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    # Runs come by start and period, so the first of the highest exponent is the one to report.
    first = F.lit(None).cast(periodic_runs.RUN)
    higher = F.reduce(
        "runs", first, lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        higher.alias("_best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "_best.*",
        F.floor(F.col("_best.length") * 1000 / F.col("_best.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
