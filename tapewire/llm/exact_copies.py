"""Exact copies of documents, found by naming blocks of text with integers.

Each text, without its white space, is cut into blocks of a fixed length.  The
blocks are sorted and those that occur more than once are numbered, so that
equal blocks, and only they, share a number.  Adjacent numbers are then paired,
and the pairs sorted and numbered in the same way, until each document has one
number.  Two documents have the same number only if their texts are equal: no
hash decides it.  A block or pair that occurs once settles at once that its
document has no copy, so it needs no number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.plans.storage import checkpoint

WHITE_SPACE = r"[\x20\x09-\x0D]"
BLOCK_CHARS = 4096
# What tells input rows apart: id, length of the whole text, digest of the text without white space.
_ROW = ["id", "chars", "digest"]


def squeezed(text: Column) -> Column:
    """``text`` without white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _numbers(parts: DataFrame, *columns: str) -> DataFrame:
    """An integer for every value of ``columns`` that occurs more than once.

    Grouping has brought equal values together, so each task sorts and numbers its own.
    """
    repeated = parts.groupBy(*columns).agg(F.sum("copies").alias("all")).where("all > 1").drop("all")
    return checkpoint(repeated.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id()))


def exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256, chars`` for every row of ``docs``.

    Texts are equal when they are identical without white space.  Of equal texts
    the longest (in characters, white space included) stays, then the one with
    the smallest id, NULL ids last.  NULL counts as an empty text; empty texts
    equal each other.  Rows that repeat both id and text cannot be told apart:
    they count towards ``group_size`` and share one verdict.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.char_length(F.coalesce(F.col(text_column), F.lit(""))).alias("chars"),
        squeezed(F.col(text_column)).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = (
        rows.withColumn("blocks", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut))
        .withColumn("parts", F.size("blocks"))
        .select(*_ROW, F.lit(1).alias("copies"), "parts", F.posexplode("blocks").alias("at", "block"))
    )
    names = _numbers(blocks, "block")
    named = checkpoint(
        blocks.join(names, "block").groupBy(*_ROW, "parts", "at", "name").agg(F.sum("copies").alias("copies"))
    )
    longest = named.agg(F.max("parts")).first()[0] or 0
    level, whole = 0, [named.where("parts = 1").withColumn("level", F.lit(0))]
    while longest > 1:
        # A part that is missing here occurs once; its document has no copy.
        named = named.where("parts > 1")
        left, right = (F.max(F.when(F.col("at") % 2 == n, F.col("name"))) for n in (0, 1))
        pairs = (
            named.groupBy(*_ROW, "parts", "copies", F.floor(F.col("at") / 2).alias("at"))
            .agg(left.alias("left"), right.alias("right"))
            .where("left is not null and (right is not null or 2 * at + 1 = parts)")
            .withColumn("right", F.coalesce("right", F.lit(-1)))
            .withColumn("parts", F.ceil(F.col("parts") / 2))
        )
        pairs = checkpoint(pairs)
        named = checkpoint(pairs.join(_numbers(pairs, "left", "right"), ["left", "right"]).drop("left", "right"))
        level, longest = level + 1, (longest + 1) // 2
        whole.append(named.where("parts = 1").withColumn("level", F.lit(level)))
    members = reduce(DataFrame.unionByName, (w.select(*_ROW, "copies", "level", "name") for w in whole))
    order = F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("no_id"), "id")
    groups = checkpoint(
        members.groupBy("level", "name").agg(F.sum("copies").alias("group_size"), F.min(order).alias("best"))
    )
    verdicts = members.join(groups, ["level", "name"]).select(
        *(F.col(c).alias(f"of_{c}") for c in _ROW), "group_size", F.col("best.id").alias("best_id"), order.eqNullSafe(F.col("best")).alias("stays")
    )
    same_row = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("chars") == F.col("of_chars")) & (F.col("digest") == F.col("of_digest"))
    return rows.select(*_ROW).join(verdicts, same_row, "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("stays", F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "chars",
    )
