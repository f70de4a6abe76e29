"""Near copies of documents: SimHash fingerprints, searched with the pigeonring principle.

A fingerprint has one bit per position, set where over half of the document's
hashed word shingles have it set.  Two documents are linked when their
fingerprints differ in at most three bits.

The 64 bits lie on a ring of 16 segments of 4 bits.  If two fingerprints differ
in at most 3 bits in total, then from some segment on, every chain of n
consecutive segments differs in at most 3n/16 bits.  So the first 5 segments of
that chain are equal, the first 10 differ in one bit at most and the first 15 in
two.  The equal part makes the join key; the longer chains discard candidates
before the whole fingerprints are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.llm.linking import components
from tapewire.plans.storage import checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
# Hashes that are counted at a time, so that a very long text needs little memory.
HASHES_AT_ONCE = 1 << 16
# Buckets with more fingerprints than this are searched by longer keys instead.
CROWDED = 4096


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _first(segments: int) -> int:
    """Mask of so many segments from the top."""
    return ((1 << segments * SEGMENT_BITS) - 1) << (SEGMENTS - segments) * SEGMENT_BITS


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; 0 for NULL or a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        stop = min(count, at + HASHES_AT_ONCE)
        part = words[at : stop + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8", stop - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column, as a signed long."""

    def hashed(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(values, "<u8", len(texts)).view("<i8"))

    return F.arrow_udf(hashed, "long")(text.cast("binary"))


def in_hex(bits: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def _turned(bits: Column, by: Column) -> Column:
    """``bits`` rotated to the left."""
    return F.call_function("shiftleft", bits, by).bitwiseOR(F.call_function("shiftrightunsigned", bits, 64 - by))


def _ring_keys(prints: DataFrame) -> DataFrame:
    """``way, key, turned, turn``: two keys for each segment at which a chain may start.

    Of the segments 6 to 10, which differ in one bit at most, either the first
    two or the last three are equal.
    """
    chain, early = _first(5), _first(7)
    late = chain | (_first(10) & ~early)
    turned = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("turn")).select(
        "turn", _turned(F.col("print"), F.col("turn") * SEGMENT_BITS).alias("turned")
    )
    keys = F.array(
        *(
            F.struct((F.col("turn") * 2 + n).alias("way"), F.col("turned").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for n, m in enumerate((early, late))
        )
    )
    return turned.withColumn("_key", F.explode(keys)).select("_key.way", "_key.key", "turned", "turn")


def _matches(keyed: DataFrame) -> DataFrame:
    """Links between fingerprints that share a ring key and keep every chain's budget."""
    other = keyed.select("way", "key", F.col("turned").alias("other"))
    differ = F.col("turned").bitwiseXOR(F.col("other"))
    in_budget = F.bit_count(differ) <= MAX_BITS
    for segments in (15, 10, 5):
        chain = F.bit_count(differ.bitwiseAND(F.lit(_signed(_first(segments)))))
        in_budget = (chain <= segments * MAX_BITS // SEGMENTS) & in_budget
    back = 64 - F.col("turn") * SEGMENT_BITS
    return (
        keyed.alias("k")
        .join(other.alias("o"), (F.col("k.way") == F.col("o.way")) & (F.col("k.key") == F.col("o.key")) & (F.col("turned") < F.col("other")) & in_budget)
        .select(_turned(F.col("turned"), back).alias("a"), _turned(F.col("other"), back).alias("b"))
    )


def _crowd_matches(prints: DataFrame) -> DataFrame:
    """Links within crowded buckets, by keys of 13 equal segments out of 16.

    Three bits lie in three segments at most.  Fingerprints that share such a
    key differ in its 12 free bits only, so a key never holds more than 4096.
    """
    segment = (1 << SEGMENT_BITS) - 1
    masks = [
        _signed(((1 << 64) - 1) & ~sum(segment << SEGMENT_BITS * i for i in free))
        for free in combinations(range(SEGMENTS), MAX_BITS)
    ]
    keyed = prints.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("way", "mask")).select(
        "way", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print"
    )
    other = keyed.select("way", "key", F.col("print").alias("other"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_BITS
    return (
        keyed.alias("k")
        .join(other.alias("o"), (F.col("k.way") == F.col("o.way")) & (F.col("k.key") == F.col("o.key")) & (F.col("print") < F.col("other")) & near)
        .select(F.col("print").alias("a"), F.col("other").alias("b"))
    )


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``a, b`` for every two values of ``prints(print)`` (distinct) that differ in up to three bits.

    A link may be found by several keys and is then repeated.
    """
    keyed = _ring_keys(prints)
    full = checkpoint(keyed.groupBy("way", "key").count().where(F.col("count") > crowded).select("way", "key"))
    if full.isEmpty():
        return _matches(keyed)
    packed = keyed.join(full, ["way", "key"], "left_semi")
    members = packed.select(_turned(F.col("turned"), 64 - F.col("turn") * SEGMENT_BITS).alias("print")).distinct()
    return _matches(keyed.join(full, ["way", "key"], "left_anti")).union(_crowd_matches(checkpoint(members)))


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links.  Equal
    fingerprints are compared once, however many documents share them.  NULL
    texts and texts without words have fingerprint 0 and are linked like any
    other.  Repeated rows each give a row.  NULL ids are grouped too and are
    never a component's id unless it has no other.
    """
    ship_package(docs.sparkSession)
    hashed = checkpoint(
        docs.select(F.col(id_column).alias("doc_id"), simhash(F.col(text_column), shingle_words).alias("print"))
    )
    prints = checkpoint(hashed.select("print").distinct())
    roots = components(fingerprint_links(prints, crowded))
    grouped = checkpoint(
        hashed.join(roots, hashed["print"] == roots.node, "left").select(
            "doc_id", "print", F.coalesce("root", "print").alias("root")
        )
    )
    smallest = checkpoint(grouped.groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("component_id")))
    return grouped.join(smallest, grouped.root == smallest.of).select(
        "doc_id", in_hex(F.col("print")).alias("fingerprint"), "component_id"
    )
