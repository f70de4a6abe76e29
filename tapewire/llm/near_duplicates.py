"""Near duplicates by word shingles: SuperMinHash signatures, bands, exact checks and groups.

A document is the set of its distinct word shingles.  Two documents are linked
when the shingles they share are at least a given part of all that either has.

SuperMinHash gives each shingle a random order of the signature's slots and, at
the slot that comes n-th in it, a rank between n and n + 1.  A slot keeps the
least rank that any shingle offers.  Ranks only grow along an order, so a document
is done as soon as no slot exceeds the next rank: long ones after a few steps.
Two signatures agree in a slot with the chance of the sets' similarity, and
their agreement varies less than with independent hashes.

Six slots make a band.  Documents that share two bands are compared by their whole
sets.  A link of similarity 0.85 shares fewer than two of 32 bands in 5 of a
million cases, a closer one less often.

Shingles that no other candidate has can be part of no overlap.  The others are
counted in ``PROFILE`` classes by their hash: two sets share at most the smaller count
of each class.  These bounds spare most comparisons in a crowd of copies that were
each edited in their own way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.llm.linking import components
from tapewire.plans.storage import checkpoint

SHINGLE_WORDS = 5
# Shared shingles, as a percentage of all, from which two documents are linked.
PERCENT = 85
BANDS = 32
BAND_SLOTS = 6
SLOTS = BANDS * BAND_SLOTS
# Shingles, and documents, whose signatures are computed together.
SHINGLES_AT_ONCE = 1 << 14
DOCUMENTS_AT_ONCE = 1 << 10
# Words whose hashes a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000
# Classes of shingles that are counted for each document to bound its overlaps.
PROFILE = 64
# Comparisons for each document that are made at once; beyond, groups are merged first.
COMPARED = 1

_GOLDEN = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio
_STEP = np.uint64(_GOLDEN)
_LOW = 24  # bits of a draw that choose the slot; the others are the rank's fraction
_FRACTION = 64 - _LOW


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = hashed = xxhash.xxh64_intdigest(word)
        return hashed


_words = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers one to one (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; with fewer words, of the whole sequence."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(len(words), shingle_words)
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for i in range(width):
        shingles = _mixed(shingles * _STEP + hashes[i : i + count])
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set, a row of ``SLOTS`` ranks."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    ranks = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = ranks.reshape(-1)
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(shingles), 1))
    live = np.arange(len(shingles))
    for step in range(SLOTS):
        # The next slot of each shingle's order, by one more exchange of a random shuffle.
        draw = _mixed(shingles[live] + np.uint64((step + 1) * _GOLDEN % 2**64))
        low = draw & np.uint64((1 << _LOW) - 1)
        pick = step + (low * np.uint64(SLOTS - step) >> np.uint64(_LOW)).astype(np.int64)
        slot = order[live, pick]
        order[live, pick] = order[live, step]
        rank = np.uint64(step << _FRACTION) | (draw >> np.uint64(_LOW))
        np.minimum.at(flat, owner[live] * SLOTS + slot, rank)
        unsettled = ranks.max(1) >= np.uint64((step + 1) << _FRACTION)
        live = live[unsettled[owner[live]]]
        if not len(live):
            break
    return ranks


def _band_keys(ranks: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; it tells the band too."""
    bands = ranks.reshape(-1, BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for slot in range(BAND_SLOTS):
        keys = _mixed(keys * _STEP + bands[:, :, slot])
    return keys


def _in_parts(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The sets in order, cut so that little memory is needed: a long one comes in several pieces of its own."""
    part, size = [], 0
    for s in sets:
        if part and (size + len(s) > SHINGLES_AT_ONCE or len(part) == DOCUMENTS_AT_ONCE):
            yield part
            part, size = [], 0
        part.append(s)
        size += len(s)
    if part:
        yield part


def _part_signatures(part: list[np.ndarray]) -> np.ndarray:
    if len(part) > 1 or len(part[0]) <= SHINGLES_AT_ONCE:
        return signatures(part)
    # The signature of a union is the least of its parts' ranks.
    pieces = (part[0][i : i + SHINGLES_AT_ONCE] for i in range(0, len(part[0]), SHINGLES_AT_ONCE))
    return np.minimum.reduce([signatures([p]) for p in pieces])


def _lists(rows: list[np.ndarray] | np.ndarray) -> pa.Array:
    ends = np.cumsum([0, *(len(r) for r in rows)], dtype=np.int32)
    values = np.concatenate(rows) if len(rows) else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())


def _sketch(text: Column, shingle_words: int) -> Column:
    """``struct<digest, size, bands>``: the set's digest, its number of shingles and its band keys."""

    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), shingle_words) for t in texts]
        keys = [k for part in _in_parts(sets) for k in _band_keys(_part_signatures(part))]
        sizes = pa.array([len(s) for s in sets], pa.int64())
        return pa.StructArray.from_arrays([_digests(sets), sizes, _lists(keys)], ["digest", "size", "bands"])

    return F.arrow_udf(sketch, "struct<digest: binary, size: long, bands: array<long>>")(text.cast("binary"))


def _whole_set(text: Column, shingle_words: int) -> Column:
    """``struct<digest, shingles>``: the set's digest and its shingles."""

    def whole(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), shingle_words) for t in texts]
        return pa.StructArray.from_arrays([_digests(sets), _lists(sets)], ["digest", "shingles"])

    return F.arrow_udf(whole, "struct<digest: binary, shingles: array<long>>").asNondeterministic()(text.cast("binary"))


def _profile(shingles: Column) -> Column:
    """How many of the shingles fall into each class."""

    def count(sets: pa.Array) -> pa.Array:
        owner = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy(zero_copy_only=False))
        kind = sets.flatten().to_numpy().view(np.uint64) % np.uint64(PROFILE)
        counts = np.bincount(owner * PROFILE + kind.astype(np.int64), minlength=len(sets) * PROFILE)
        return _lists(counts.reshape(-1, PROFILE)).cast(pa.list_(pa.int32()))

    return F.arrow_udf(count, "array<int>")(shingles)


class _Comparer:
    """Compares candidate pairs by their whole sets, which it takes from the documents' texts."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, shingle_words: int, percent: int):
        self.texts, self.nodes, self.shingle_words, self.percent = texts, nodes, shingle_words, percent

    def enough(self, shared: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` that share so many shingles are linked."""
        return shared.cast("long") * 100 >= (a + b - shared) * self.percent

    def may_link(self, a: Column, b: Column) -> Column:
        """Whether sets of these extents, ``struct<size, common>``, can be similar enough at all."""
        return self.enough(F.least(a["common"], b["common"]), a["size"], b["size"])

    def profiles_allow(self, a: Column, b: Column, a_size: Column, b_size: Column) -> Column:
        """The same by their profiles, which tells more and takes longer."""
        most = F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
        return self.enough(most, a_size, b_size)

    def limit(self) -> None:
        """Store ``limits(node, extent, profile)`` of the sets that can be similar enough to any other.

        ``common`` counts a set's shingles that another stored set has too.
        """
        each = self.sets.select("node", F.explode("shingles").alias("shingle"))
        own = each.groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("sets")).where("sets = 1")
        owned = own.groupBy("node").agg(F.collect_list("shingle").alias("own"))
        common = F.when(F.col("own").isNull(), F.col("shingles")).otherwise(F.array_except("shingles", "own"))
        split = self.sets.join(owned, "node", "left").select("node", F.size("shingles").cast("long").alias("size"), common.alias("common"))
        extent = F.struct("size", F.size("common").cast("long").alias("common")).alias("extent")
        able = split.where(self.enough(F.size("common"), F.size("common"), F.col("size")))
        self.limits = checkpoint(able.select("node", extent, _profile(F.col("common")).alias("profile")))

    def read_sets(self, candidates: DataFrame) -> None:
        """Store the whole sets of ``candidates(node)``, all that will be compared."""
        wanted = checkpoint(self.nodes.join(candidates, "node", "left_semi").select("node", "digest", "text_key"))
        keys = wanted.select("text_key").distinct()
        rows = self.texts.join(keys, F.xxhash64("text") == F.col("text_key"), "left_semi").dropDuplicates(["text"])
        found = rows.select(_whole_set(F.col("text"), self.shingle_words).alias("_s")).select("_s.*").dropDuplicates(["digest"])
        self.sets = checkpoint(found.join(wanted, "digest").select("node", "shingles"))
        self.limit()

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs(a, b)`` (distinct) that are similar enough."""
        both = (
            pairs.join(self.sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(self.sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
        )
        return checkpoint(both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * self.percent).select("a", "b"))


def _merged(groups: DataFrame | None, found: DataFrame) -> DataFrame | None:
    """``groups(node, root)`` after the links ``found(a, b)``."""
    if found.isEmpty():
        return groups
    # A group's links to its root say as much as all links that made it.
    return components(found if groups is None else found.union(groups.where("node != root")))


def similar_groups(nodes: DataFrame, comparer: _Comparer, compared: int = COMPARED) -> DataFrame:
    """``node, root`` for every set in ``nodes(node, bands)`` that is linked with another.

    Sets that share a band's key make a bucket.  Where the buckets are large, each
    set is first compared with one leader of its buckets, and linked sets become a
    group.  This merges dense crowds without comparing all their pairs.  In the
    end, every two sets of a bucket that are still in different groups are compared.
    """
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    shared = checkpoint(keyed.join(keyed.groupBy("key").count().where("count > 1"), "key"))
    comparer.read_sets(shared.select("node").distinct())
    # The more company a set has in its buckets, the nearer it is to the middle of a crowd.
    weights = shared.groupBy("node").agg(F.sum("count").alias("weight"))
    members = checkpoint(shared.drop("count").join(weights.join(comparer.limits.drop("profile"), "node"), "node"))
    count = nodes.count()
    groups = before = None
    while True:
        marked = members.withColumn("root", F.col("node"))
        if groups is not None:
            marked = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        leader = F.max(F.struct("weight", "node", "extent", "root")).alias("leader")
        parts = marked.groupBy("key", "root").agg(F.count("*").alias("rows"), leader)
        totals = [F.sum("rows").alias("all"), F.max(F.struct("rows", "root")).alias("top"), F.max("leader").alias("leader")]
        buckets = checkpoint(parts.groupBy("key").agg(*totals).where(F.col("all") > F.col("top.rows")))
        # Buckets whose sets are all in one group need no further look.
        marked = checkpoint(marked.join(buckets.select("key"), "key", "left_semi"))
        members = marked.drop("root")
        work = buckets.agg(F.sum((F.col("all") - F.col("top.rows")) * F.col("all").cast("double"))).first()[0] or 0
        judged = marked.join(buckets.select("key", "top", "leader"), "key")
        if work <= compared * count or (before is not None and work > before / 2):
            break
        before = work
        chosen = (
            judged.where((F.col("root") != F.col("leader.root")) & comparer.may_link(F.col("extent"), F.col("leader.extent")))
            .groupBy("node")
            .agg(F.max("leader").alias("leader"))
            .select("node", F.col("leader.node").alias("leader"))
        )
        found = comparer.links(chosen.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
        groups = _merged(groups, found)
    profiles = comparer.limits.select("node", "profile")
    other = marked.join(profiles, "node").select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "extent", "root", "profile")))
    once = (F.col("other_root") == F.col("top.root")) | (F.col("node") < F.col("other_node"))
    strays = judged.where(F.col("root") != F.col("top.root")).select("key", "node", "extent", "root", "top").join(profiles, "node")
    able = comparer.may_link(F.col("extent"), F.col("other_extent")) & comparer.profiles_allow(
        F.col("profile"), F.col("other_profile"), F.col("extent.size"), F.col("other_extent.size")
    )
    rest = (
        strays.join(other, "key")
        .where((F.col("root") != F.col("other_root")) & once & able)
        .groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .count()
        .where("count > 1")
        .select("a", "b")
    )
    found = comparer.links(rest)
    groups = _merged(groups, found)
    return found.toDF("node", "root") if groups is None else groups


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    compared: int = COMPARED,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, and the row
    with that id is ``kept``.  Equal sets are compared once, however many
    documents share them.  NULL texts and texts without words have no shingles
    and are linked with nothing; a text of fewer words than a shingle counts as
    one.  Repeated rows each give a row.  Rows without an id are grouped too, and
    their id names a component only if it has no other.  An empty table gives none.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketched = texts.select("doc_id", F.xxhash64("text").alias("text_key"), _sketch(F.col("text"), shingle_words).alias("_s"))
    hashed = checkpoint(sketched.select("doc_id", "text_key", "_s.*"))
    filled = hashed.where("size > 0")
    distinct = filled.groupBy("digest").agg(F.min(F.struct("text_key", "size", "bands")).alias("_any")).select("digest", "_any.*")
    nodes = checkpoint(distinct.withColumn("node", F.monotonically_increasing_id()))
    roots = similar_groups(nodes, _Comparer(texts.select("text"), nodes, shingle_words, percent), compared)
    rooted = nodes.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    grouped = checkpoint(filled.select("doc_id", "digest", "size").join(rooted, "digest").drop("digest"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    together = grouped.join(smallest, "root").select("doc_id", "size", "component_id")
    alone = hashed.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return together.union(alone).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
