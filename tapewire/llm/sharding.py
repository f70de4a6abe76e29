"""Dealing documents out to shards of nearly equal bytes, equal texts together.

Karmarkar-Karp differencing: every group of equal texts starts as a partition of
its own, with all its bytes in one part and none in the others.  The two partial
partitions whose parts differ most are combined again and again, the largest
part of one with the smallest of the other, so that differences cancel out.

Groups are combined in bundles of bounded size.  Each bundle gives one partial
partition, and these are combined in the same way until one is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.llm.numbering import numbered
from tapewire.plans.storage import checkpoint

BUNDLE = 4096


def difference(partitions: Sequence[Sequence[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions: the final part of each one's parts, and the final sums."""
    parts = len(partitions[0])
    # Each node: sums in descending order, and where each came from as (left part, right part).
    nodes: list[tuple] = []
    heap: list[tuple[int, int]] = []
    sums: list[list[int]] = []

    def add(own: list[int], origin: tuple) -> None:
        heapq.heappush(heap, (own[-1] - own[0], len(nodes)))
        nodes.append(origin)
        sums.append(own)

    for p in partitions:
        order = sorted(range(parts), key=lambda i: -p[i])
        add([p[i] for i in order], (order,))
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sorted(((x + y, i, parts - 1 - i) for i, (x, y) in enumerate(zip(sums[a], reversed(sums[b])))), reverse=True)
        sums[a] = sums[b] = []
        add([s for s, _, _ in both], (a, b, [i for _, i, _ in both], [j for _, _, j in both]))
    places: list = [None] * len(nodes)
    places[-1] = list(range(parts))
    final: list = [None] * len(partitions)
    for n in range(len(nodes) - 1, -1, -1):
        own = places[n]
        if n < len(partitions):
            final[n] = [0] * parts
            for position, part in enumerate(nodes[n][0]):
                final[n][part] = own[position]
        else:
            a, b, left, right = nodes[n]
            places[a], places[b] = [0] * parts, [0] * parts
            for position in range(parts):
                places[a][left[position]] = own[position]
                places[b][right[position]] = own[position]
        places[n] = None
    return final, sums[-1]


def _combine(bundle: pd.DataFrame) -> pd.DataFrame:
    bundle = bundle.sort_values("member", ignore_index=True)
    places, total = difference([[int(x) for x in s] for s in bundle["sums"]])
    return pd.DataFrame(
        {"member": bundle["member"], "bundle": bundle["bundle"], "places": places, "total": [total] + [None] * (len(bundle) - 1)}
    )


def balanced_parts(groups: DataFrame, parts: int, bundle: int = BUNDLE) -> DataFrame:
    """``member, part`` for ``groups(member string, size long)``, with nearly equal sums of sizes.

    ``member`` must be distinct and not NULL.
    """
    ship_package(groups.sparkSession)
    first = F.concat(F.array(F.col("size").cast("long")), F.array_repeat(F.lit(0).cast("long"), parts - 1))
    level = groups.select("member", first.alias("sums"))
    found = None
    while True:
        count = level.count()
        bundles = -(-count // bundle)
        out = checkpoint(
            level.withColumn("bundle", F.pmod(F.xxhash64("member"), F.lit(max(1, bundles))).cast("string"))
            .groupBy("bundle")
            .applyInPandas(_combine, "member string, bundle string, places array<int>, total array<long>")
        )
        if found is None:
            found = out.select("member", F.col("places")[0].alias("part"), "bundle")
        else:
            above = out.select(F.col("member").alias("of"), "places", F.col("bundle").alias("next"))
            found = found.join(above, found.bundle == above.of).select(
                "member", F.col("places")[F.col("part")].alias("part"), F.col("next").alias("bundle")
            )
        if bundles <= 1:
            return found.select("member", "part")
        level = out.where("total is not null").select(F.col("bundle").alias("member"), F.col("total").alias("sums"))


def shard_documents(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; NULL texts count one and have no
    checksum.  Equal texts share a shard, NULL texts too.  ``slot`` numbers the
    rows of a shard from 0 without gaps.  Repeated rows have a slot each.
    """
    text = F.col(text_column)
    rows = checkpoint(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.coalesce(F.sha2(text.cast("binary"), 256), F.lit("")).alias("member"),
        )
    )
    groups = checkpoint(rows.groupBy("member").agg(F.sum("size").alias("size")))
    parts = balanced_parts(groups, shards).select(F.col("member").alias("of"), F.col("part").alias("shard"))
    placed = checkpoint(rows.join(checkpoint(parts), F.col("member") == F.col("of")).drop("of", "member"))
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
