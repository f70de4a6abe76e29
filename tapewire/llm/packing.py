"""Packing tokenized documents into training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  The
rests are a cutting-stock problem: which combinations of lengths ("patterns")
fill sequences best, and how often is each used?  Only the histogram of lengths
matters for that, so the plan has the same small size for any corpus.  Column
generation solves it: the linear program over the patterns known so far gives
every length a price, and a knapsack over the prices finds the next pattern
worth adding.  The rounded plan then tells the n-th rest of each length its
sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.llm.numbering import numbered
from tapewire.llm.tokens import token_ids
from tapewire.plans.storage import checkpoint

SEQUENCE_TOKENS = 2048
# Rests are planned by their length in units of so many tokens, rounded up.
UNIT_TOKENS = 8
END_ID = 1
# The plan is good enough when no plan could save more than this share of the sequences.
GAP = 1e-3

_PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint>>"


def pieces(text: Column, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """The pieces of a text's token ids, ``end_id`` included: full sequences, then the rest."""
    end = end_id.to_bytes(4, "little")

    def cut(value: bytes | None) -> list[dict]:
        ids = memoryview(token_ids(value, tokenizer) + end)
        total = len(ids) // 4
        return [
            {
                "start": at,
                "length": min(sequence_tokens, total - at),
                "ids_crc32": zlib.crc32(ids[4 * at : 4 * (at + sequence_tokens)]),
                "doc_tokens": total,
            }
            for at in range(0, total, sequence_tokens)
        ]

    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens")]))

    def cut_all(texts: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py()) for t in texts], kind)

    return F.arrow_udf(cut_all, _PIECES)(text.cast("binary"))


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity``: its value, and how often it holds each size."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        value[room] = value[room - 1]
        if fits:
            worth = prices[:fits] + value[room - sizes[:fits]]
            best = int(np.argmax(worth))
            if worth[best] > value[room] + 1e-12:
                value[room], chosen[room] = worth[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return float(value[capacity]), pattern


def plan_patterns(counts: dict[int, int], capacity: int, gap: float = GAP) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: how many}`` and how often to use each, for ``counts`` items of each size.

    Every item gets a place and no pattern exceeds ``capacity``.
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n > 0), dtype=np.int64)
    if not len(sizes):
        return []
    demand = np.array([counts[int(s)] for s in sizes], dtype=np.float64)
    patterns = np.diag(capacity // sizes).astype(np.float64)
    inverse = np.diag(1 / np.diag(patterns))
    uses = inverse @ demand
    while True:
        prices = inverse.sum(0)
        value, pattern = _best_pattern(prices, sizes, capacity)
        if value <= 1 + gap:  # the prices divided by value bound every plan from below
            break
        column = inverse @ pattern
        steps = np.where(column > 1e-9, uses / np.where(column > 1e-9, column, 1), np.inf)
        out = int(np.argmin(steps))
        step = steps[out]
        uses = np.maximum(uses - step * column, 0)
        uses[out] = step
        patterns[:, out] = pattern
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
    times = np.floor(uses + 1e-6).astype(np.int64)
    left = np.array([counts[int(s)] for s in sizes], dtype=np.int64)
    plan = []
    for n in np.flatnonzero(times):
        # An item type that is used up early leaves its last patterns short, never over.
        plan.append(({int(s): int(a) for s, a in zip(sizes, patterns[:, n]) if a}, int(times[n])))
        left -= patterns[:, n].astype(np.int64) * times[n]
    left = np.maximum(left, 0)
    bins: list[list] = []  # what rounding leaves: less than one sequence for each size, largest first
    for n in range(len(sizes) - 1, -1, -1):
        size = int(sizes[n])
        for _ in range(left[n]):
            fit = min((b for b in bins if b[0] >= size), key=lambda b: b[0], default=None)
            if fit is None:
                bins.append(fit := [capacity, {}])
            fit[0] -= size
            fit[1][size] = fit[1].get(size, 0) + 1
    return plan + [(b[1], 1) for b in bins]


def pack(cut: DataFrame, order: Sequence[str], sequence_tokens: int = SEQUENCE_TOKENS, unit: int = UNIT_TOKENS) -> DataFrame:
    """``cut`` plus ``sequence_id`` and ``offset``, for pieces with a ``length`` of up to ``sequence_tokens``.

    ``order`` names the columns that tell pieces apart.  ``cut`` is read several
    times: pass a stored table.
    """
    spark = cut.sparkSession
    sized = cut.withColumn("_units", F.ceil(F.col("length") / unit))
    ranked = checkpoint(numbered(sized, "_units", order, "_rank"))
    capacity = sequence_tokens // unit
    counts = {int(r[0]): r[1] for r in ranked.groupBy("_units").count().collect()}  # a row for each size
    first, used, places = 0, dict.fromkeys(counts, 0), []
    for pattern, times in plan_patterns(counts, capacity):
        for size, each in pattern.items():
            places.append((size, used[size], used[size] + each * times, first, each))
            used[size] += each * times
        first += times
    # A row for each size in each pattern: a few for each of the histogram's sizes.
    table = spark.createDataFrame(places, "_size long, _from long, _to long, _first long, _each long")
    here = (F.col("_units") == F.col("_size")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(table), here).withColumn(
        "sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))
    )
    before = Window.partitionBy("sequence_id").orderBy("_units", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        *cut.columns, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    NULL and empty texts consist of the end token only.  Repeated rows are packed
    each for itself, and NULL ids like any other.  An empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    cut = checkpoint(
        docs.select(F.col(id_column).alias("doc_id"), F.explode(pieces(F.col(text_column), tokenizer)).alias("p")).select(
            "doc_id", "p.*"
        )
    )
    return pack(cut, ["doc_id", "start", "ids_crc32", "length"])
