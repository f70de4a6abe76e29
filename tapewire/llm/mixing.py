"""Sampling documents so that sources reach their target weights.

A source that is to give r times its words has each document taken floor(r)
times, and once more with probability r - floor(r).  The cube method makes those
draws: it moves the probabilities of a few documents at a time along a direction
that changes neither the expected words nor the expected number of documents,
until one of them reaches 0 or 1.  So both totals stay what they should be.  It ends
with two documents that cannot be balanced; together with a dozen that were kept
back, they are chosen so that the source's words come nearest to the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.plans.storage import checkpoint

MOST_COPIES = 3
# Documents whose probabilities are settled together.
BATCH = 4096
# Documents of a source that are kept back, in every round, to even out what the cube method leaves.
LANDING = 14
WORD = r"[^\x20\x09-\x0D]+"


def _fly(size: list[float], p: list[float], units: list[int], draw: np.random.Generator) -> list[int]:
    """Move the probabilities ``p`` of ``units`` to 0 or 1 and return the two, at most, that remain."""
    active: list[int] = []
    for unit, random in zip(units, draw.random(len(units)).tolist()):
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = (size[u] for u in active)
        direction = [c - b, a - c, b - a]  # keeps the sum of the probabilities and the expected words
        if not any(direction):
            direction = [1.0, -1.0, 0.0]
        up = min((1 - p[u]) / d if d > 0 else -p[u] / d for u, d in zip(active, direction) if d)
        down = min(p[u] / d if d > 0 else (p[u] - 1) / d for u, d in zip(active, direction) if d)
        step = up if random * (up + down) < down else -down  # either way, on average nothing moves
        for u, d in zip(active, direction):
            p[u] += step * d
            if p[u] < 1e-9 or p[u] > 1 - 1e-9:
                p[u] = float(round(p[u]))
        active = [u for u in active if 0 < p[u] < 1]
    return active


def _land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The choice among all subsets that comes nearest to the expected words, then documents."""
    subsets = (np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    words = np.abs(subsets @ sizes - chances @ sizes)
    documents = np.abs(subsets.sum(1) - chances.sum())
    return subsets[np.argmin(words + documents * 0.01 * sizes.mean())].astype(np.float64)


def _settle(sizes: np.ndarray, chances: np.ndarray, last: bool, draw: np.random.Generator) -> np.ndarray:
    """Probabilities moved to 0 or 1, but for those kept back and up to two more if not ``last``."""
    units = np.flatnonzero((chances > 0) & (chances < 1))
    held = np.zeros(len(units), dtype=bool)
    # Of all magnitudes, and more of the long ones, which come first.
    held[(np.linspace(0, 1, LANDING) ** 2 * (len(units) - 1)).astype(int)[: len(units)]] = True
    p = chances.tolist()
    left = _fly(sizes.astype(np.float64).tolist(), p, units[~held].tolist(), draw)
    out = np.array(p)
    if last and len(units):
        landing = np.concatenate([np.array(left, dtype=np.int64), units[held]])
        out[landing] = _land(sizes[landing].astype(np.float64), out[landing])
    return out


def _settle_batch(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle a batch; the only one of its source is settled for good."""
    # Long documents first, so that those left at the end are short.  Among documents of one
    # magnitude the order is random: two of equal length could not balance a longer third.
    magnitude = np.frexp(rows["size"].to_numpy(dtype=np.float64))[1]
    rows = rows.assign(_m=-magnitude).sort_values(["_m", "mark", "doc_id"], ignore_index=True).drop(columns="_m")
    draw = np.random.default_rng([int(rows["mark"].iloc[0]) & 0xFFFFFFFF, len(rows)])
    last = bool(rows["batches"].iloc[0] <= 1)
    return rows.assign(chance=_settle(rows["size"].to_numpy(), rows["chance"].to_numpy(), last, draw))


def target_words(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``sources(source, weight, source_size)`` plus ``target``.

    Targets add up to all words and follow the weights, but stop at
    ``most_copies`` times a source's own words; the others share the excess.
    """
    cap = F.col("source_size") * F.lit(float(most_copies))
    level, total = 0.0, None
    while True:
        full = cap < F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight").cast("double")))
        ).first()
        total, filled, weights = (float(x or 0) for x in sums)
        higher = (total - filled) / weights if weights else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = higher


def mix_sources(docs: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES, batch: int = BATCH) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs(doc_id, source, size)``.

    ``weights(source, weight)`` has a row for each source, NULL included.
    ``copies`` is how often the mix takes the document.  Documents without words
    are taken like others of their source.  If no document has words, none is
    taken.  Repeated rows are drawn each for itself.  ``docs`` is read several
    times: pass a stored table.  The same input gives the same mix.  A ``batch``
    has at least twice the documents that one leaves for the next round, 32.
    """
    ship_package(docs.sparkSession)
    sums = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    named = weights.select(F.col("source").alias("of"), "weight")
    sources = checkpoint(sums.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    targets = checkpoint(target_words(sources, most_copies).drop("weight"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    to = targets.select(F.col("source").alias("of"), "source_size", "target", "rows", ratio.alias("ratio"))
    state = docs.join(to, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor("ratio").alias("whole"),
        (F.col("ratio") - F.floor("ratio")).alias("chance"),
        F.xxhash64("doc_id", "size").alias("mark"),
        F.ceil(F.col("rows") / batch).alias("batches"),
    )
    most = -(-(targets.agg(F.max("rows")).first()[0] or 0) // batch)
    done = []
    while True:
        state = checkpoint(
            state.withColumn("batch", F.pmod(F.xxhash64("mark"), F.greatest("batches", F.lit(1))))
            .groupBy("source", "batch")
            .applyInPandas(_settle_batch, state.schema.add("batch", "long"))
            .drop("batch")
        )
        done.append(state.where("chance = 0 or chance = 1"))
        if most <= 1:
            break
        # Each batch leaves those kept back and two more at most.
        left = LANDING + 2
        state = state.where("chance > 0 and chance < 1").withColumn("batches", F.ceil(left * F.col("batches") / batch))
        most = -(-left * most // batch)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies")
    )


def word_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``doc_id, source, size`` with the number of words of each text; NULL has none."""
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    return checkpoint(
        docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), words.alias("size"))
    )


def cycled_weights(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight``: ``weights`` in turn for the sources by name, NULL last.

    The table has a row for each source, and one task orders it.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*map(F.lit, weights))
    return sized.select("source").distinct().withColumn("weight", cycle[F.pmod(place, F.lit(len(weights)))])
