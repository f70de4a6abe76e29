"""Exact search for the vectors with the highest inner products.

Each vector gets one more component that brings all to the same length.  The
highest inner product with a query is then the smallest distance to it, and the
triangle inequality holds.  Vectors are keyed by their nearest pivot and their
distance to it, sorted, and cut into blocks: each holds a ring around a pivot.

A query first searches the ring that it would lie in itself, which tells how far
away its best matches can be.  It then searches only those rings that reach into
that distance.  Queries travel in blocks too, so that each step multiplies two
matrices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.shipping import ship_package
from tapewire.plans.storage import checkpoint

PIVOTS = 64
BLOCK = 2048
QUERY_BLOCK = 512
# Whole numbers below this are exact in double precision.
EXACT = 2**53


def _matrix(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64)


def _blocked(rows: int):
    """Cut sorted vectors into blocks of so many rows, each one row: ids, vectors and its ring."""

    def block(part: pd.DataFrame) -> dict:
        vectors = np.array(part["vector"].tolist(), dtype=np.float64)
        return {
            "pivot": int(part["pivot"].iloc[0]),
            "low": float(part["distance"].min()),
            "high": float(part["distance"].max()),
            "name": f"{part['pivot'].iloc[0]}/{part['distance'].iloc[0]!r}/{part['id'].iloc[0]}",
            "ids": part["id"].to_numpy(dtype=np.int64).tobytes(),
            "vectors": vectors.tobytes(),
        }

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held):
                # A ring belongs to one pivot.
                own = int((held["pivot"] == held["pivot"].iloc[0]).sum())
                if own == len(held) and own < rows:
                    break
                size = min(own, rows)
                yield pd.DataFrame([block(held.iloc[:size])])
                held = held.iloc[size:]
        if held is not None and len(held):
            yield pd.DataFrame([block(held)])

    return cut


def _distances(vectors: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector, with ``lift`` as its last component, to each pivot."""
    whole = np.concatenate([vectors, lift[:, None]], axis=1)
    squares = (whole**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * whole @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _keyed(rows: DataFrame, pivots: np.ndarray, radius2: float, lifted: bool) -> DataFrame:
    """``id, vector, pivot, distance``, with the nearest pivot."""

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.array(batch["vector"].tolist(), dtype=np.float64)
                room = np.maximum(radius2 - (vectors**2).sum(1), 0) if lifted else np.zeros(len(batch))
                distances = _distances(vectors, np.sqrt(room), pivots)
                yield batch.assign(pivot=distances.argmin(1), distance=distances.min(1))

    return rows.mapInPandas(key, "id long, vector array<long>, pivot int, distance double")


_BLOCKS = "pivot int, low double, high double, name string, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score long"


def _search(pairs: DataFrame, width: int, k: int, limits: bool) -> DataFrame:
    """The best ``k`` of each pair of a query block and a block of vectors.

    With ``limits``, only those that reach the query's own limit.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                queries, ids = np.frombuffer(pair.query_ids, np.int64), np.frombuffer(pair.ids, np.int64)
                scores = _matrix(pair.query_vectors).reshape(-1, width) @ _matrix(pair.vectors).reshape(-1, width).T
                scores[queries[:, None] == ids] = -np.inf
                take = min(k, len(ids))
                # The k-th score of each row; all that tie with it are looked at.
                last = np.partition(scores, len(ids) - take, axis=1)[:, len(ids) - take]
                if limits:
                    last = np.maximum(last, np.frombuffer(pair.limits, np.float64))
                row, column = np.nonzero((scores >= last[:, None]) & np.isfinite(scores))
                found = pd.DataFrame({"query_id": queries[row], "vec_id": ids[column], "score": scores[row, column]})
                found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield found.groupby("query_id").head(k).astype("int64")

    return pairs.mapInPandas(search, _FOUND)


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL and holds neither NULL nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    ``vectors(id long, vector array<long>)`` and ``queries`` have the same
    columns.  Rows whose id or vector is NULL take no part; components are never
    NULL.  A vector with a query's id is no match of it.  Ties go to the smaller
    id.  Shorter vectors count as filled up with zeros.  Repeated vectors are a
    match each; a repeated query is asked once, with the smallest of its vectors.
    Vectors so long that a product could reach 2**53, where it would no longer be
    exact, raise an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors, queries = (d.select("id", "vector").dropna() for d in (vectors, queries))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    width, radius2 = vectors.union(queries).agg(F.max(F.size("vector")), F.max(squares)).first()
    if not width:
        return empty
    if radius2 >= EXACT:
        raise ValueError(f"inner products up to {radius2:.3g} are not exact; use smaller components")
    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    vectors, queries = (d.select("id", full.alias("vector")) for d in (vectors, queries))
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    if chosen.empty:
        return empty
    centres = np.array(chosen["vector"].tolist(), dtype=np.float64)
    lift = np.sqrt(np.maximum(radius2 - (centres**2).sum(1), 0))
    centres = np.concatenate([centres, lift[:, None]], axis=1)

    def blocks(rows: DataFrame, size: int, lifted: bool) -> DataFrame:
        keyed = checkpoint(_keyed(rows, centres, radius2, lifted))
        ordered = keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
        return checkpoint(ordered.mapInPandas(_blocked(size), _BLOCKS))

    stored = blocks(vectors, BLOCK, True)
    asked = blocks(queries, QUERY_BLOCK, False).select(
        F.col("name").alias("query_block"),
        F.col("pivot").alias("query_pivot"),
        ((F.col("low") + F.col("high")) / 2).alias("middle"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"),
    )
    rings = stored.select("pivot", "low", "high", "name")
    # First the ring in which the queries lie, or the one next to it.
    away = F.greatest(F.col("low") - F.col("middle"), F.col("middle") - F.col("high"), F.lit(0.0))
    nearest = (
        asked.select("query_block", "query_pivot", "middle")
        .join(rings, F.col("query_pivot") == F.col("pivot"))
        .groupBy("query_block")
        .agg(F.min(F.struct(away.alias("away"), "name")).alias("best"))
        .select("query_block", F.col("best.name").alias("name"))
    )
    first = _search(asked.join(nearest, "query_block").join(stored, "name"), width, k, limits=False)
    limits = checkpoint(
        first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("limit")).where(F.col("found") == k)
    )
    known = (
        asked.select("query_block", F.explode(F.arrow_udf(_ids, "array<long>")("query_ids")).alias("query_id"))
        .join(limits, "query_id", "left")
        .groupBy("query_block")
        .agg(F.collect_list(F.struct("query_id", F.coalesce(F.col("limit").cast("double"), F.lit(float("-inf"))).alias("limit"))).alias("known"))
    )
    limited = checkpoint(asked.join(known, "query_block").mapInPandas(_reach(centres, radius2, width), _REACH))
    reach = limited.select("query_block", F.posexplode("reach").alias("at", "span"))
    pairs = reach.join(
        rings, (F.col("at") == F.col("pivot")) & (F.col("low") <= F.col("span.to")) & (F.col("high") >= F.col("span.from"))
    ).select("query_block", "name")
    found = _search(pairs.join(limited.drop("reach"), "query_block").join(stored, "name"), width, k, limits=True)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _ids(blocks: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(b.as_py(), np.int64) for b in blocks], pa.list_(pa.int64()))


_REACH = "query_block string, query_ids binary, query_vectors binary, limits binary, reach array<struct<`from`: double, `to`: double>>"


def _reach(centres: np.ndarray, radius2: float, width: int):
    """For each query block and pivot, the distances at which a match can lie."""

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                limits = {r["query_id"]: r["limit"] for r in row.known}
                limit = np.array([limits[i] for i in np.frombuffer(row.query_ids, np.int64)])
                vectors = _matrix(row.query_vectors).reshape(-1, width)
                away = np.sqrt(np.maximum((vectors**2).sum(1) + radius2 - 2 * limit, 0))[:, None] * (1 + 1e-9) + 1e-3
                to_pivots = _distances(vectors, np.zeros(len(vectors)), centres)
                spans = [
                    {"from": float(a), "to": float(b)}
                    for a, b in zip((to_pivots - away).min(0), (to_pivots + away).max(0))
                ]
                out.append((row.query_block, row.query_ids, row.query_vectors, limit.tobytes(), spans))
            yield pd.DataFrame(out, columns=["query_block", "query_ids", "query_vectors", "limits", "reach"])

    return reach
