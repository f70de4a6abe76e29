"""Distributed rank against a count of rows strictly before, with ties and NULLs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tapewire.operators.ordering import ranked_in_order


def null_last_key(row, keys):
    return tuple((row[k] is None, row[k] if row[k] is not None else 0) for k in keys)


def test_rank_counts_rows_strictly_before(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(700):
        rows.append({
            "id": i,
            "time": None if rng.random() < 0.05 else base + dt.timedelta(minutes=rng.randint(0, 30)),
            "instance": rng.choice(["a", "b", "B", "a ", "é", "", None]),
        })
    df = spark.createDataFrame(rows, "id int, time timestamp, instance string")
    keys = ["time", "instance"]
    got = ranked_in_order(df, keys, partitions=5).collect()
    assert len(got) == len(rows)
    sort_keys = [null_last_key(r, keys) for r in rows]
    for r in got:
        me = null_last_key(r.asDict(), keys)
        assert r["rank"] == 1 + sum(1 for k in sort_keys if k < me)
    ranks = [r["rank"] for r in got]
    assert ranks == sorted(ranks)


def test_rank_of_empty_and_single_partition(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "id int, k string")
    got = [(r.k, r["rank"]) for r in ranked_in_order(df, ["k"], partitions=1).collect()]
    assert got == [("x", 1), ("x", 1), ("y", 3)]
    empty = spark.createDataFrame([], "id int, k string")
    assert ranked_in_order(empty, ["k"], partitions=3).collect() == []


def test_ties_are_split_and_ranks_survive_rearranged_partitions(spark):
    rows = [(i, None if i % 10 else i) for i in range(2000)]
    ranked = ranked_in_order(spark.createDataFrame(rows, "id int, k int"), ["k"], partitions=6)
    sizes = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 700
    expected = {i: 201 if k is None else 1 + i // 10 for i, k in rows}
    for df in (ranked, ranked.coalesce(1), ranked.union(ranked), ranked.limit(50)):
        assert all(r["rank"] == expected[r.id] for r in df.collect())
