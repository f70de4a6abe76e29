"""The bucketed moving average against a per-instance sort, with a hot instance."""

import datetime as dt
import math
import random

import pytest
from brute_force import assert_same_rows, moving_avg

from tapewire.operators.moving_avg import moving_average

COLUMNS = ["src_partition", "src_offset", "time", "instance", "market_value", "moving_avg_15min"]


def made_up_points(seed: int, n: int = 900):
    """Random points: one instance holds most rows, times cluster and tie, some rows repeat."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    points = []
    for i in range(n):
        instance = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", "A", "a ", ""])
        seconds = rng.choice([rng.randint(0, 40), rng.randint(0, 4000), -rng.randint(1, 90)])
        value = rng.choice([float(rng.randint(-50, 50)), 0.25 * rng.randint(0, 100)])
        if rng.random() < 0.01:
            value = math.nan
        p = {"src_partition": rng.randint(0, 3), "src_offset": i, "time": base + dt.timedelta(seconds=seconds),
             "instance": instance, "market_value": value}
        points.append(p)
        if rng.random() < 0.05:
            points.append(dict(p))  # a full copy, as a producer retry gives
    return points


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize("bucket_seconds", [1, 5, 60, 100000])
def test_matches_per_instance_sort(spark, bucket_seconds, stored):
    points = made_up_points(seed=bucket_seconds)
    df = spark.createDataFrame(points, "src_partition int, src_offset bigint, time timestamp, instance string, market_value double")
    got = moving_average(df, bucket_seconds=bucket_seconds, stored=stored).select(*COLUMNS).collect()
    assert_same_rows([r.asDict() for r in got], moving_avg(points), COLUMNS)


def test_short_instances_average_fewer_rows(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(0, i, base + dt.timedelta(seconds=i), "x", float(i)) for i in range(3)],
        "src_partition int, src_offset bigint, time timestamp, instance string, market_value double",
    )
    got = [r.moving_avg_15min for r in moving_average(df, bucket_seconds=1).orderBy("time").collect()]
    assert got == [0.0, 0.5, 1.0]


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize("bucket_seconds", [1, 60])
def test_flag_in_frame(spark, bucket_seconds, stored):
    rng = random.Random(11)
    points = made_up_points(seed=3, n=500)
    flags = {}
    for p in points:
        # Copies are full copies, so they share the flag.
        p["new"] = flags.setdefault((p["src_partition"], p["src_offset"]), rng.random() < 0.05)
    df = spark.createDataFrame(
        points, "src_partition int, src_offset bigint, time timestamp, instance string, market_value double, new boolean"
    )
    got = moving_average(df, bucket_seconds=bucket_seconds, flag="new", stored=stored).collect()
    from collections import defaultdict

    by_instance = defaultdict(list)
    for p in points:
        by_instance[p["instance"]].append(p)
    expected = []
    for rows in by_instance.values():
        rows.sort(key=lambda p: (p["time"], p["src_partition"], p["src_offset"]))
        for i, p in enumerate(rows):
            expected.append({**p, "new_in_frame": any(q["new"] for q in rows[max(0, i - 15): i + 1])})
    # Copies tie on every order key, so compare per position how many copies see a flagged frame.
    def summary(rows):
        out = defaultdict(int)
        for r in rows:
            out[(r["src_partition"], r["src_offset"])] += int(r["new_in_frame"])
        return dict(out)

    assert summary([r.asDict() for r in got]) == summary(expected)
