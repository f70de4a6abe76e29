"""Quantiles of account values: their ranks in the exact values, and the merging of minutes into months."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from brute_force import ms_ts, snapshots

from tapewire.operators import quantiles
from tapewire.plans import jobs

STARTS = {
    "minute": {"second": 0},
    "hour": {"minute": 0, "second": 0},
    "day": {"hour": 0, "minute": 0, "second": 0},
    "month": {"day": 1, "hour": 0, "minute": 0, "second": 0},
}


def check(found, values):
    """``found`` has a row for each group of ``values``, whose quantiles are off by 1 % of the rows at most."""
    assert {(r.instance, r.period, r.time) for r in found} == set(values) and len(found) == len(values)
    for r in found:
        group = values[r.instance, r.period, r.time]
        n = len(group)
        assert r.snapshots == n and r.p05 <= r.p50 <= r.p95
        for name, q in quantiles.QUANTILES.items():
            assert sum(v < r[name] for v in group) <= (q + 0.01) * n + 1
            assert sum(v <= r[name] for v in group) >= (q - 0.01) * n - 1
            assert min(group) <= r[name] <= max(group)


def grouped(rows):
    values = defaultdict(list)
    for instance, time, value in rows:
        for period, start in STARTS.items():
            values[instance, period, time.replace(**start)].append(value)
    return values


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_quantiles_of_the_sample_tables(spark, data_root, name):
    folder = str(data_root / name)
    rows = [(s["instance"], ms_ts(s["event_time"]), s["total_value"]) for s in snapshots(pq.read_table(f"{folder}/{jobs.TOPIC_TABLE}").to_pylist())]
    kept = [r for r in rows if r[1] is not None and not math.isnan(r[2])]
    check(jobs.value_quantiles(spark, folder).collect(), grouped(kept))


def test_many_minutes_combine(spark):
    first = dt.datetime(2024, 1, 31, 12)
    rows = [("a", first + dt.timedelta(seconds=7 * i), float(i * 7919 % 30011)) for i in range(30_000)]
    view = spark.createDataFrame(rows, "instance string, event_time timestamp, total_value double")
    check(quantiles.value_quantiles(quantiles.minute_summaries(view).persist()).collect(), grouped(rows))
    assert quantiles.value_quantiles(quantiles.minute_summaries(view.limit(0))).collect() == []
