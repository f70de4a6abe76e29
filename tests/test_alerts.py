"""Silent accounts and shifts of profit and loss against plain restatements, on the sample tables and on made-up series."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from brute_force import assert_same_rows, instruments, snapshots, trades
from topic_builder import key, snapshot

from tapewire.operators import regimes
from tapewire.plans import jobs, streams
from tapewire.sources.topic import RAW_SCHEMA

PAUSE = dt.timedelta(minutes=15)


def expected_silences(rows):
    heard = defaultdict(set)
    times = {(r["src_partition"], r["src_offset"]): r["broker_ts"].replace(tzinfo=None) for r in rows}
    for record in [*snapshots(rows), *trades(rows), *instruments(rows)]:
        if record["instance"]:
            heard[record["instance"]].add(times[record["src_partition"], record["src_offset"]])
    now = max(times.values())
    return [
        {"instance": instance, "last_seen": before, "resumed_at": after}
        for instance, seen in heard.items()
        for before, after in itertools.pairwise([*sorted(seen), None])
        if (after or now) - before > PAUSE
    ]


def check_silences(spark, folder):
    rows = [r for t in (jobs.TOPIC_TABLE, jobs.REPLAY_TABLE) for r in pq.read_table(f"{folder}/{t}").to_pylist()]
    found = streams.silent_accounts(spark, folder)
    assert_same_rows([r.asDict() for r in found.collect()], expected_silences(rows), found.columns)
    return found


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_silent_accounts_of_the_sample_tables(spark, data_root, name):
    assert check_silences(spark, str(data_root / name)).count() > 0


def test_late_messages_correct_silences(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)

    def deliver(table, seen, first_offset):
        rows = [(0, first_offset + i, key("account_snapshot") if who else None, snapshot(instance=who), start + dt.timedelta(minutes=m)) for i, (who, m) in enumerate(seen)]
        spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/{table}")

    # The late messages split the silence of a, end that of b and leave c's; d is 15 minutes apart exactly.
    deliver(jobs.TOPIC_TABLE, [("a", 0), ("a", 100), ("b", 0), ("b", 20), ("c", 90), ("d", 85), ("d", 100), ("", 101)], 0)
    deliver(jobs.REPLAY_TABLE, [("a", 50), ("b", 10), ("b", 20), ("", 110)], 100)
    found = {(r.instance, r.last_seen.hour * 60 + r.last_seen.minute, r.resumed_at and r.resumed_at.hour * 60 + r.resumed_at.minute) for r in check_silences(spark, str(tmp_path)).collect()}
    assert found == {("a", 0, 50), ("a", 50, 100), ("b", 20, None), ("c", 90, None)}


def least_cuts(values):
    """The cheapest of all ways to cut ``values``; of equal ones, that with fewer and earlier cuts."""
    n = len(values)
    price = 2 * np.var(values) * math.log(n)
    found = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        starts = [0, *cuts]
        total = sum(np.var(values[a:b]) * (b - a) + price for a, b in zip(starts, [*cuts, n]))
        found.append((round(total / (np.var(values) or 1), 7), len(starts), starts))
    return min(found)[2]


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(5)
    series = [random.integers(0, 4, size=n).astype(float) for n in range(1, 12) for _ in range(12)]
    series += [np.repeat([0.1, 5.0, 0.1], 4), np.full(9, 0.1), np.array([1e300, -1e300, 1e300, 1e300, 1e300, 1e300]) / 1e160]
    for values in series:
        assert regimes.level_starts(values) == least_cuts(values), values
        assert regimes.level_starts(values * -1000.0) == regimes.level_starts(values)


def test_shifts_of_an_account(spark):
    start = dt.datetime(2024, 1, 1)
    levels = [3.0] * 400 + [8.0] * 300 + [-2.0] * 500
    rows = [("a", start + dt.timedelta(minutes=2 * i), level + (i % 7) / 10) for i, level in enumerate(levels)]
    rows += [("b", start, math.nan), ("b", start + dt.timedelta(minutes=1), 4.0), ("c", start, None), (None, start, 1.0)]
    pnl = spark.createDataFrame(rows, "instance string, time timestamp, daily_pnl double")
    found = sorted(regimes.regime_changes(pnl).collect(), key=lambda r: (r.instance or "", r.start_time))
    assert [(r.instance, r.minutes, r.shift is None) for r in found] == [
        (None, 1, True), ("a", 400, True), ("a", 300, False), ("a", 500, False), ("b", 1, True)
    ]
    assert found[2].start_time == start + dt.timedelta(minutes=800) and found[2].end_time == start + dt.timedelta(minutes=1398)
    assert found[2].shift == pytest.approx(found[2].mean_pnl - found[1].mean_pnl) and found[2].shift == pytest.approx(5, abs=0.01)


def test_regimes_cover_every_minute(spark, odd_dir):
    minutes = {(r.instance, r.time): r.daily_pnl for r in jobs.pnl_1min(spark, odd_dir).collect() if math.isfinite(r.daily_pnl)}
    found = jobs.regime_changes(spark, odd_dir).collect()
    assert sum(r.minutes for r in found) == len(minutes)
    for r in found:
        inside = [v for (instance, time), v in minutes.items() if instance == r.instance and r.start_time <= time <= r.end_time]
        assert len(inside) == r.minutes and r.mean_pnl == pytest.approx(math.fsum(inside) / len(inside))
