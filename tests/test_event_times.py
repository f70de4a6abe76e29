"""Repaired event times against a plain restatement, on the sample tables and at the edges of what fits."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from brute_force import EPOCH, assert_same_rows, instruments, snapshots, trades

from tapewire.operators import event_times
from tapewire.plans import jobs

MICROS = dt.timedelta(microseconds=1)
WEEK = 7 * 86400 * 10**9


def true_time(sent, logged, delivered):
    """Unit and milliseconds of the first reading within a week of ``delivered``, in nanoseconds."""
    readings = [("ms", sent * 10**6), ("s", sent * 10**9), ("us", sent * 1000), ("ns", sent), ("log_time", logged * 1000)]
    return next(((unit, t // 10**6) for unit, t in readings if abs(t - delivered) <= WEEK), (None, None))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_repairs_of_the_sample_tables(spark, data_root, name):
    folder = str(data_root / name)
    raw = pq.read_table(f"{folder}/{jobs.TOPIC_TABLE}").to_pylist()
    delivered = {(r["src_partition"], r["src_offset"]): (r["broker_ts"].replace(tzinfo=None) - EPOCH) // MICROS * 1000 for r in raw}
    expected = {}
    for stream, records in (("account_snapshot", snapshots(raw)), ("trade", trades(raw)), ("elixir_instrument", instruments(raw))):
        for r in records:
            place = r["src_partition"], r["src_offset"]
            if r["event_time"] is not None:
                unit, millis = true_time(r["event_time"], r["log_time"], delivered[place])
                if unit != "ms":
                    time = None if unit is None else EPOCH + dt.timedelta(milliseconds=millis)
                    expected[place] = (*place, stream, r["instance"], r["event_time"], unit, time)
    found = jobs.repair_event_times(spark, folder)
    assert len({r[5] for r in expected.values()}) > 1
    assert_same_rows([r.asDict() for r in found.collect()], [dict(zip(found.columns, r)) for r in expected.values()], found.columns)


def test_readings_at_the_edge(spark):
    at = dt.datetime(2024, 1, 8)
    second = (at - EPOCH) // dt.timedelta(seconds=1)
    week = WEEK // 10**9
    sent = [(second - week) * 1000, (second - week) * 1000 - 1, second + week, second * 10**9 + 1_999_999, 0, -(2**63), 2**63 - 1, second * 10**6 + 2999]
    rows = [(0, i, "a", s, second * 10**6 + 1500 if s == 0 else 0, at) for i, s in enumerate(sent)] + [(0, 9, None, None, None, at)]
    records = spark.createDataFrame(rows, "src_partition int, src_offset long, instance string, event_time long, log_time long, broker_ts timestamp")
    found = {r.src_offset: (r.unit, r.event_time) for r in event_times.with_true_times(records).collect()}
    assert found == {
        0: ("ms", sent[0]), 1: (None, None), 2: ("s", sent[2] * 1000), 3: ("ns", second * 1000 + 1),
        4: ("log_time", second * 1000 + 1), 5: (None, None), 6: (None, None), 7: ("us", second * 1000 + 2),
    }
    assert event_times.repairs(event_times.with_true_times(records), "trade").count() == 7
