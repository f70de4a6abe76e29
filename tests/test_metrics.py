"""Small hand-computed cases for the views and windowed metrics."""

import datetime as dt
import math

import pytest
from topic_builder import T0, Topic, instrument, key, snapshot, trade

from tapewire.operators import metrics, moving_avg
from tapewire.plans import jobs

BASE = dt.datetime(2024, 1, 1)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def snapshot_topic(spark):
    t = Topic()
    for ms, inst, market, cash, total, pnl in [
        (0, "a", "stock", 10, 100, -2),
        (59999, "a", "stock", 30, 300, 4),
        (30000, "a", "future", 5, 50, 1),
        (10000, "b", "stock", 50, 250, 0),
        (60000, "a", "stock", 40, 400, 8),
    ]:
        t.add(key("account_snapshot"), snapshot(instance=inst, market_type=market, event_time=T0 + ms,
                                                 cash=cash, total_value=total, daily_pnl=pnl))
    return jobs.snapshot_view_of(t.frame(spark))


def test_cash_1min(snapshot_topic):
    got = rows(metrics.cash_1min(snapshot_topic).drop("window_end"), ["time", "instance", "market_type"])
    assert got == [
        (at(0), "a", "future", 5.0, 50.0),
        (at(0), "a", "stock", 20.0, 200.0),
        (at(0), "b", "stock", 50.0, 250.0),
        (at(60), "a", "stock", 40.0, 400.0),
    ]
    ends = {r.time: r.window_end for r in metrics.cash_1min(snapshot_topic).collect()}
    assert all(end - start == dt.timedelta(minutes=1) for start, end in ends.items())


def test_cash_ratio_is_ratio_of_summed_means(snapshot_topic):
    got = rows(metrics.cash_ratio(metrics.cash_1min(snapshot_topic)), ["time"])
    assert [t for t, _ in got] == [at(0), at(60)]
    assert got[0][1] == pytest.approx(0.15)
    assert got[1][1] == pytest.approx(0.1)


def test_cash_ratio_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(at(0), 1.0, 0.0), (at(0), 2.0, 0.0)], "time timestamp, cash double, total_value double")
    assert metrics.cash_ratio(df).collect()[0].cash_ratio is None


def test_pnl_1min(snapshot_topic):
    got = rows(metrics.pnl_1min(snapshot_topic), ["time", "instance"])
    assert got == [(at(0), "a", 1.0, 150.0, 450.0), (at(0), "b", 0.0, 250.0, 250.0), (at(60), "a", 8.0, 400.0, 400.0)]


@pytest.fixture(scope="module")
def trade_topic(spark):
    t = Topic()
    for ms, direction, value in [(0, "B", 10), (899999, "S", 20), (900000, "B", 40), (1800000, "B", 80)]:
        t.add(key("trade"), trade(instance="a", event_time=T0 + ms, direction=direction, value=value))
    return jobs.trade_view_of(t.frame(spark))


def test_traded_value_windows(trade_topic):
    assert rows(metrics.traded_value_15min(trade_topic), ["time"]) == [
        (at(0), "a", 30.0), (at(900), "a", 40.0), (at(1800), "a", 80.0)]
    assert rows(metrics.traded_value_30min(trade_topic), ["time"]) == [(at(0), "a", 70.0), (at(1800), "a", 80.0)]
    assert rows(metrics.traded_value_by_direction(trade_topic), ["time", "direction"]) == [
        (at(0), "a", "B", 10.0), (at(0), "a", "S", 20.0), (at(900), "a", "B", 40.0), (at(1800), "a", "B", 80.0)]


def test_moving_average_sixteen_rows(spark):
    t = Topic()
    for i in range(18):
        t.add(key("account_snapshot"), snapshot(instance="x", event_time=T0 + i * 1000, market_value=i + 1))
    got = [r.moving_avg_15min for r in moving_avg.market_value_moving_avg(jobs.snapshot_view_of(t.frame(spark))).orderBy("time").collect()]
    assert got[0] == 1.0 and got[1] == 1.5
    assert got[15:] == [8.5, 9.5, 10.5]


def test_position_lookup_by_name(spark):
    t = Topic().add(
        key("elixir_instrument"),
        instrument(["market_value", "real_position"], [("A", [100, 3]), ("B", [50])], instance="i", event_time=T0),
    )
    got = rows(jobs.position_view_of(t.frame(spark)).select("code", "market_value", "real_position", "target_position"), ["code"])
    assert got == [("A", 100.0, 3.0, None), ("B", 50.0, None, None)]


def test_first_duplicate_column_name_wins_and_extra_values_ignored(spark):
    t = Topic().add(
        key("elixir_instrument"),
        instrument(["real_position", "real_position", "x"], [("A", [1, 2, 3, 4])], instance="i", event_time=T0),
    )
    (row,) = jobs.position_view_of(t.frame(spark)).collect()
    assert row.real_position == 1.0


def test_times_truncate_and_out_of_range_is_null(spark):
    t = Topic()
    t.add(key("account_snapshot"), snapshot(instance="n", event_time=1_700_000_000_000_000_000, ds=-1, log_time=1999999))
    t.add(key("account_snapshot"), snapshot(instance="z"))
    got = {r.instance: r for r in jobs.snapshot_view_of(t.frame(spark)).collect()}
    assert got["n"].event_time is None
    assert got["n"].ds == dt.datetime(1970, 1, 1)
    assert got["n"].log_time == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert got["z"].event_time == dt.datetime(1970, 1, 1)


def test_nan_makes_group_nan_and_null_times_are_left_out(spark):
    t = Topic()
    t.add(key("account_snapshot"), snapshot(instance="a", event_time=T0, cash=math.nan, total_value=1))
    t.add(key("account_snapshot"), snapshot(instance="a", event_time=T0 + 1, cash=1, total_value=1))
    t.add(key("account_snapshot"), b"\x12\x05")  # malformed payload: a row of NULLs
    view = jobs.snapshot_view_of(t.frame(spark))
    assert view.count() == 3
    (row,) = metrics.cash_1min(view).collect()
    assert math.isnan(row.cash) and row.total_value == 1.0
