"""Jobs that keep or read several tables at once."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from brute_force import _mean, _sum, assert_same_rows, instruments, ms_ts, positions, snapshots, trades
from topic_builder import T0, Topic, instrument, key

from tapewire.plans import dashboard, jobs, streams
from tapewire.streaming import holdings
from tapewire.streaming.upserts import latest

EXPOSURES = ["real_position", "target_position", "market_value", "target_market_value"]


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def exposure(raw_rows):
    newest = {}
    for r in instruments(raw_rows):
        if ms_ts(r["event_time"]) is not None:
            place = r["event_time"], r["src_partition"], r["src_offset"]
            if r["instance"] not in newest or place > newest[r["instance"]][0]:
                newest[r["instance"]] = place, r
    codes = defaultdict(list)
    for p in positions([r for _, r in newest.values()]):
        codes[p["code"]].append(p)
    return [
        {"code": c, "instances": len({p["instance"] for p in ps}), **{m: _sum([p[m] for p in ps]) for m in EXPOSURES}}
        for c, ps in codes.items()
    ]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_firm_exposure(spark, data_root, name):
    folder = data_root / name
    rows = [r for t in (jobs.TOPIC_TABLE, jobs.REPLAY_TABLE) for r in pq.read_table(folder / t).to_pylist()]
    got = streams.firm_exposure(spark, str(folder))
    assert_same_rows(rows_of(got), exposure(rows), got.columns)


def test_late_and_empty_reports(spark):
    t = Topic()
    for minute, instance, rows in [(5, "a", [("x", [1.0]), ("x", [2.0])]), (3, "a", [("y", [9.0])]), (1, "b", [("x", [4.0])]), (2, "b", [])]:
        t.add(key("elixir_instrument"), instrument(["real_position"], rows, instance=instance, event_time=T0 + 60_000 * minute))
    reports = holdings.reported_holdings(jobs.instrument_records(t.frame(spark)))
    got = rows_of(holdings.firm_exposure(latest(reports, holdings.KEYS, holdings.NEWEST_BY)))
    assert got == [{"code": "x", "instances": 1, "real_position": 3.0, "target_position": None, "market_value": None, "target_market_value": None}]


def test_feed_equals_the_metrics_over_both_deliveries(spark, odd_dir):
    raw = jobs.deliveries(spark, odd_dir)
    expected = []
    for name, (metric, view) in dashboard.METRICS.items():
        for r in rows_of(metric(dashboard.VIEWS[view](raw))):
            label = r.pop("market_type", r.pop("direction", ""))
            time, instance = r.pop("time"), r.pop("instance")
            r.pop("window_end", None)
            expected += [{"view": name, "metric": m, "time": time, "instance": instance, "label": label, "value": v} for m, v in r.items()]
    got = dashboard.monitor_accounts(spark, odd_dir)
    assert_same_rows(rows_of(got), expected, got.columns)


def test_turnover(spark, odd_dir):
    pnl = rows_of(jobs.pnl_1min(spark, odd_dir))
    expected = []
    for r in rows_of(jobs.traded_value_15min(spark, odd_dir)):
        end = r["time"] + dt.timedelta(minutes=15)
        total = _mean([p["total_value"] for p in pnl if p["instance"] == r["instance"] and r["time"] <= p["time"] < end])
        expected.append({**r, "total_value": total, "turnover": r["value"] / total if total else None})
    got = dashboard.sql_over_views(spark, odd_dir)
    assert_same_rows(rows_of(got), expected, got.columns)
    assert any(r["turnover"] is not None and not math.isnan(r["turnover"]) for r in expected)
    assert spark.sql("SELECT count(*) FROM position_view").first()[0] == jobs.position_view(spark, odd_dir).count()


def test_further_statements_read_only_stored_tables(spark, odd_dir):
    dashboard.refresh_tables(spark, odd_dir)
    for name in ["account_snapshot", "trade", "elixir_instrument", "position_view", "cash_1min", "market_value_moving_avg"]:
        plan = spark.sql(f"SELECT * FROM {name}")._jdf.queryExecution().executedPlan().toString()
        assert "Scan parquet" in plan and "ArrowEvalPython" not in plan and jobs.TOPIC_TABLE not in plan
    stored = spark.table("elixir_instrument")
    assert_same_rows(rows_of(stored), rows_of(jobs.decode_instruments(spark, odd_dir)), stored.columns)


def test_what_each_account_sent(spark, odd_dir):
    raw = pq.read_table(f"{odd_dir}/{jobs.TOPIC_TABLE}").to_pylist()
    sent = defaultdict(lambda: ([], [], []))
    for kind, records in enumerate((snapshots(raw), trades(raw), instruments(raw))):
        for r in records:
            if r["instance"] is not None:
                sent[r["instance"]][kind].append(r["log_time"])
    names = ["snapshots", "trades", "reports", "last_snapshot", "last_trade", "last_report"]
    expected = [
        {"instance": i, **dict(zip(names, [*map(len, times), *(max(t, default=None) for t in times)]))} for i, times in sent.items()
    ]
    got = dashboard.sql_over_decoded_tables(spark, odd_dir)
    assert_same_rows(rows_of(got), expected, got.columns)
