"""Reports on trades and offsets against row-by-row restatements, on the dirty sample tables and on hand-made rows."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from brute_force import assert_same_rows, instruments, ms_ts, positions, snapshots, trades
from topic_builder import T0, Topic, key, trade

from tapewire.operators import monitoring, trading
from tapewire.plans import jobs

SIDES = {"B": "buy", "BUY": "buy", "S": "sell", "SELL": "sell"}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def raw_rows(folder):
    return pq.read_table(f"{folder}/{jobs.TOPIC_TABLE}").to_pylist()


def position(r):
    return r["src_partition"], r["src_offset"]


def place(r):
    return r["event_time"], *position(r)


def timed(records):
    return [r for r in records if ms_ts(r["event_time"]) is not None]


def same(df, expected):
    assert_same_rows([r.asDict() for r in df.collect()], expected, df.columns)


def test_trade_context(spark, folder, raw_rows):
    states = defaultdict(list)
    for s in timed(snapshots(raw_rows)):
        states[s["instance"], s["market_type"]].append(s)
    expected = []
    for t in {position(t): t for t in timed(trades(raw_rows))}.values():
        before = [s for s in states[t["instance"], t["market_type"]] if s["event_time"] < t["event_time"]]
        last = max(before, key=place) if before else dict.fromkeys(["event_time", "total_value", "cash"])
        total = last["total_value"]
        expected.append({
            **{c: t[c] for c in ("src_partition", "src_offset", "instance", "market_type", "code", "value")},
            "trade_time": ms_ts(t["event_time"]), "snapshot_time": ms_ts(last["event_time"]), "total_value": total,
            "cash": last["cash"], "value_share": t["value"] / total if total else None,
        })
    same(jobs.trade_context(spark, folder), expected)


def matched(rows):
    """Match the volumes of two queues, first in, first out."""
    queues = {side: [[r, r["volume"]] for r in sorted(rows, key=place) if r["side"] == side] for side in ("buy", "sell")}
    while queues["buy"] and queues["sell"]:
        (buy, left), (sell, right) = queues["buy"][0], queues["sell"][0]
        volume = min(left, right)
        yield buy, sell, volume
        for queue in queues.values():
            queue[0][1] -= volume
            if queue[0][1] <= 1e-9:
                queue.pop(0)


def counted(raw_rows):
    """Buys and sells with a price, each once."""
    first = {}
    for t in sorted(timed(trades(raw_rows)), key=position):
        side = SIDES.get(t["direction"].upper() if t["direction"].isascii() else "")
        if side and math.isfinite(t["value"]) and math.isfinite(t["volume"]) and t["volume"] > 0:
            first.setdefault((t["instance"], t["trade_id"] or position(t)), {**t, "side": side})
    return list(first.values())


def expected_pnl(raw_rows):
    groups, result = defaultdict(list), {}
    for t in counted(raw_rows):
        groups[t["instance"], t["market_type"], t["code"]].append(t)
        result[ms_ts(t["event_time"]).date(), t["instance"], t["market_type"], t["code"]] = [0.0, 0.0]
    for instrument, rows in groups.items():
        for buy, sell, volume in matched(rows):
            day = ms_ts(max(buy["event_time"], sell["event_time"])).date()
            found = result[(day, *instrument)]
            found[0] += volume
            found[1] += volume * (sell["value"] / sell["volume"] - buy["value"] / buy["volume"])
    names = ["day", "instance", "market_type", "code", "closed_volume", "realized_pnl"]
    return [dict(zip(names, [*k, *v])) for k, v in result.items()]


@pytest.mark.parametrize("at_once", [4096, 0.5])
def test_realized_pnl(spark, folder, raw_rows, monkeypatch, at_once):
    monkeypatch.setattr(trading, "TRADES_AT_ONCE", at_once)
    expected = expected_pnl(raw_rows)
    assert sum(r["closed_volume"] for r in expected) > 0
    same(jobs.realized_pnl(spark, folder), expected)


def test_short_sales_and_matches_over_midnight(spark):
    topic = Topic()
    for hours, direction, volume, price in [(1, "S", 10, 7.0), (2, "buy", 4, 5.0), (25, "B", 10, 6.0), (26, "sell", 1, 9.0), (26, "x", 9, 1.0)]:
        topic.add(key("trade"), trade(
            instance="a", market_type="m", code="c", direction=direction, volume=volume, value=volume * price, event_time=T0 + hours * 3_600_000
        ))
    counted = trading.counted_trades(jobs.trade_records(topic.frame(spark))).persist()
    matches = trading.matched_trades(counted)
    got = sorted((r.buy_src_offset, r.sell_src_offset, r.volume) for r in matches.collect())
    assert got == [(1, 0, 4.0), (2, 0, 6.0), (2, 3, 1.0)]
    pnl = {r.day: (r.closed_volume, r.realized_pnl) for r in trading.realized_pnl(counted, matches).collect()}
    assert pnl == {dt.date(2024, 1, 1): (4.0, 8.0), dt.date(2024, 1, 2): (7.0, 9.0)}


def test_position_replay(spark, folder, raw_rows):
    reports = {position(r): r for r in timed(instruments(raw_rows))}
    stated = defaultdict(dict)
    for row in positions(reports.values()):
        if row["real_position"] is not None and not math.isnan(row["real_position"]):
            report = place(reports[position(row)])
            held = stated[row["instance"], row["code"]]
            held[report] = held.get(report, 0.0) + row["real_position"]
    deals = defaultdict(list)
    for t in counted(raw_rows):
        deals[t["instance"], t["code"]].append((t["event_time"], t["volume"] if t["side"] == "buy" else -t["volume"]))
    expected = []
    for (instance, code), held in stated.items():
        places = sorted(held)
        for before, now in zip(places, places[1:]):
            net = sum(volume for time, volume in deals[instance, code] if before[0] < time <= now[0])
            expected.append({
                "src_partition": now[1], "src_offset": now[2], "instance": instance, "code": code, "report_time": ms_ts(now[0]),
                "previous_position": held[before], "net_volume": net, "reported_position": held[now], "gap": held[now] - held[before] - net,
            })
    assert expected
    same(jobs.position_replay(spark, folder), expected)


def test_trades_between_reports(spark):
    trade_columns = "instance string, code string, event_time long, src_partition int, src_offset long, side string, volume double"
    report_columns = "instance string, code string, event_time long, src_partition int, src_offset long, position double"
    # At 120 s, a trade and two reports share the millisecond.
    deals = [("a", "c", t, 0, i, side, v) for i, (t, side, v) in enumerate([(5, "buy", 9.0), (60_010, "buy", 4.0), (120_000, "sell", 1.0), (999_999, "buy", 7.0)])]
    held = [("a", "c", t, 0, 10 + i, p) for i, (t, p) in enumerate([(10, 100.0), (120_000, 103.0), (120_000, 103.0), (500_000, 90.0)])]
    replay = trading.position_replay(spark.createDataFrame(deals, trade_columns), spark.createDataFrame(held, report_columns))
    assert sorted((r.src_offset, r.net_volume, r.gap) for r in replay.collect()) == [(11, 3.0, 0.0), (12, 0.0, 0.0), (13, 0.0, -13.0)]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_missing_offsets(spark, folder, monkeypatch, block):
    monkeypatch.setattr(monitoring, "BLOCK_OFFSETS", block)
    delivered = defaultdict(set)
    for table in (jobs.TOPIC_TABLE, jobs.REPLAY_TABLE):
        for r in pq.read_table(f"{folder}/{table}", columns=["src_partition", "src_offset"]).to_pylist():
            delivered[r["src_partition"]].add(r["src_offset"])
    expected = []
    for partition, offsets in delivered.items():
        starts = sorted(o for o in offsets if o - 1 not in offsets)
        ends = sorted(o for o in offsets if o + 1 not in offsets)
        for first, last, following in zip(starts, ends, [*starts[1:], None]):
            missing = None if following is None else following - last - 1
            expected.append({"src_partition": partition, "first_offset": first, "last_offset": last, "missing_after": missing})
    same(jobs.missing_offsets(spark, folder), expected)


def test_ranges_between_runs(spark):
    rows = [(0, o, None, None, dt.datetime(2024, 1, 1)) for o in (3, 4, 4, 9, 10, 30)]
    raw = spark.createDataFrame(rows, "src_partition int, src_offset long, key binary, value binary, broker_ts timestamp")
    runs = monitoring.delivered_runs(raw)
    assert sorted(tuple(r) for r in monitoring.missing_ranges(runs).collect()) == [(0, 5, 8), (0, 11, 29)]
    assert monitoring.delivered_runs(raw.limit(0)).collect() == []
