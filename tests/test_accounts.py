"""Account reports against a row-by-row restatement, on the dirty sample tables and on hand-made rows."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from brute_force import assert_same_rows, instruments, ms_ts, positions, snapshots, trades
from topic_builder import T0, Topic, key, snapshot

from tapewire.operators import accounts
from tapewire.plans import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def raw_rows(folder):
    return pq.read_table(f"{folder}/{jobs.TOPIC_TABLE}").to_pylist()


def place(r):
    return r["event_time"], r["src_partition"], r["src_offset"]


def timed(records):
    return [r for r in records if ms_ts(r["event_time"]) is not None]


def by_account(rows, day=True):
    groups = defaultdict(list)
    for r in rows:
        groups[(*([ms_ts(r["event_time"]).date()] if day else []), r["instance"], r["market_type"])].append(r)
    return groups


def same(df, expected):
    assert_same_rows([r.asDict() for r in df.collect()], expected, df.columns)


def test_daily_statement(spark, folder, raw_rows):
    closing = by_account(timed(snapshots(raw_rows)))
    first = {}
    for r in sorted(timed(trades(raw_rows)), key=lambda r: (r["src_partition"], r["src_offset"])):
        first.setdefault((r["instance"], r["trade_id"] or (r["src_partition"], r["src_offset"])), r)
    traded = by_account(first.values())
    expected = []
    for k in closing.keys() | traded.keys():
        rows, deals = sorted(closing.get(k, []), key=place), traded.get(k, [])
        last = rows[-1] if rows else defaultdict(lambda: None)
        expected.append({
            "day": k[0], "instance": k[1], "market_type": k[2], "open_value": rows[0]["total_value"] if rows else None,
            "close_value": last["total_value"], "close_cash": last["cash"], "daily_pnl": last["daily_pnl"],
            "commission": last["commission"], "trades": len(deals), "traded_value": math.fsum(r["value"] for r in deals),
        })
    same(jobs.daily_statement(spark, folder), expected)


def falls(records):
    out = []
    for (instance, market), rows in by_account(timed(records), day=False).items():
        unique = {place(r): r for r in rows if not math.isnan(r["total_value"])}
        peak = run = None
        for _, r in sorted(unique.items()):
            if peak is None or r["total_value"] >= peak["total_value"]:
                if run:
                    run["end_time"] = ms_ts(r["event_time"])
                peak, run = r, None
                continue
            if run is None:
                run = {
                    "src_partition": r["src_partition"], "src_offset": r["src_offset"], "instance": instance, "market_type": market,
                    "peak_time": ms_ts(peak["event_time"]), "peak_value": peak["total_value"], "end_time": None,
                    "start_time": ms_ts(r["event_time"]), "trough_value": math.inf,
                }
                out.append(run)
            if r["total_value"] < run["trough_value"]:
                run["trough_value"], run["trough_time"] = r["total_value"], ms_ts(r["event_time"])
            high = peak["total_value"]
            run["depth"] = (high - run["trough_value"]) / high if high > 0 else None
    return out


def test_drawdowns(spark, folder, raw_rows):
    expected = falls(snapshots(raw_rows))
    assert expected
    same(jobs.drawdowns(spark, folder), expected)


def test_drawdowns_with_ties_repeats_and_long_runs(spark):
    made_up = [5, 5, 3, 3, 4, 5, 2, 2, 6, 6, 1, 1, 1, 7, -1]
    t = Topic()
    for i, value in enumerate(made_up):
        t.add(key("account_snapshot"), snapshot(instance="a", event_time=T0 + 25_000 * i, total_value=value), repeat=1 + i % 3)
    t.add(key("account_snapshot"), snapshot(instance="b", event_time=T0, total_value=-1))
    t.add(key("account_snapshot"), snapshot(instance="b", event_time=T0 + 1, total_value=-2))
    got = accounts.drawdowns(jobs.snapshot_records(t.frame(spark)))
    same(got, falls(snapshots(t.rows)))
    assert got.count() == 5
    assert accounts.drawdowns(jobs.snapshot_records(t.frame(spark).limit(0))).collect() == []


def test_server_reconciliation(spark, folder, raw_rows):
    pairs = {}
    for r in timed(snapshots(raw_rows)):
        for item in ("margin", "commission"):
            day = ms_ts(r["event_time"]).date()
            pairs[(r["src_partition"], r["src_offset"], item)] = (day, r["instance"], r["market_type"], item), r[item], r[f"server_{item}"]
    for r in positions(instruments(raw_rows)):
        if r["event_time"] is not None:
            account = (r["event_time"].date(), r["instance"], r["market_type"], "position")
            pairs[(r["src_partition"], r["src_offset"], r["row_pos"])] = account, r["real_position"], r["server_position"]
    gaps = defaultdict(list)
    for account, own, server in pairs.values():
        if own is not None and server is not None and not math.isnan(own) and not math.isnan(server):
            gaps[account].append(abs(own - server))
    expected = [
        {"day": k[0], "instance": k[1], "market_type": k[2], "item": k[3], "compared": len(g), "breaks": sum(x > 0 for x in g), "largest_gap": max(g)}
        for k, g in gaps.items()
    ]
    same(jobs.server_reconciliation(spark, folder), expected)


def test_statement_of_a_day_without_snapshots(spark):
    from topic_builder import trade

    t = Topic()
    for value in (1.0, 1.0, float("nan")):
        t.add(key("trade"), trade(instance="a", trade_id="x" if value == 1 else "", event_time=T0, value=value))
    raw = t.frame(spark)
    (row,) = accounts.daily_statement(jobs.snapshot_records(raw), jobs.trade_records(raw)).collect()
    assert row.day == dt.date(2024, 1, 1) and row.open_value is None and row.trades == 2 and math.isnan(row.traded_value)
