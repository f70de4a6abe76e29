"""Every topic job on the dirty sample tables against the row-by-row restatement."""

import json
import math

import pyarrow.parquet as pq
import pytest
from brute_force import (
    assert_same_rows,
    instruments,
    label,
    moving_avg,
    parse,
    positions,
    snapshots,
    trades,
    tumbling,
    view,
    window_start,
)

from tapewire.functions import wire
from tapewire.plans import jobs

SNAPSHOT_VALUES = ["total_value", "cash", "frozen_cash", "daily_pnl", "market_value", "margin"]
TRADE_VALUES = ["order_ref", "code", "direction", "value", "price", "volume"]


@pytest.fixture(scope="module")
def raw_rows(odd_dir):
    return pq.read_table(f"{odd_dir}/{jobs.TOPIC_TABLE}").to_pylist()


@pytest.fixture(scope="module")
def delivered_rows(odd_dir, raw_rows):
    return raw_rows + pq.read_table(f"{odd_dir}/{jobs.REPLAY_TABLE}").to_pylist()


@pytest.fixture(scope="module")
def snapshot_view_rows(raw_rows):
    return [view(r, SNAPSHOT_VALUES) for r in snapshots(raw_rows)]


@pytest.fixture(scope="module")
def trade_view_rows(raw_rows):
    return [view(r, TRADE_VALUES) for r in trades(raw_rows)]


@pytest.fixture(scope="module")
def position_rows(raw_rows):
    return positions(instruments(raw_rows))


def collect(df):
    return [r.asDict() for r in df.collect()]


def test_tag_messages(spark, odd_dir, raw_rows):
    expected = []
    for r in raw_rows:
        key = parse("DataKey", r["key"])
        expected.append({"src_partition": r["src_partition"], "src_offset": r["src_offset"],
                         "stream": None if key is None else key.stream, "pan": None if key is None else key.pan,
                         "value": r["value"]})
    assert_same_rows(collect(jobs.tag_messages(spark, odd_dir)), expected, ["src_partition", "src_offset", "stream", "pan", "value"])


def test_route_stream(spark, odd_dir, raw_rows):
    expected = [r for r in raw_rows if label(r["key"]) == "trade"]
    assert_same_rows(collect(jobs.route_trades(spark, odd_dir)), expected, ["src_partition", "src_offset", "value"])


def test_decode_snapshots(spark, odd_dir, raw_rows):
    assert_same_rows(collect(jobs.decode_snapshots(spark, odd_dir)), snapshots(raw_rows),
                     ["src_partition", "src_offset", *wire.SNAPSHOT_COLUMNS])


def test_decode_trades(spark, odd_dir, raw_rows):
    assert_same_rows(collect(jobs.decode_trades(spark, odd_dir)), trades(raw_rows),
                     ["src_partition", "src_offset", *wire.TRADE_COLUMNS])


def test_decode_instruments_rows_parse_back(spark, odd_dir, raw_rows):
    got = collect(jobs.decode_instruments(spark, odd_dir))
    for r in got:
        if r["rows"] is not None:
            r["rows"] = [tuple(json.loads(t).values()) for t in r["rows"]]
    expected = instruments(raw_rows)
    assert_same_rows(got, expected, ["src_partition", "src_offset", *wire.INSTRUMENT_COLUMNS])


def test_instrument_rows(spark, odd_dir, raw_rows):
    expected = [
        {"src_partition": r["src_partition"], "src_offset": r["src_offset"], "row_pos": i, "code": c, "data": d}
        for r in instruments(raw_rows) if r["rows"] for i, (c, d) in enumerate(r["rows"])
    ]
    assert_same_rows(collect(jobs.instrument_rows(spark, odd_dir)), expected, ["src_partition", "src_offset", "row_pos", "code", "data"])


def test_decode_failures(spark, odd_dir, raw_rows):
    expected = []
    names = {"account_snapshot": "AccountSnapshot", "trade": "Trade", "elixir_instrument": "ElixirInstrument"}
    for r in raw_rows:
        key = parse("DataKey", r["key"])
        if key is None:
            reason, stream = "bad_key", None
        elif key.stream not in names:
            reason, stream = "unknown_stream", key.stream
        elif parse(names[key.stream], r["value"]) is None:
            reason, stream = "bad_payload", key.stream
        else:
            continue
        expected.append({**r, "reason": reason, "stream": stream})
    assert expected
    assert_same_rows(collect(jobs.decode_failures(spark, odd_dir)), expected,
                     ["src_partition", "src_offset", "stream", "reason", "key", "value"])


def test_views(spark, odd_dir, snapshot_view_rows, trade_view_rows, position_rows):
    snap = jobs.snapshot_view(spark, odd_dir)
    assert_same_rows(collect(snap), snapshot_view_rows, snap.columns)
    trade = jobs.trade_view(spark, odd_dir)
    assert_same_rows(collect(trade), trade_view_rows, trade.columns)
    pos = jobs.position_view(spark, odd_dir)
    assert_same_rows(collect(pos), position_rows, pos.columns)


def test_views_are_stored_by_utc_event_date(spark, odd_dir, snapshot_view_rows):
    """Each row lands in the folder of its event time's UTC date; NULL times in the default one."""
    import datetime as dt
    from collections import Counter

    from pyspark.sql import functions as F

    snap = jobs.snapshot_view(spark, odd_dir)
    assert "event_date" not in snap.columns
    root = snap.inputFiles()[0].rsplit("/event_date=", 1)[0]
    stored = spark.read.parquet(root)
    got = Counter((r.event_date, r.src_partition, r.src_offset) for r in stored.collect())

    def utc_date(t):
        if t is None:
            return None
        return dt.datetime.fromtimestamp(t.replace(tzinfo=dt.timezone.utc).timestamp(), dt.timezone.utc).date()

    expected = Counter((utc_date(r["event_time"]), r["src_partition"], r["src_offset"]) for r in snapshot_view_rows)
    assert got == expected
    assert any(d is None for d, _, _ in expected)

    day = min(d for d, _, _ in expected if d is not None)
    one_day = stored.where(F.col("event_date") == F.lit(day))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert one_day.count() == sum(n for (d, _, _), n in expected.items() if d == day)


def test_instrument_columns(spark, odd_dir, raw_rows):
    expected = []
    for rec in instruments(raw_rows):
        for i, name in enumerate(rec["columns"] or []):
            expected.append({**view(rec, []), "column_pos": i, "column_name": name})
    df = jobs.instrument_columns(spark, odd_dir)
    assert_same_rows(collect(df), expected, df.columns)


MINUTE = 60


@pytest.mark.parametrize(
    "job, rows_fixture, seconds, keys, aggs",
    [
        ("cash_1min", "snapshot_view_rows", MINUTE, ["instance", "market_type"],
         {"cash": ("avg", "cash"), "total_value": ("avg", "total_value")}),
        ("pnl_1min", "snapshot_view_rows", MINUTE, ["instance"],
         {"daily_pnl": ("avg", "daily_pnl"), "total_value": ("avg", "total_value"), "sum_total_value": ("sum", "total_value")}),
        ("traded_value_15min", "trade_view_rows", 15 * MINUTE, ["instance"], {"value": ("sum", "value")}),
        ("traded_value_30min", "trade_view_rows", 30 * MINUTE, ["instance"], {"value": ("sum", "value")}),
        ("traded_value_by_direction", "trade_view_rows", 15 * MINUTE, ["instance", "direction"], {"value": ("sum", "value")}),
        ("market_value_1min", "position_rows", MINUTE, ["instance"], {"market_value": ("sum", "market_value")}),
        ("position_1min", "position_rows", MINUTE, ["instance"],
         {"real_position": ("avg", "real_position"), "target_position": ("avg", "target_position")}),
    ],
)
def test_metric(spark, odd_dir, request, job, rows_fixture, seconds, keys, aggs):
    expected = tumbling(request.getfixturevalue(rows_fixture), seconds, keys, aggs)
    df = getattr(jobs, job)(spark, odd_dir)
    if "window_end" in df.columns:
        import datetime as dt
        for e in expected:
            e["window_end"] = e["time"] + dt.timedelta(seconds=seconds)
    assert_same_rows(collect(df), expected, df.columns)


def test_cash_ratio(spark, odd_dir, snapshot_view_rows):
    groups = tumbling(snapshot_view_rows, MINUTE, ["instance", "market_type"], {"cash": ("avg", "cash"), "total_value": ("avg", "total_value")})
    by_time = {}
    for g in groups:
        c, t = by_time.get(g["time"], (0.0, 0.0))
        by_time[g["time"]] = (c + g["cash"], t + g["total_value"])
    expected = [{"time": k, "cash_ratio": None if t == 0 else c / t} for k, (c, t) in by_time.items()]
    assert_same_rows(collect(jobs.cash_ratio(spark, odd_dir)), expected, ["time", "cash_ratio"])


def test_moving_average(spark, odd_dir, snapshot_view_rows):
    points = [
        {"src_partition": r["src_partition"], "src_offset": r["src_offset"], "time": r["event_time"],
         "instance": r["instance"], "market_value": r["market_value"]}
        for r in snapshot_view_rows if r["event_time"] is not None
    ]
    df = jobs.market_value_moving_avg(spark, odd_dir)
    assert_same_rows(collect(df), moving_avg(points), df.columns)


def nulls_last(v):
    return (v is None, v if v is not None else 0)


@pytest.mark.parametrize("job, rows_fixture", [("ordered_snapshot_view", "snapshot_view_rows"), ("ordered_trade_view", "trade_view_rows")])
def test_ordered_views(spark, odd_dir, request, job, rows_fixture):
    rows = request.getfixturevalue(rows_fixture)
    keys = ["ds", "instance", "market_type", "event_time", "log_time"]
    sort_keys = sorted(tuple(nulls_last(r[k]) for k in keys) for r in rows)
    import bisect
    expected = [{**r, "rank": 1 + bisect.bisect_left(sort_keys, tuple(nulls_last(r[k]) for k in keys))} for r in rows]
    got = collect(getattr(jobs, job)(spark, odd_dir))
    assert_same_rows(got, expected, list(got[0]))
    assert [r["rank"] for r in got] == sorted(r["rank"] for r in got)


def test_ordered_cash(spark, odd_dir, snapshot_view_rows):
    import bisect
    import datetime as dt
    groups = tumbling(snapshot_view_rows, MINUTE, ["instance", "market_type"], {"cash": ("avg", "cash"), "total_value": ("avg", "total_value")})
    sort_keys = sorted((g["time"], nulls_last(g["instance"])) for g in groups)
    expected = [{**g, "window_end": g["time"] + dt.timedelta(minutes=1),
                 "rank": 1 + bisect.bisect_left(sort_keys, (g["time"], nulls_last(g["instance"])))} for g in groups]
    got = collect(jobs.ordered_cash_1min(spark, odd_dir))
    assert_same_rows(got, expected, list(got[0]))


@pytest.mark.parametrize("job, stream, decoder", [("preview_snapshots", "account_snapshot", snapshots), ("preview_trades", "trade", trades)])
def test_previews(spark, odd_dir, raw_rows, job, stream, decoder):
    chosen = sorted((r for r in raw_rows if label(r["key"]) == stream), key=lambda r: (r["src_partition"], r["src_offset"]))[:10]
    df = getattr(jobs, job)(spark, odd_dir)
    assert_same_rows(collect(df), decoder(chosen), df.columns)


def test_sql_over_topic(spark, odd_dir, raw_rows):
    df = jobs.sql_over_topic(spark, odd_dir)
    assert_same_rows(collect(df), snapshots(raw_rows), df.columns)


def test_windows_floor_before_1970():
    import datetime as dt
    assert window_start(dt.datetime(1969, 12, 31, 23, 59, 30), 60) == dt.datetime(1969, 12, 31, 23, 59)
    assert math.isnan(float("nan"))


def test_delivery_lateness(spark, odd_dir, delivered_rows):
    import datetime as dt
    from collections import defaultdict

    names = {"account_snapshot": "AccountSnapshot", "trade": "Trade", "elixir_instrument": "ElixirInstrument"}
    groups = defaultdict(list)
    for r in delivered_rows:
        stream = label(r["key"])
        if stream not in names:
            continue
        msg = parse(names[stream], r["value"])
        if msg is None:
            continue
        broker = r["broker_ts"].replace(tzinfo=None)
        micros = (broker - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        groups[(stream, broker.replace(minute=0, second=0, microsecond=0))].append((micros - msg.event_time * 1000) / 1e6)
    expected = []
    for (stream, hour), values in groups.items():
        values.sort()
        pick = [values[max(0, math.ceil(q * len(values)) - 1)] for q in (0.5, 0.9, 0.99)]
        expected.append({"stream": stream, "hour": hour, "messages": len(values), "p50_s": pick[0], "p90_s": pick[1],
                         "p99_s": pick[2], "max_s": values[-1]})
    df = jobs.delivery_lateness(spark, odd_dir)
    assert_same_rows(collect(df), expected, df.columns)


def test_duplicate_deliveries(spark, odd_dir, delivered_rows):
    from collections import Counter, defaultdict

    expected = []
    for (part, off), n in Counter((r["src_partition"], r["src_offset"]) for r in delivered_rows).items():
        if n > 1:
            expected.append({"kind": "redelivered", "src_partition": part, "first_offset": off, "copies": n, "positions": 1})
    by_payload = defaultdict(set)
    for r in delivered_rows:
        if r["value"]:
            by_payload[(r["key"], r["value"])].add((r["src_partition"], r["src_offset"]))
    for positions in by_payload.values():
        if len(positions) > 1:
            part, off = min(positions)
            expected.append({"kind": "retried", "src_partition": part, "first_offset": off, "copies": len(positions), "positions": len(positions)})
    assert expected
    df = jobs.duplicate_deliveries(spark, odd_dir)
    assert_same_rows(collect(df), expected, df.columns)


def test_instance_spelling_variants(spark, odd_dir, raw_rows):
    from collections import Counter, defaultdict

    counts = Counter()
    for rec in snapshots(raw_rows) + trades(raw_rows) + instruments(raw_rows):
        if rec["ds"] is not None:
            counts[rec["instance"]] += 1
    groups = defaultdict(list)
    for name, n in counts.items():
        groups[name.strip(" ").lower()].append((name, n))
    expected = [
        {"normalized": norm, "instance": name, "messages": n, "spellings": len(members)}
        for norm, members in groups.items() if len(members) > 1 for name, n in members
    ]
    assert expected
    df = jobs.instance_spelling_variants(spark, odd_dir)
    assert_same_rows(collect(df), expected, df.columns)
