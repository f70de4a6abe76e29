"""Plain-Python restatements of the jobs, row by row, for comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from google.protobuf.message import DecodeError

from tapewire.functions import wire

EPOCH = dt.datetime(1970, 1, 1)
MIN_S, MAX_S = -62135596800, 253402300799


def tdiv(a: int, b: int) -> int:
    q = abs(a) // b
    return q if a >= 0 else -q


def seconds_ts(s):
    if s is None or not (MIN_S <= s <= MAX_S):
        return None
    return EPOCH + dt.timedelta(seconds=s)


def ms_ts(v):
    return None if v is None else seconds_ts(tdiv(v, 1000))


def us_ts(v):
    return None if v is None else seconds_ts(tdiv(v, 1_000_000))


def parse(name, payload):
    if payload is None:
        return None
    try:
        return wire.message_classes()[name].FromString(bytes(payload))
    except DecodeError:
        return None


def label(key):
    msg = parse("DataKey", key)
    return None if msg is None else msg.stream


def snapshots(raw_rows):
    out = []
    for r in raw_rows:
        if label(r["key"]) != "account_snapshot":
            continue
        m = parse("AccountSnapshot", r["value"])
        rec = {c: (None if m is None else getattr(m, c)) for c in wire.SNAPSHOT_COLUMNS}
        out.append({"src_partition": r["src_partition"], "src_offset": r["src_offset"], **rec})
    return out


def trades(raw_rows):
    out = []
    for r in raw_rows:
        if label(r["key"]) != "trade":
            continue
        m = parse("Trade", r["value"])
        rec = {c: (None if m is None else getattr(m, c)) for c in wire.TRADE_COLUMNS}
        out.append({"src_partition": r["src_partition"], "src_offset": r["src_offset"], **rec})
    return out


def instruments(raw_rows):
    out = []
    for r in raw_rows:
        if label(r["key"]) != "elixir_instrument":
            continue
        m = parse("ElixirInstrument", r["value"])
        if m is None:
            rec = {c: None for c in wire.INSTRUMENT_COLUMNS}
        else:
            rec = {c: getattr(m, c) for c in ["ds", "instance", "market_type", "event_time", "log_time"]}
            rec["columns"] = list(m.columns)
            rec["rows"] = [(row.code, list(row.data)) for row in m.rows]
        out.append({"src_partition": r["src_partition"], "src_offset": r["src_offset"], **rec})
    return out


def view(rec, values):
    return {
        "src_partition": rec["src_partition"],
        "src_offset": rec["src_offset"],
        "ds": ms_ts(rec["ds"]),
        "instance": rec["instance"],
        "market_type": rec["market_type"],
        "event_time": ms_ts(rec["event_time"]),
        "log_time": us_ts(rec["log_time"]),
        **{v: rec[v] for v in values},
    }


def positions(instrument_records):
    metrics = ["target_position", "real_position", "market_value", "target_market_value", "server_position"]
    out = []
    for rec in instrument_records:
        if rec["rows"] is None:
            continue
        for pos, (code, data) in enumerate(rec["rows"]):
            row = view(rec, [])
            row.update(row_pos=pos, code=code)
            for m in metrics:
                i = rec["columns"].index(m) if m in rec["columns"] else None
                row[m] = data[i] if i is not None and i < len(data) else None
            out.append(row)
    return out


def window_start(ts: dt.datetime, seconds: int) -> dt.datetime:
    s = int((ts - EPOCH).total_seconds())
    return EPOCH + dt.timedelta(seconds=s - s % seconds)


def _mean(values):
    vals = [v for v in values if v is not None]
    return None if not vals else math.fsum(vals) / len(vals) if not any(math.isnan(v) for v in vals) else math.nan


def _sum(values):
    vals = [v for v in values if v is not None]
    return None if not vals else (math.nan if any(math.isnan(v) for v in vals) else math.fsum(vals))


def tumbling(rows, seconds, keys, aggs):
    groups = defaultdict(list)
    for r in rows:
        if r["event_time"] is None:
            continue
        groups[(window_start(r["event_time"], seconds), *[r[k] for k in keys])].append(r)
    out = []
    for key, members in groups.items():
        row = {"time": key[0], **dict(zip(keys, key[1:]))}
        for name, (fn, col) in aggs.items():
            row[name] = {"avg": _mean, "sum": _sum}[fn]([m[col] for m in members])
        out.append(row)
    return out


def moving_avg(points, frame=16):
    by_instance = defaultdict(list)
    for p in points:
        by_instance[p["instance"]].append(p)
    out = []
    for rows in by_instance.values():
        rows.sort(key=lambda p: (p["time"], p["src_partition"], p["src_offset"]))
        for i, p in enumerate(rows):
            window = [q["market_value"] for q in rows[max(0, i - frame + 1): i + 1]]
            out.append({**p, "moving_avg_15min": _mean(window)})
    return out


def canon(v, digits=6):
    """Sort key of a value: floats rounded coarsely, NaN as a marker."""
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.{digits}g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canon(x, digits) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    return ("v", v)


def close(x, y) -> bool:
    """Equal values, floats to a relative 1e-9, NaN equal to NaN, recursively."""
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    if isinstance(x, (bytes, bytearray)) and isinstance(y, (bytes, bytearray)):
        return bytes(x) == bytes(y)
    return x == y


def assert_same_rows(actual, expected, columns):
    """Multisets of rows equal, floats to a relative 1e-9, NaN equal to NaN."""
    def ordered(rows):
        values = [tuple(r[c] for c in columns) for r in rows]
        return sorted(values, key=lambda row: repr(tuple(canon(v) for v in row)))

    a, e = ordered(actual), ordered(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert close(x, y), f"row differs:\n  got      {x}\n  expected {y}"
