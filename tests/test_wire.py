"""Fixed byte vectors for the wire decoders: field numbers, types and proto3 rules."""

import math
import tracemalloc

import pyarrow as pa
import pytest
from topic_builder import instrument

from tapewire.functions import wire


def decode(fn, hexes):
    values = pa.array([None if h is None else bytes.fromhex(h) for h in hexes], pa.binary())
    return fn(values).to_pylist()


@pytest.mark.parametrize(
    "hex_key, expected",
    [
        ("0a057472616465120170", {"stream": "trade", "pan": "p"}),
        ("", {"stream": "", "pan": ""}),
        ("0a057472", None),  # truncated
        ("0a01ff", None),  # invalid UTF-8
        ("00", None),  # tag zero
        ("0a01610c", None),  # stray end-group tag
        ("0a01610a0162", {"stream": "b", "pan": ""}),  # last value wins
        ("0a01611807", {"stream": "a", "pan": ""}),  # unknown field skipped
        ("0801", {"stream": "", "pan": ""}),  # wrong wire type skipped
        (None, None),
    ],
)
def test_key_vectors(hex_key, expected):
    assert decode(wire.decode_keys, [hex_key]) == [expected]


def test_snapshot_vector():
    (rec,) = decode(
        wire.decode_snapshots,
        ["12016120cf0f590000000000005940610000000000003940910100000000000000c09901000000000000f03f"],
    )
    assert rec["instance"] == "a"
    assert rec["event_time"] == 1999
    assert rec["total_value"] == 100.0
    assert rec["cash"] == 25.0
    assert rec["daily_pnl"] == -2.0
    assert rec["frozen_cash"] == 1.0
    assert rec["ds"] == 0 and rec["market_type"] == "" and rec["margin"] == 0.0
    assert list(rec) == wire.SNAPSHOT_COLUMNS


def test_snapshot_negative_varint_and_truncation():
    neg, bad = decode(wire.decode_snapshots, ["08ffffffffffffffffff01", "1205"])
    assert neg["ds"] == -1
    assert bad is None


TRADE_HEX = "12016122017428cf0f3080897a6a0142790000000000002440"


def test_trade_vector_keeps_trade_id_and_log_time():
    (rec,) = decode(wire.decode_trades, [TRADE_HEX])
    assert rec["instance"] == "a"
    assert rec["trade_id"] == "t"
    assert rec["event_time"] == 1999
    assert rec["log_time"] == 2000000
    assert rec["direction"] == "B"
    assert rec["value"] == 10.0
    assert list(rec) == wire.TRADE_COLUMNS


def test_trade_bytes_read_as_snapshot_decode_with_wrong_meaning():
    (rec,) = decode(wire.decode_snapshots, [TRADE_HEX])
    assert rec["instance"] == "a"
    assert rec["log_time"] == 1999


def test_instrument_vector():
    (rec,) = decode(
        wire.decode_instruments,
        ["1201615a01785a017962150a01411210000000000000f03f0000000000000040"],
    )
    assert rec["instance"] == "a"
    assert rec["columns"] == ["x", "y"]
    assert rec["rows"] == [{"code": "A", "data": [1.0, 2.0]}]


def row_in_report(row_hex: str) -> str:
    body = bytes.fromhex(row_hex)
    return ("62" + bytes([len(body)]).hex() + row_hex)


def test_instrument_row_unpacked_doubles_and_bad_packed_length():
    good, bad = decode(
        wire.decode_instruments,
        [row_in_report("0a014111000000000000f03f110000000000000040"), row_in_report("1203000000")],
    )
    assert good["rows"] == [{"code": "A", "data": [1.0, 2.0]}]
    assert bad is None


def test_decoding_more_reports_holds_no_more_python_objects():
    made_up = instrument(["real_position"], [("a", [i + 0.5 for i in range(2000)])] * 8, instance="x")

    def peak(reports: int) -> int:
        batch = pa.array([made_up] * reports, pa.binary())
        wire.decode_instruments(batch.slice(0, 1))
        tracemalloc.start()
        try:
            assert len(wire.decode_instruments(batch)) == reports
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(80) < 1.5 * peak(20)


def test_slices_of_a_batch_decode_like_single_reports(monkeypatch):
    made_up = [instrument(["m", "n"], [("a", [i, 0.5]), ("b", [])][: i % 3], instance=f"i{i}") for i in range(12)]
    payloads = [None, *made_up[:5], b"", b"\x00", None, *made_up[5:], None]
    alone = [wire.decode_instruments(pa.array([p], pa.binary())).to_pylist()[0] for p in payloads]
    for size in (1, 40, 100, 1 << 20):
        monkeypatch.setattr(wire, "SLICE_BYTES", size)
        assert wire.decode_instruments(pa.array(payloads, pa.binary())).to_pylist() == alone
    assert wire.decode_instruments(pa.array([], pa.binary())).to_pylist() == []
    assert wire.decode_instruments(pa.nulls(2)).to_pylist() == [None, None]


def test_empty_payload_is_all_defaults():
    (snap,) = decode(wire.decode_snapshots, [""])
    assert snap == {c: ("" if c in ("instance", "market_type") else 0 if c in ("ds", "event_time", "log_time") else 0.0) for c in wire.SNAPSHOT_COLUMNS}
    (inst,) = decode(wire.decode_instruments, [""])
    assert inst["columns"] == [] and inst["rows"] == []


def test_nan_survives():
    cls = wire.message_classes()["AccountSnapshot"]
    (rec,) = decode(wire.decode_snapshots, [cls(cash=math.nan).SerializeToString().hex()])
    assert math.isnan(rec["cash"])


def test_payload_failures_only_for_known_streams():
    streams = pa.array(["trade", "trade", "nope", None, "account_snapshot"])
    values = pa.array([bytes.fromhex(TRADE_HEX), None, b"\x00", b"\x00", bytes.fromhex("1205")], pa.binary())
    assert wire.payload_failures(streams, values).to_pylist() == [False, True, None, None, True]


def test_headers_match_the_full_decoders(odd_dir):
    """Header decoding of every odd topic row equals the common fields of its stream's full decoder."""
    import pyarrow.parquet as pq

    from tapewire.functions.wire import HEADER_COLUMNS

    table = pq.read_table(f"{odd_dir}/topic_messages.parquet", columns=["key", "value"])
    keys = wire.decode_keys(table["key"].combine_chunks()).to_pylist()
    streams = pa.array([None if k is None else k["stream"] for k in keys], pa.string())
    values = table["value"].combine_chunks()
    headers = wire.decode_headers(streams, values).to_pylist()
    full = {
        wire.SNAPSHOT_STREAM: wire.decode_snapshots(values).to_pylist(),
        wire.TRADE_STREAM: wire.decode_trades(values).to_pylist(),
        wire.INSTRUMENT_STREAM: wire.decode_instruments(values).to_pylist(),
    }
    seen = set()
    for i, (stream, header) in enumerate(zip(streams.to_pylist(), headers)):
        record = full[stream][i] if stream in full else None
        expected = None if record is None else {c: record[c] for c in HEADER_COLUMNS}
        assert header == expected, (i, stream)
        seen.add((stream in full, header is None))
    # Decoded rows, undecodable payloads of known streams, and other labels all occur.
    assert seen == {(True, False), (True, True), (False, True)}
