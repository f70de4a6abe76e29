"""Protocol Buffers wire schemas of the topic and their batch decoders.

The topic carries one key message (``DataKey``) and three payload messages
(``AccountSnapshot``, ``Trade``, ``ElixirInstrument``).  Their field tables are
written once here; the protobuf descriptors used for parsing and the Spark
struct types of the decoded records both derive from them.

Decoding runs on executors, one Arrow batch at a time, on the upb protobuf
runtime, so it follows proto3 exactly: absent fields take their defaults,
empty bytes are a message of defaults, unknown fields and fields of an
unexpected wire type are skipped, a repeated scalar keeps its last value,
repeated doubles may be packed or not.  NULL input and bytes that fail to
parse (truncation, invalid UTF-8, zero tag, stray end-group tag, a packed
block whose length is not a multiple of 8) give a NULL record.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError

_FD = descriptor_pb2.FieldDescriptorProto

# Wire schema of each message: (field name, field number, proto type).
# Field numbers are fixed by the producers of the topic.
DATA_KEY_FIELDS = [
    ("stream", 1, "string"),
    ("pan", 2, "string"),
]

ACCOUNT_SNAPSHOT_FIELDS = [
    ("ds", 1, "int64"),
    ("instance", 2, "string"),
    ("market_type", 3, "string"),
    ("event_time", 4, "int64"),
    ("log_time", 5, "int64"),
    ("total_value", 11, "double"),
    ("cash", 12, "double"),
    ("market_value", 13, "double"),
    ("margin", 14, "double"),
    ("commission", 15, "double"),
    ("server_margin", 16, "double"),
    ("server_commission", 17, "double"),
    ("daily_pnl", 18, "double"),
    ("frozen_cash", 19, "double"),
]

TRADE_FIELDS = [
    ("ds", 1, "int64"),
    ("instance", 2, "string"),
    ("market_type", 3, "string"),
    ("trade_id", 4, "string"),
    ("event_time", 5, "int64"),
    ("log_time", 6, "int64"),
    ("order_ref", 11, "string"),
    ("code", 12, "string"),
    ("direction", 13, "string"),
    ("offset", 14, "string"),
    ("value", 15, "double"),
    ("price", 16, "double"),
    ("volume", 17, "double"),
]

ELIXIR_INSTRUMENT_FIELDS = [
    ("ds", 1, "int64"),
    ("instance", 2, "string"),
    ("market_type", 3, "string"),
    ("event_time", 4, "int64"),
    ("log_time", 5, "int64"),
    ("columns", 11, "repeated string"),
    ("rows", 12, "repeated Row"),
]

ELIXIR_ROW_FIELDS = [
    ("code", 1, "string"),
    ("data", 2, "repeated double"),
]

# Column order of each decoded record, as the typed tables present it.
SNAPSHOT_COLUMNS = [
    "ds", "instance", "market_type", "event_time", "log_time",
    "total_value", "cash", "frozen_cash", "daily_pnl", "market_value", "margin",
    "commission", "server_margin", "server_commission",
]
TRADE_COLUMNS = [name for name, _, _ in TRADE_FIELDS]
INSTRUMENT_COLUMNS = [name for name, _, _ in ELIXIR_INSTRUMENT_FIELDS]

# Stream labels carried in DataKey.stream, one per payload message.
SNAPSHOT_STREAM = "account_snapshot"
TRADE_STREAM = "trade"
INSTRUMENT_STREAM = "elixir_instrument"
KNOWN_STREAMS = (SNAPSHOT_STREAM, TRADE_STREAM, INSTRUMENT_STREAM)

_PROTO_TYPES = {
    "string": _FD.TYPE_STRING,
    "int64": _FD.TYPE_INT64,
    "double": _FD.TYPE_DOUBLE,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int64": pa.int64(),
    "double": pa.float64(),
}
_SPARK_TYPES = {"string": "string", "int64": "bigint", "double": "double"}

_PACKAGE = "tapewire.wire"


def _add_fields(message, fields):
    for name, number, kind in fields:
        repeated = kind.startswith("repeated ")
        base = kind.removeprefix("repeated ")
        field = message.field.add(name=name, number=number)
        field.label = _FD.LABEL_REPEATED if repeated else _FD.LABEL_OPTIONAL
        if base in _PROTO_TYPES:
            field.type = _PROTO_TYPES[base]
        else:
            field.type = _FD.TYPE_MESSAGE
            field.type_name = f".{_PACKAGE}.{message.name}.{base}"


def _file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    fdp = descriptor_pb2.FileDescriptorProto(
        name="tapewire_wire.proto", package=_PACKAGE, syntax="proto3"
    )
    _add_fields(fdp.message_type.add(name="DataKey"), DATA_KEY_FIELDS)
    _add_fields(fdp.message_type.add(name="AccountSnapshot"), ACCOUNT_SNAPSHOT_FIELDS)
    _add_fields(fdp.message_type.add(name="Trade"), TRADE_FIELDS)
    instrument = fdp.message_type.add(name="ElixirInstrument")
    _add_fields(instrument.nested_type.add(name="Row"), ELIXIR_ROW_FIELDS)
    _add_fields(instrument, ELIXIR_INSTRUMENT_FIELDS)
    return fdp


@functools.cache
def message_classes() -> dict[str, type]:
    """Message classes by name, built once per Python process."""
    pool = descriptor_pool.DescriptorPool()
    pool.Add(_file_descriptor())
    names = ["DataKey", "AccountSnapshot", "Trade", "ElixirInstrument"]
    return {
        name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{name}"))
        for name in names
    }


# ---------------------------------------------------------------------------
# Spark and Arrow types of the decoded records

def _scalar_fields(fields, order):
    kinds = {name: kind for name, _, kind in fields}
    return [(name, kinds[name]) for name in order]


def _spark_struct(pairs) -> str:
    return "struct<" + ",".join(f"`{n}`:{_SPARK_TYPES[k]}" for n, k in pairs) + ">"


KEY_PAIRS = _scalar_fields(DATA_KEY_FIELDS, ["stream", "pan"])
SNAPSHOT_PAIRS = _scalar_fields(ACCOUNT_SNAPSHOT_FIELDS, SNAPSHOT_COLUMNS)
TRADE_PAIRS = _scalar_fields(TRADE_FIELDS, TRADE_COLUMNS)
_INSTRUMENT_SCALARS = _scalar_fields(ELIXIR_INSTRUMENT_FIELDS, ["ds", "instance", "market_type", "event_time", "log_time"])

KEY_STRUCT = _spark_struct(KEY_PAIRS)
SNAPSHOT_STRUCT = _spark_struct(SNAPSHOT_PAIRS)
TRADE_STRUCT = _spark_struct(TRADE_PAIRS)
INSTRUMENT_ROW_STRUCT = "struct<code:string,data:array<double>>"
INSTRUMENT_STRUCT = (
    _spark_struct(_INSTRUMENT_SCALARS)[:-1]
    + f",columns:array<string>,rows:array<{INSTRUMENT_ROW_STRUCT}>>"
)

_ARROW_ROW = pa.struct([("code", pa.string()), ("data", pa.list_(pa.float64()))])


def _arrow_struct(pairs) -> pa.StructType:
    return pa.struct([(n, _ARROW_TYPES[k]) for n, k in pairs])


_ARROW_KEY = _arrow_struct(KEY_PAIRS)
_ARROW_SNAPSHOT = _arrow_struct(SNAPSHOT_PAIRS)
_ARROW_TRADE = _arrow_struct(TRADE_PAIRS)
_ARROW_INSTRUMENT = pa.struct(
    list(_arrow_struct(_INSTRUMENT_SCALARS))
    + [("columns", pa.list_(pa.string())), ("rows", pa.list_(_ARROW_ROW))]
)


# ---------------------------------------------------------------------------
# Batch decoders: Arrow binary array in, Arrow struct array out

# Payload bytes of instrument reports that are held as Python objects at a time.
SLICE_BYTES = 1 << 20


def _parse(cls, payload):
    """Parsed message, or None for NULL input or bytes that do not parse."""
    if payload is None:
        return None
    try:
        return cls.FromString(payload)
    except DecodeError:
        return None


def _decode_flat(values: pa.Array, cls, pairs, arrow_type: pa.StructType) -> pa.Array:
    names = [n for n, _ in pairs]
    columns = {n: [] for n in names}
    missing = []
    for payload in values.to_pylist():
        msg = _parse(cls, payload)
        missing.append(msg is None)
        for n in names:
            columns[n].append(None if msg is None else getattr(msg, n))
    arrays = [pa.array(columns[n], type=arrow_type.field(n).type) for n in names]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type), mask=pa.array(missing, pa.bool_()))


def decode_keys(keys: pa.Array) -> pa.Array:
    """DataKey bytes to ``struct<stream, pan>``; NULL where the key is NULL or malformed."""
    return _decode_flat(keys, message_classes()["DataKey"], KEY_PAIRS, _ARROW_KEY)


def decode_snapshots(values: pa.Array) -> pa.Array:
    """AccountSnapshot bytes to a record of its 14 fields."""
    return _decode_flat(values, message_classes()["AccountSnapshot"], SNAPSHOT_PAIRS, _ARROW_SNAPSHOT)


def decode_trades(values: pa.Array) -> pa.Array:
    """Trade bytes to a record of its 13 fields, trade id and log time included."""
    return _decode_flat(values, message_classes()["Trade"], TRADE_PAIRS, _ARROW_TRADE)


def _slices(values: pa.Array) -> list[pa.Array]:
    """``values`` in consecutive parts of about ``SLICE_BYTES`` of payload each; a longer payload is not split."""
    sizes = pc.binary_length(values.cast(pa.large_binary()))
    blocks = pc.cumulative_sum(pc.fill_null(sizes, 0)).to_numpy(zero_copy_only=False) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(values)]
    return [values.slice(start, end - start) for start, end in itertools.pairwise(starts)]


def decode_instruments(values: pa.Array) -> pa.Array:
    """ElixirInstrument bytes to a record with typed rows ``array<struct<code, data>>``.

    A number takes several times its wire size as a Python object, so a batch
    is decoded in slices: only one slice at a time exists as Python objects.
    """
    return pa.concat_arrays([_decode_reports(part) for part in _slices(values)])


def _decode_reports(values: pa.Array) -> pa.Array:
    """One slice of reports.

    Nested lists are built columnar (flat values plus offsets), since a
    report may hold hundreds of rows.
    """
    cls = message_classes()["ElixirInstrument"]
    scalars = [n for n, _ in _INSTRUMENT_SCALARS]
    columns = {n: [] for n in scalars}
    names, name_offsets = [], [0]
    codes, numbers, number_offsets, row_offsets = [], [], [0], [0]
    missing = []
    for payload in values.to_pylist():
        msg = _parse(cls, payload)
        missing.append(msg is None)
        if msg is None:
            for n in scalars:
                columns[n].append(None)
        else:
            for n in scalars:
                columns[n].append(getattr(msg, n))
            names.extend(msg.columns)
            for row in msg.rows:
                codes.append(row.code)
                numbers.extend(row.data)
                number_offsets.append(len(numbers))
        name_offsets.append(len(names))
        row_offsets.append(len(codes))
    mask = pa.array(missing, pa.bool_())
    data = pa.ListArray.from_arrays(pa.array(number_offsets, pa.int32()), pa.array(numbers, pa.float64()))
    rows = pa.StructArray.from_arrays([pa.array(codes, pa.string()), data], fields=list(_ARROW_ROW))
    arrays = [pa.array(columns[n], type=_ARROW_INSTRUMENT.field(n).type) for n in scalars]
    arrays.append(
        pa.ListArray.from_arrays(pa.array(name_offsets, pa.int32()), pa.array(names, pa.string()), mask=mask)
    )
    arrays.append(pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), rows, mask=mask))
    return pa.StructArray.from_arrays(arrays, fields=list(_ARROW_INSTRUMENT), mask=mask)


_CLASS_BY_STREAM = {
    SNAPSHOT_STREAM: "AccountSnapshot",
    TRADE_STREAM: "Trade",
    INSTRUMENT_STREAM: "ElixirInstrument",
}


# Fields every payload message carries, whatever its stream.
HEADER_COLUMNS = ["ds", "instance", "market_type", "event_time", "log_time"]
HEADER_PAIRS = _scalar_fields(ACCOUNT_SNAPSHOT_FIELDS, HEADER_COLUMNS)
HEADER_STRUCT = _spark_struct(HEADER_PAIRS)
_ARROW_HEADER = _arrow_struct(HEADER_PAIRS)


def decode_headers(streams: pa.Array, values: pa.Array) -> pa.Array:
    """The fields all payloads share, each parsed as the message its stream label names.

    NULL where the label is not one of the three streams or the payload does
    not parse.  Instrument rows are skipped over, not built.
    """
    classes = message_classes()
    columns = {n: [] for n in HEADER_COLUMNS}
    missing = []
    for stream, payload in zip(streams.to_pylist(), values.to_pylist()):
        name = _CLASS_BY_STREAM.get(stream)
        msg = None if name is None else _parse(classes[name], payload)
        missing.append(msg is None)
        for n in HEADER_COLUMNS:
            columns[n].append(None if msg is None else getattr(msg, n))
    arrays = [pa.array(columns[n], type=_ARROW_HEADER.field(n).type) for n in HEADER_COLUMNS]
    return pa.StructArray.from_arrays(arrays, fields=list(_ARROW_HEADER), mask=pa.array(missing, pa.bool_()))


def payload_failures(streams: pa.Array, values: pa.Array) -> pa.Array:
    """True where a known stream's payload is NULL or does not parse as its message.

    Rows with an unknown or NULL label give NULL: their payload has no type to check.
    """
    classes = message_classes()
    out = []
    for stream, payload in zip(streams.to_pylist(), values.to_pylist()):
        name = _CLASS_BY_STREAM.get(stream)
        if name is None:
            out.append(None)
        else:
            out.append(_parse(classes[name], payload) is None)
    return pa.array(out, pa.bool_())
