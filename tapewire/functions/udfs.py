"""Spark column functions that decode topic bytes.

Each decoder is an Arrow-batched UDF: the executor hands a whole column batch
to the protobuf runtime and gets a typed struct column back, with no per-row
round trip between the JVM and Python.  They are marked nondeterministic so
that Catalyst evaluates each one once per row: otherwise a filter on a field
of the decoded struct would be pushed below the projection and decode twice.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapewire.functions import wire
from tapewire.functions.shipping import ship_package


def _key(keys: pa.Array) -> pa.Array:
    return wire.decode_keys(keys)


def _snapshot(values: pa.Array) -> pa.Array:
    return wire.decode_snapshots(values)


def _trade(values: pa.Array) -> pa.Array:
    return wire.decode_trades(values)


def _instrument(values: pa.Array) -> pa.Array:
    return wire.decode_instruments(values)


def _header(streams: pa.Array, values: pa.Array) -> pa.Array:
    return wire.decode_headers(streams, values)


def _payload_failed(streams: pa.Array, values: pa.Array) -> pa.Array:
    return wire.payload_failures(streams, values)


def _udfs() -> dict:
    """The UDF objects, with the package shipped to the session in use."""
    ship_package()
    return _built()


@functools.cache
def _built() -> dict:
    return {
        "key": F.arrow_udf(_key, wire.KEY_STRUCT).asNondeterministic(),
        "snapshot": F.arrow_udf(_snapshot, wire.SNAPSHOT_STRUCT).asNondeterministic(),
        "trade": F.arrow_udf(_trade, wire.TRADE_STRUCT).asNondeterministic(),
        "instrument": F.arrow_udf(_instrument, wire.INSTRUMENT_STRUCT).asNondeterministic(),
        "header": F.arrow_udf(_header, wire.HEADER_STRUCT).asNondeterministic(),
        "payload_failed": F.arrow_udf(_payload_failed, "boolean").asNondeterministic(),
    }


def decode_key(key: Column | str) -> Column:
    """``struct<stream, pan>`` of a DataKey column; NULL for NULL or malformed keys."""
    return _udfs()["key"](key)


def decode_snapshot(value: Column | str) -> Column:
    """Typed AccountSnapshot record of a payload column."""
    return _udfs()["snapshot"](value)


def decode_trade(value: Column | str) -> Column:
    """Typed Trade record of a payload column."""
    return _udfs()["trade"](value)


def decode_instrument(value: Column | str) -> Column:
    """ElixirInstrument record with typed ``rows array<struct<code, data>>``."""
    return _udfs()["instrument"](value)


def decode_header(stream: Column | str, value: Column | str) -> Column:
    """``struct<ds, instance, market_type, event_time, log_time>`` of a payload, parsed by its stream label.

    NULL for a label other than the three streams or a payload that does not parse.
    """
    return _udfs()["header"](stream, value)


def payload_failed(stream: Column | str, value: Column | str) -> Column:
    """True where the payload of a known stream is NULL or malformed for its type."""
    return _udfs()["payload_failed"](stream, value)


# SQL names of the decoders, as callers of the SQL surface know them.
SQL_FUNCTIONS = {
    "proto_header_decode": "key",
    "proto_decode_snapshot": "snapshot",
    "proto_decode_trade": "trade",
    "proto_decode_elixir_instrument": "instrument",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the four decoders as SQL functions of this session."""
    ship_package(spark)
    for name, decoder in SQL_FUNCTIONS.items():
        spark.udf.register(name, _udfs()[decoder])
    return list(SQL_FUNCTIONS)
