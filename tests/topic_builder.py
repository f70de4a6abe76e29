"""Small raw-topic tables built in tests: encoded messages plus odd rows."""

from __future__ import annotations

import datetime as dt

from tapewire.functions import wire

BROKER_TS = dt.datetime(2024, 1, 1)
T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def key(stream: str, pan: str = "") -> bytes:
    return wire.message_classes()["DataKey"](stream=stream, pan=pan).SerializeToString()


def snapshot(**fields) -> bytes:
    return wire.message_classes()["AccountSnapshot"](**fields).SerializeToString()


def trade(**fields) -> bytes:
    return wire.message_classes()["Trade"](**fields).SerializeToString()


def instrument(columns, rows, **fields) -> bytes:
    cls = wire.message_classes()["ElixirInstrument"]
    msg = cls(columns=list(columns), **fields)
    for code, data in rows:
        msg.rows.add(code=code, data=list(data))
    return msg.SerializeToString()


class Topic:
    """Accumulates raw rows with increasing offsets per partition."""

    def __init__(self):
        self.rows = []
        self.next_offset = {}

    def add(self, key_bytes, value_bytes, partition: int = 0, repeat: int = 1):
        offset = self.next_offset.get(partition, 0)
        self.next_offset[partition] = offset + 1
        for _ in range(repeat):
            self.rows.append(
                {
                    "src_partition": partition,
                    "src_offset": offset,
                    "key": key_bytes,
                    "value": value_bytes,
                    "broker_ts": BROKER_TS,
                }
            )
        return self

    def frame(self, spark):
        from tapewire.sources.topic import RAW_SCHEMA

        return spark.createDataFrame(self.rows, RAW_SCHEMA)
