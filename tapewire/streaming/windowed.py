"""Windowed metrics kept current on a stream, late rows included.

The topic has no watermark, so a row that arrives hours late must still
revise its old window.  The metric's own aggregation runs on the stream in
``update`` output mode with no watermark: Spark keeps every window's partial
aggregate in the state store (persisted in the checkpoint) and emits, each
micro-batch, the full current value of every window the batch touched.
Those rows are upserted into the stored table (see ``upserts``), so after
any number of restarts the table equals the batch metric over every row
delivered so far.

State grows with windows times keys, so it is kept in Spark's RocksDB state
store (off-heap, spilling to local disk, with changelog checkpoints) rather
than in executor memory.  ``watermark`` opts into bounding it: windows older
than the watermark are dropped from state and rows later than it are
ignored, which changes results for late data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewire.streaming.sinks import with_trigger
from tapewire.streaming.upserts import read_upserted, upsert_writer


ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the session and put back what it had.  A query started meanwhile keeps them."""
    earlier = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def maintain_windowed_view(
    view_stream: DataFrame,
    metric: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str | None = None,
    rocksdb_state: bool = True,
) -> StreamingQuery:
    """Run ``metric`` over ``view_stream`` and keep its current rows stored at ``table``.

    Without ``rocksdb_state`` the query uses the session's own state store.
    """
    source = view_stream if watermark is None else view_stream.withWatermark("event_time", watermark)
    writer = (
        metric(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_writer(table))
    )
    with session_settings(view_stream.sparkSession, ROCKSDB_STATE if rocksdb_state else {}):
        return with_trigger(writer, trigger).start()


def read_windowed_view(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The stored metric as it stands: the latest value of each window and key."""
    return read_upserted(spark, table, keys).select(*columns)
