"""Append-only stored views kept current by Structured Streaming.

Row-level results (the raw topic, decoded records, typed views) only ever
gain rows, so they go to Spark's file sink in append mode.  The sink commits
each micro-batch in its own metadata log, keyed by batch id, and the query's
checkpoint records which source files were consumed: a stopped or failed
query restarts where it left off, without losing or duplicating rows.
Readers use ``spark.read.parquet(path)``, which honours the sink's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"availableNow": True}``."""
    return writer.trigger(**trigger) if trigger else writer


def materialize_view(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep ``stream``'s rows stored as a Parquet table at ``path``."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def ingest_topic(
    raw_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the raw topic as delivered: nothing decoded, filtered or merged."""
    return materialize_view(raw_stream, path, checkpoint, trigger, query_name=None)
