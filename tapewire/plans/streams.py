"""Streaming jobs over stored topic segments, with a stop and a restart.

Each job reads ``topic_messages`` as a stream from its start to its end and
stops; then it restarts from the same checkpoint with ``topic_replay`` (what a
consumer receives after reconnecting) as the continuation, and returns the
stored view.  The file source's checkpoint makes the restart read only the new
segment; the sinks make each micro-batch land exactly once.  With a Kafka
source (``tapewire.sources.topic.read_kafka_stream``) the same writers run
unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewire.operators import decode, metrics
from tapewire.operators.metrics import METRIC_KEYS
from tapewire.plans import jobs
from tapewire.plans.storage import DATE_PARTITION, run_dir, utc_date
from tapewire.sources.topic import RAW_SCHEMA, read_topic_stream, spread
from tapewire.streaming import holdings, silence
from tapewire.streaming.moving_avg import maintain_moving_avg, read_moving_avg
from tapewire.streaming.sinks import ingest_topic as ingest_raw
from tapewire.streaming.sinks import materialize_view
from tapewire.streaming.windowed import maintain_windowed_view, read_windowed_view

log = logging.getLogger(__name__)

RUN_ONCE = {"availableNow": True}

# Topic segments delivered before the stop, and the full list after the restart.
FIRST_DELIVERY = [jobs.TOPIC_TABLE]
AFTER_RESTART = [jobs.TOPIC_TABLE, jobs.REPLAY_TABLE]


def deliver_with_restart(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Callable[[DataFrame, str, str], StreamingQuery],
    decodes: bool = True,
) -> str:
    """Run ``start(raw_stream, base, checkpoint)`` to the end of the topic, stop, resume.

    Returns the run's base folder, where ``start`` keeps its table.
    Each delivery's micro-batch progress is logged (see ``delivery_progress``).
    Jobs that decode payloads deal their scans out if the session asks for it.
    """
    base = run_dir(spark, name)
    checkpoint = f"{base}/checkpoint"
    for label, segments in (("first", FIRST_DELIVERY), ("after_restart", AFTER_RESTART)):
        raw = read_topic_stream(spark, data_dir, segments)
        query = start(spread(raw) if decodes else raw, base, checkpoint)
        query.awaitTermination()
        summary = delivery_progress(query)
        log.info(
            "%s %s delivery: %d micro-batches, %d input rows, %d ms",
            name, label, summary["batches"], summary["input_rows"], sum(summary["batch_ms"]),
            extra={"job": name, "delivery": label, "progress": summary},
        )
    return base


def delivery_progress(query: StreamingQuery) -> dict:
    """Micro-batch times, input rows and state-store rows of a finished run of ``query``.

    ``state_rows_total`` is the state kept after the run's last batch, summed over
    stateful operators; ``state_rows_updated`` counts rows written over the run.
    Batches that read nothing (the final check of an ``availableNow`` run) are left out.
    """
    batches = [p for p in query.recentProgress if p.numInputRows > 0]
    last_state = batches[-1].stateOperators if batches else []
    return {
        "batches": len(batches),
        "batch_ms": [p.batchDuration for p in batches],
        "input_rows": sum(p.numInputRows for p in batches),
        "state_rows_total": sum(op.numRowsTotal for op in last_state),
        "state_rows_updated": sum(op.numRowsUpdated for b in batches for op in b.stateOperators),
        "state_memory_bytes": sum(op.memoryUsedBytes for op in last_state),
    }


def _append_job(name: str, transform: Callable[[DataFrame], DataFrame], date_of: str | None = None):
    """A job keeping ``transform`` of the topic stored, partitioned by the UTC date of ``date_of``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        def start(raw, base, checkpoint):
            rows, by = transform(raw), None
            if date_of is not None:
                rows, by = rows.withColumn(DATE_PARTITION, utc_date(date_of)), [DATE_PARTITION]
            return materialize_view(rows, f"{base}/table", checkpoint, RUN_ONCE, partition_by=by)

        base = deliver_with_restart(spark, data_dir, name, start)
        # The schema is given, as a table without rows has no file to read it from.
        schema = transform(spark.createDataFrame([], RAW_SCHEMA)).schema
        return spark.read.schema(schema).parquet(f"{base}/table").drop(DATE_PARTITION)

    job.__name__ = name
    job.__doc__ = f"Stored {name.replace('_', ' ')}, kept current across a stop and restart."
    return job


def ingest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic kept as delivered: every row of both deliveries, bytes untouched."""

    def start(raw, base, checkpoint):
        return ingest_raw(raw, f"{base}/table", checkpoint, RUN_ONCE)

    base = deliver_with_restart(spark, data_dir, "ingest_topic", start, decodes=False)
    return spark.read.parquet(f"{base}/table")


materialize_snapshots = _append_job("materialize_snapshots", jobs.snapshot_records)
materialize_trades = _append_job("materialize_trades", jobs.trade_records)
materialize_instruments = _append_job(
    "materialize_instruments", lambda raw: decode.instrument_rows_as_json(jobs.instrument_records(raw))
)
snapshot_view_stream = _append_job("snapshot_view_stream", jobs.snapshot_view_of, date_of="event_time")
trade_view_stream = _append_job("trade_view_stream", jobs.trade_view_of, date_of="event_time")
position_view_stream = _append_job("position_view_stream", jobs.position_view_of, date_of="event_time")


def _columns_of(spark: SparkSession, metric, view) -> list[str]:
    return metric(view(spark.createDataFrame([], "src_partition int, src_offset bigint, key binary, value binary"))).columns


def windowed_job(
    name: str,
    metric: Callable[[DataFrame], DataFrame],
    view: Callable[[DataFrame], DataFrame],
    keys: list[str],
    watermark: str | None = None,
):
    """A job keeping ``metric`` over ``view`` of the topic current, late rows included."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        def start(raw, base, checkpoint):
            return maintain_windowed_view(view(raw), metric, f"{base}/table", checkpoint, RUN_ONCE, watermark)

        base = deliver_with_restart(spark, data_dir, name, start)
        return read_windowed_view(spark, f"{base}/table", keys, _columns_of(spark, metric, view))

    job.__name__ = name
    job.__doc__ = f"Stored {name.replace('_', ' ')}, windows revised by late rows."
    return job


cash_1min_stream = windowed_job(
    "cash_1min_stream", metrics.cash_1min, jobs.snapshot_view_of, METRIC_KEYS["cash_1min"]
)
pnl_1min_stream = windowed_job("pnl_1min_stream", metrics.pnl_1min, jobs.snapshot_view_of, METRIC_KEYS["pnl_1min"])
traded_value_15min_stream = windowed_job(
    "traded_value_15min_stream", metrics.traded_value_15min, jobs.trade_view_of, METRIC_KEYS["traded_value_15min"]
)
traded_value_30min_stream = windowed_job(
    "traded_value_30min_stream", metrics.traded_value_30min, jobs.trade_view_of, METRIC_KEYS["traded_value_30min"]
)
traded_value_by_direction_stream = windowed_job(
    "traded_value_by_direction_stream",
    metrics.traded_value_by_direction,
    jobs.trade_view_of,
    METRIC_KEYS["traded_value_by_direction"],
)
market_value_1min_stream = windowed_job(
    "market_value_1min_stream", metrics.market_value_1min, jobs.position_view_of, METRIC_KEYS["market_value_1min"]
)
position_1min_stream = windowed_job(
    "position_1min_stream", metrics.position_1min, jobs.position_view_of, METRIC_KEYS["position_1min"]
)

# Opt-in bounded-state variant: rows more than this much older than the
# latest event time seen are dropped, and their windows leave the state store.
CASH_WATERMARK = "10 minutes"

cash_1min_watermarked = windowed_job(
    "cash_1min_watermarked",
    metrics.cash_1min,
    jobs.snapshot_view_of,
    METRIC_KEYS["cash_1min"],
    watermark=CASH_WATERMARK,
)


def cash_ratio_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute cash ratio read from the stored, streamed one-minute cash table."""
    return metrics.cash_ratio(cash_1min_stream(spark, data_dir))


def market_value_moving_avg_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sixteen-row moving average, rows after a late snapshot revised."""

    def start(raw, base, checkpoint):
        return maintain_moving_avg(jobs.snapshot_view_of(raw), base, checkpoint, RUN_ONCE)

    base = deliver_with_restart(spark, data_dir, "market_value_moving_avg_stream", start)
    return read_moving_avg(spark, base)


def firm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and market value per instrument over every account's latest report, kept current."""

    def start(raw, base, checkpoint):
        return holdings.maintain_holdings(jobs.instrument_records(raw), f"{base}/table", checkpoint, RUN_ONCE)

    base = deliver_with_restart(spark, data_dir, "firm_exposure", start)
    return holdings.firm_exposure(holdings.read_holdings(spark, f"{base}/table"))


def silent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times at which an account did not report for over fifteen minutes, corrected by late messages."""

    def start(raw, base, checkpoint):
        return silence.maintain_silences(raw, base, checkpoint, RUN_ONCE)

    return silence.silent_accounts(spark, deliver_with_restart(spark, data_dir, "silent_accounts", start))
