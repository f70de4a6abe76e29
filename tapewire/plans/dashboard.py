"""All views and metrics together: each payload decoded once, metrics built on the stored views."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tapewire.functions import wire
from tapewire.operators import decode, metrics, moving_avg, views
from tapewire.operators.metrics import METRIC_KEYS
from tapewire.plans import jobs
from tapewire.plans.storage import DATE_PARTITION, run_dir, store, utc_date
from tapewire.plans.streams import AFTER_RESTART, FIRST_DELIVERY, RUN_ONCE
from tapewire.sources.topic import RAW_SCHEMA, read_topic_stream
from tapewire.streaming.moving_avg import maintain_moving_avg
from tapewire.streaming.sinks import materialize_view
from tapewire.streaming.windowed import maintain_windowed_view, read_windowed_view

VIEWS = {
    "snapshot_view": jobs.snapshot_view_of,
    "trade_view": jobs.trade_view_of,
    "position_view": jobs.position_view_of,
}
# Each windowed metric and the view it is built on.
METRICS = {
    "cash_1min": (metrics.cash_1min, "snapshot_view"),
    "pnl_1min": (metrics.pnl_1min, "snapshot_view"),
    "traded_value_15min": (metrics.traded_value_15min, "trade_view"),
    "traded_value_30min": (metrics.traded_value_30min, "trade_view"),
    "traded_value_by_direction": (metrics.traded_value_by_direction, "trade_view"),
    "market_value_1min": (metrics.market_value_1min, "position_view"),
    "position_1min": (metrics.position_1min, "position_view"),
}
# Columns that tell a window's rows apart beside its time and instance.
LABELS = ("market_type", "direction")


# ---------------------------------------------------------------------------
# Kept current on a stream

def keep_views(raw: DataFrame, base: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start one query per view that appends the topic stream's rows to ``base/<view>``, stored by UTC date."""
    return [
        materialize_view(
            view(raw).withColumn(DATE_PARTITION, utc_date("event_time")),
            f"{base}/{name}", f"{base}/checkpoints/{name}", trigger, [DATE_PARTITION],
        )
        for name, view in VIEWS.items()
    ]


def stored_view_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The rows of a stored view as a stream."""
    view = VIEWS[name](spark.createDataFrame([], RAW_SCHEMA))
    schema = view.schema.add(DATE_PARTITION, DateType())
    return spark.readStream.schema(schema).parquet(f"{base}/{name}").select(*view.columns)


def keep_metrics(spark: SparkSession, base: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start one query per windowed metric, and one for the moving average, over the views stored under ``base``."""
    windowed = [
        maintain_windowed_view(
            stored_view_stream(spark, base, view), metric, f"{base}/{name}", f"{base}/checkpoints/{name}", trigger
        )
        for name, (metric, view) in METRICS.items()
    ]
    average = maintain_moving_avg(
        stored_view_stream(spark, base, "snapshot_view"), f"{base}/market_value_moving_avg",
        f"{base}/checkpoints/market_value_moving_avg", trigger,
    )
    return [*windowed, average]


def finish(queries: Iterable[StreamingQuery]) -> None:
    """Wait until all have ended.  If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def feed_rows(name: str, metric: DataFrame) -> DataFrame:
    """A metric's values one per row: ``view, metric, time, instance, label, value``."""
    label = next((F.col(c) for c in LABELS if c in metric.columns), F.lit(""))
    values = [c for c in metric.columns if c not in ("time", "window_end", "instance", *LABELS)]
    keys = ["view", "time", "instance", "label"]
    rows = metric.select(F.lit(name).alias("view"), "time", "instance", label.alias("label"), *values)
    return rows.unpivot(keys, values, "metric", "value").select("view", "metric", "time", "instance", "label", "value")


def dashboard_feed(spark: SparkSession, base: str) -> DataFrame:
    """The windowed metrics stored under ``base`` as they stand, in one table."""
    empty = spark.createDataFrame([], RAW_SCHEMA)
    parts = [
        feed_rows(name, read_windowed_view(spark, f"{base}/{name}", METRIC_KEYS[name], metric(VIEWS[view](empty)).columns))
        for name, (metric, view) in METRICS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def monitor_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view and metric kept current across a stop and restart; returns the windowed metrics as one feed.

    The views advance first and the metrics then read what they stored.  With a
    lasting trigger all queries can run side by side.
    """
    base = run_dir(spark, "monitor_accounts")
    for segments in (FIRST_DELIVERY, AFTER_RESTART):
        finish(keep_views(read_topic_stream(spark, data_dir, segments), base, RUN_ONCE))
        finish(keep_metrics(spark, base, RUN_ONCE))
    return dashboard_feed(spark, base)


# ---------------------------------------------------------------------------
# SQL by name

# Traded value of each quarter of an hour as a share of the account's mean total value in it.
TURNOVER_SQL = """
SELECT time, instance, value, total_value, try_divide(value, total_value) AS turnover
FROM traded_value_15min
LEFT JOIN (
  SELECT window(time, '15 minutes').start AS time, instance, avg(total_value) AS total_value
  FROM pnl_1min
  GROUP BY window(time, '15 minutes'), instance
) USING (time, instance)
"""


# What each account sent last, and how much of each kind.
LAST_SENT_SQL = """
SELECT
  instance,
  count_if(kind = 'snapshot') AS snapshots,
  count_if(kind = 'trade') AS trades,
  count_if(kind = 'report') AS reports,
  max(log_time) FILTER (WHERE kind = 'snapshot') AS last_snapshot,
  max(log_time) FILTER (WHERE kind = 'trade') AS last_trade,
  max(log_time) FILTER (WHERE kind = 'report') AS last_report
FROM (
  SELECT instance, log_time, 'snapshot' AS kind FROM account_snapshot
  UNION ALL SELECT instance, log_time, 'trade' FROM trade
  UNION ALL SELECT instance, log_time, 'report' FROM elixir_instrument
)
WHERE instance IS NOT NULL
GROUP BY instance
"""


def store_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The decoded records of each stream as a stored table, by the stream's name; report rows stay typed."""
    raw = jobs.topic(spark, data_dir)
    streams = {
        wire.SNAPSHOT_STREAM: jobs.snapshot_records, wire.TRADE_STREAM: jobs.trade_records, wire.INSTRUMENT_STREAM: jobs.instrument_records,
    }
    return {name: store(spark, records(raw), f"records/{name}") for name, records in streams.items()}


def store_views(spark: SparkSession, records: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every view and metric over the stored ``records`` as a stored table, by name."""
    built = {
        "snapshot_view": views.snapshot_view(records[wire.SNAPSHOT_STREAM]),
        "trade_view": views.trade_view(records[wire.TRADE_STREAM]),
        "position_view": views.position_view(records[wire.INSTRUMENT_STREAM]),
    }
    tables = {name: store(spark, view, name, date_of="event_time") for name, view in built.items()}
    for name, (metric, view) in METRICS.items():
        tables[name] = store(spark, metric(tables[view]), name)
    tables["cash_ratio"] = store(spark, metrics.cash_ratio(tables["cash_1min"]), "cash_ratio")
    average = moving_avg.market_value_moving_avg(tables["snapshot_view"], stored=True)
    tables["market_value_moving_avg"] = store(spark, average, "market_value_moving_avg")
    return tables


def register_records(records: dict[str, DataFrame]) -> None:
    """Let SQL name the stored records; those of instrument reports have their rows as JSON text."""
    for name, table in records.items():
        shown = decode.instrument_rows_as_json(table) if name == wire.INSTRUMENT_STREAM else table
        shown.createOrReplaceTempView(name)


def refresh_tables(spark: SparkSession, data_dir: str) -> None:
    """Decode the topic once, store its records, views and metrics, and register all by name.

    From then on ``spark.sql`` answers any statement from the stored tables, until
    the next refresh replaces them by newer ones.
    """
    records = store_records(spark, data_dir)
    register_records(records)
    for name, table in store_views(spark, records).items():
        table.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, data_dir: str, query: str = TURNOVER_SQL) -> DataFrame:
    """Refresh all tables and answer ``query`` over them; ``spark.sql`` answers further statements without a refresh."""
    refresh_tables(spark, data_dir)
    return spark.sql(query)


def sql_over_decoded_tables(spark: SparkSession, data_dir: str, query: str = LAST_SENT_SQL) -> DataFrame:
    """Store and register only the decoded records, and answer ``query`` over them: when each account last sent what."""
    register_records(store_records(spark, data_dir))
    return spark.sql(query)
