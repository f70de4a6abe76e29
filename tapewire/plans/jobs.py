"""Batch jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the raw topic
(``topic_messages.parquet``) and archive (``instrument_archive.parquet``),
runs the operators of this package and returns a DataFrame.  Jobs that keep a
table (decoded records, views, metrics) write it under the warehouse folder
(see ``tapewire.plans.storage``) and return the stored table, so readers see
what was written and the plan's lineage ends at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewire.functions import udfs, wire
from tapewire.operators import accounts, decode, event_times, metrics, monitoring, moving_avg, ordering, quantiles, regimes, trading, views
from tapewire.plans.storage import checkpoint, run_dir, store, write_table
from tapewire.sources.archive import read_instrument_archive
from tapewire.sources.topic import read_topic

TOPIC_TABLE = "topic_messages.parquet"
REPLAY_TABLE = "topic_replay.parquet"
ARCHIVE_TABLE = "instrument_archive.parquet"


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, _path(data_dir, TOPIC_TABLE))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of the topic: the first reading and what the restarted consumer got."""
    return read_topic(spark, [_path(data_dir, TOPIC_TABLE), _path(data_dir, REPLAY_TABLE)])


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_instrument_archive(spark, _path(data_dir, ARCHIVE_TABLE))


# ---------------------------------------------------------------------------
# Building blocks shared by jobs

def snapshot_records(raw: DataFrame) -> DataFrame:
    return decode.decode_snapshots(decode.route_raw(raw, wire.SNAPSHOT_STREAM))


def trade_records(raw: DataFrame) -> DataFrame:
    return decode.decode_trades(decode.route_raw(raw, wire.TRADE_STREAM))


def instrument_records(raw: DataFrame) -> DataFrame:
    return decode.decode_instrument_records(decode.route_raw(raw, wire.INSTRUMENT_STREAM))


def snapshot_view_of(raw: DataFrame) -> DataFrame:
    return views.snapshot_view(snapshot_records(raw))


def trade_view_of(raw: DataFrame) -> DataFrame:
    return views.trade_view(trade_records(raw))


def position_view_of(raw: DataFrame) -> DataFrame:
    return views.position_view(instrument_records(raw))


# ---------------------------------------------------------------------------
# Routing and decoding

def tag_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic row with its key's stream label and pan."""
    return decode.tag_messages(topic(spark, data_dir))


def route_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic rows labelled exactly ``trade``, payload bytes unchanged."""
    return decode.route_raw(topic(spark, data_dir), wire.TRADE_STREAM)


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded account snapshot table (written)."""
    return store(spark, snapshot_records(topic(spark, data_dir)), "decode_snapshots")


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trade table (written)."""
    return store(spark, trade_records(topic(spark, data_dir)), "decode_trades")


def decode_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded instrument report table with rows as JSON text (written)."""
    records = decode.instrument_rows_as_json(instrument_records(topic(spark, data_dir)))
    return store(spark, records, "decode_instruments")


def instrument_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed instrument rows of every decoded report."""
    return decode.instrument_rows(instrument_records(topic(spark, data_dir)))


def decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of topic rows with a bad key, unknown label or bad payload (written)."""
    return store(spark, decode.decode_failures(topic(spark, data_dir)), "decode_failures")


def parse_instrument_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived JSON-text instrument rows read back as typed code and data."""
    return decode.parse_instrument_rows(archive(spark, data_dir))


# SQL the SQL surface answers by default: the snapshot view's source query,
# decoding keys and payloads with the registered functions.
DEFAULT_TOPIC_SQL = """
SELECT src_partition, src_offset, snapshot.*
FROM (
  SELECT src_partition, src_offset, proto_decode_snapshot(value) AS snapshot
  FROM (SELECT src_partition, src_offset, value, proto_header_decode(key) AS header FROM topic)
  WHERE header.stream = 'account_snapshot'
)
"""


def sql_over_topic(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_TOPIC_SQL, view_name: str = "topic"
) -> DataFrame:
    """Register the decoders as SQL functions and answer ``query`` over the raw topic."""
    udfs.register_sql_functions(spark)
    topic(spark, data_dir).createOrReplaceTempView(view_name)
    return spark.sql(query)


# ---------------------------------------------------------------------------
# Views

def snapshot_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot view with whole-second times (written)."""
    return store(spark, snapshot_view_of(topic(spark, data_dir)), "snapshot_view", date_of="event_time")


def trade_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade view with whole-second times (written)."""
    return store(spark, trade_view_of(topic(spark, data_dir)), "trade_view", date_of="event_time")


def instrument_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric names each decoded report declares, one row per name."""
    return views.instrument_columns(instrument_records(topic(spark, data_dir)))


def position_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position rows, one per instrument of each report (written)."""
    return store(spark, position_view_of(topic(spark, data_dir)), "position_view", date_of="event_time")


def ordered_snapshot_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot view in declared order with its rank."""
    return ordering.ranked_in_order(snapshot_view_of(topic(spark, data_dir)), views.VIEW_ORDER)


def ordered_trade_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade view in declared order with its rank."""
    return ordering.ranked_in_order(trade_view_of(topic(spark, data_dir)), views.VIEW_ORDER)


def ordered_cash_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute cash metric in order of time and instance, with its rank."""
    return ordering.ranked_in_order(metrics.cash_1min(snapshot_view_of(topic(spark, data_dir))), ["time", "instance"])


def preview_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten snapshot messages by source position, decoded."""
    routed = decode.route_raw(topic(spark, data_dir), wire.SNAPSHOT_STREAM)
    return views.preview(routed, decode.decode_snapshots)


def preview_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten trade messages by source position, decoded."""
    routed = decode.route_raw(topic(spark, data_dir), wire.TRADE_STREAM)
    return views.preview(routed, decode.decode_trades)


# ---------------------------------------------------------------------------
# Metrics

def cash_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute mean cash and total value per instance and market (written)."""
    return store(spark, metrics.cash_1min(snapshot_view_of(topic(spark, data_dir))), "cash_1min")


def cash_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute cash ratio over the one-minute cash table."""
    return metrics.cash_ratio(cash_1min(spark, data_dir))


def pnl_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute P&L and total value per instance (written)."""
    return store(spark, metrics.pnl_1min(snapshot_view_of(topic(spark, data_dir))), "pnl_1min")


def traded_value_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-minute traded value per instance (written)."""
    return store(spark, metrics.traded_value_15min(trade_view_of(topic(spark, data_dir))), "traded_value_15min")


def traded_value_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute traded value per instance (written)."""
    return store(spark, metrics.traded_value_30min(trade_view_of(topic(spark, data_dir))), "traded_value_30min")


def traded_value_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-minute traded value per instance and direction (written)."""
    df = metrics.traded_value_by_direction(trade_view_of(topic(spark, data_dir)))
    return store(spark, df, "traded_value_by_direction")


def market_value_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute summed instrument market value per instance (written)."""
    return store(spark, metrics.market_value_1min(position_view_of(topic(spark, data_dir))), "market_value_1min")


def position_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute mean real and target positions per instance (written)."""
    return store(spark, metrics.position_1min(position_view_of(topic(spark, data_dir))), "position_1min")


def market_value_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-row moving average of snapshot market value per instance (written)."""
    df = moving_avg.market_value_moving_avg(snapshot_view_of(topic(spark, data_dir)), stored=True)
    return store(spark, df, "market_value_moving_avg")


# ---------------------------------------------------------------------------
# Archive backfills

def archive_instrument_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric names each archived report declares, one row per name."""
    return views.instrument_columns(archive(spark, data_dir))


def archive_position_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position rows from archived JSON-text reports (written)."""
    df = views.archive_position_view(archive(spark, data_dir))
    return store(spark, df, "archive_position_view", date_of="event_time")


def archive_market_value_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute summed market value per instance from the archive (written)."""
    df = metrics.market_value_1min(views.archive_position_view(archive(spark, data_dir)))
    return store(spark, df, "archive_market_value_1min")


def archive_position_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute mean real and target positions per instance from the archive (written)."""
    df = metrics.position_1min(views.archive_position_view(archive(spark, data_dir)))
    return store(spark, df, "archive_position_1min")


# ---------------------------------------------------------------------------
# Accounts

def daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's day: opening and closing figures and its trades, each counted once (written)."""
    raw = topic(spark, data_dir)
    return store(spark, accounts.daily_statement(snapshot_records(raw), trade_records(raw)), "daily_statement")


def drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall of an account's total value below its earlier peak (written)."""
    return store(spark, accounts.drawdowns(snapshot_records(topic(spark, data_dir))), "drawdowns")


def server_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts' own figures against the server's, per day; each difference is kept in ``server_breaks`` (written)."""
    raw = topic(spark, data_dir)
    pairs = checkpoint(accounts.server_pairs(snapshot_records(raw), position_view_of(raw)))
    store(spark, accounts.server_breaks(pairs), "server_breaks")
    return accounts.server_reconciliation(pairs)


def trade_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade beside its account's last snapshot before it (written)."""
    raw = topic(spark, data_dir)
    return store(spark, trading.trade_context(trade_records(raw), snapshot_records(raw)), "trade_context")


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss that each account realized per day and instrument; the matches are kept in ``matched_trades`` (written)."""
    trades = checkpoint(trading.counted_trades(trade_records(topic(spark, data_dir))))
    matches = store(spark, trading.matched_trades(trades), "matched_trades")
    return store(spark, trading.realized_pnl(trades, matches), "realized_pnl")


def position_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported positions against those that the trades since the report before give (written)."""
    raw = topic(spark, data_dir)
    trades = trading.counted_trades(trade_records(raw))
    return store(spark, trading.position_replay(trades, trading.reported_positions(instrument_records(raw))), "position_replay")


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of each account's value per minute, hour, day and month; the minutes are kept in ``value_summaries`` (written)."""
    minutes = store(spark, quantiles.minute_summaries(snapshot_view_of(topic(spark, data_dir))), "value_summaries")
    return store(spark, quantiles.value_quantiles(minutes), "value_quantiles")


def regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of level profit and loss per account, each with its shift from the one before (written)."""
    return store(spark, regimes.regime_changes(metrics.pnl_1min(snapshot_view_of(topic(spark, data_dir)))), "regime_changes")


# ---------------------------------------------------------------------------
# Topic health

def missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of delivered offsets over both deliveries; the ranges between are kept in ``missing_ranges`` (written)."""
    runs = store(spark, monitoring.delivered_runs(deliveries(spark, data_dir)), "delivered_runs")
    store(spark, monitoring.missing_ranges(runs), "missing_ranges")
    return runs


def repair_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times not sent in milliseconds, with their repair.

    Each stream's decoded records are kept by their true times in the run's folder.  Those
    without one lie apart, in the partition ``placed=false``.
    """
    decoders = {
        wire.SNAPSHOT_STREAM: decode.decode_snapshots,
        wire.TRADE_STREAM: decode.decode_trades,
        wire.INSTRUMENT_STREAM: decode.decode_instruments,
    }
    raw, base, found = topic(spark, data_dir), run_dir(spark, "repair_event_times"), []
    for stream, decoder in decoders.items():
        records = event_times.with_true_times(decoder(decode.route_raw(raw, stream, keep=["broker_ts"])))
        placed = records.withColumn("placed", F.col("unit").isNotNull())
        found.append(event_times.repairs(write_table(placed, f"{base}/{stream}", ["placed"]), stream))
    return found[0].unionByName(found[1]).unionByName(found[2])


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and hour of delivery: messages and quantiles of delivery delay (written)."""
    return store(spark, monitoring.delivery_lateness(deliveries(spark, data_dir)), "delivery_lateness")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source positions delivered more than once, and payloads repeated at new positions (written)."""
    return store(spark, monitoring.duplicate_deliveries(deliveries(spark, data_dir)), "duplicate_deliveries")


def instance_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of instance names that differ only by case or surrounding spaces (written)."""
    return store(spark, monitoring.instance_spelling_variants(topic(spark, data_dir)), "instance_spelling_variants")
