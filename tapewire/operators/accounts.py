"""Reports on accounts: daily statements, drawdowns, differences from the server.

All three read decoded records, whose times are raw epoch integers, because
rows within one second must keep their order.  Records without a valid event
time are left out.  One account may send a large share of all messages, so
every report reduces an account's rows map-side or within short time spans;
none sorts its whole history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.times import millis_to_timestamp, truncating_div
from tapewire.operators.decode import POSITION
from tapewire.plans.storage import checkpoint, utc_date

ACCOUNT = ["instance", "market_type"]
PLACE = ["event_time", *POSITION]
# Span of event time within which rows are put in order by one task.
SPAN_MILLIS = 60_000


def dated(records: DataFrame) -> DataFrame:
    """Records with a valid event time, with its UTC date as ``day``."""
    timed = records.withColumn("_time", millis_to_timestamp("event_time")).where(F.col("_time").isNotNull())
    return timed.withColumn("day", utc_date("_time")).drop("_time")


def first_sent(trades: DataFrame, fields: Sequence[str] = ("day", "market_type", "value")) -> DataFrame:
    """``instance, trade_id`` and ``fields`` of each trade once: of those equal in both, the first by source position.

    Trades without an id can't be told apart by it and count once per source position.
    """
    anonymous = F.when(F.col("trade_id") == "", F.struct(*POSITION)).alias("_position")
    first = F.min_by(F.struct(*fields), F.struct(*POSITION)).alias("_first")
    return trades.groupBy("instance", "trade_id", anonymous).agg(first).select("instance", "trade_id", "_first.*")


def daily_statement(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Per day, instance and market: opening and closing figures beside the day's trades.

    A day without snapshots has NULL figures; a day without trades has 0 of them.
    """
    keys = ["day", *ACCOUNT]
    place = F.struct(*PLACE)
    closing = F.struct(F.col("total_value").alias("close_value"), F.col("cash").alias("close_cash"), "daily_pnl", "commission")
    figures = dated(snapshots).groupBy(*keys).agg(
        F.min_by("total_value", place).alias("open_value"), F.max_by(closing, place).alias("_last")
    )
    traded = first_sent(dated(trades)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("value").alias("traded_value")
    )
    return figures.select(*keys, "open_value", "_last.*").join(traded, keys, "full").fillna(0, ["trades"]).select(
        *keys, "open_value", "close_value", "close_cash", "daily_pnl", "commission", "trades",
        # Not fillna, which would replace NaN too.
        F.coalesce("traded_value", F.lit(0.0)).alias("traded_value"),
    )


def drawdowns(snapshots: DataFrame) -> DataFrame:
    """Every unbroken run of snapshots whose total value is below the account's earlier peak.

    The latest row with the highest value so far names the run that follows it.
    It is a running maximum of ``(value, place)``, so each time span needs only
    the maximum of the spans before it: one row per span and account.  A row
    that isn't below its peak ends the run before it and starts no group of its
    own; a repeated row equals the peak it repeats and is left out.
    """
    top = F.struct("total_value", *PLACE)
    points = checkpoint(
        dated(snapshots)
        .where(~F.isnan("total_value"))
        .select(*ACCOUNT, truncating_div("event_time", SPAN_MILLIS).alias("_span"), top.alias("_row"))
    )
    span = [*ACCOUNT, "_span"]
    earlier_spans = Window.partitionBy(*ACCOUNT).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy(*span).agg(F.max("_row").alias("_high")).select(
        *span, F.max("_high").over(earlier_spans).alias("_carried")
    )
    in_span = (
        Window.partitionBy(*span).orderBy(*(f"_row.{c}" for c in PLACE)).rowsBetween(Window.unboundedPreceding, -1)
    )
    peaks = points.join(carried, span).withColumn("_peak", F.greatest("_carried", F.max("_row").over(in_span)))
    below = F.col("_row.total_value") < F.col("_peak.total_value")
    place = F.struct(*(F.col(f"_row.{c}") for c in PLACE))
    runs = (
        peaks.where(F.col("_row") != F.col("_peak"))
        .groupBy(*ACCOUNT, "_peak")
        .agg(
            F.min(F.when(below, place)).alias("_start"),
            F.min(F.when(below, F.col("_row"))).alias("_trough"),
            F.min(F.when(~below, F.col("_row.event_time"))).alias("_end"),
        )
        .where(F.col("_start").isNotNull())
    )
    peak, trough = F.col("_peak.total_value"), F.col("_trough.total_value")
    return runs.select(
        "_start.src_partition",
        "_start.src_offset",
        *ACCOUNT,
        millis_to_timestamp("_peak.event_time").alias("peak_time"),
        peak.alias("peak_value"),
        millis_to_timestamp("_start.event_time").alias("start_time"),
        millis_to_timestamp("_trough.event_time").alias("trough_time"),
        trough.alias("trough_value"),
        millis_to_timestamp("_end").alias("end_time"),
        F.when(peak > 0, (peak - trough) / peak).alias("depth"),
    )


def _pair(item: str, own: str, server: str) -> Column:
    return F.struct(F.lit(item).alias("item"), F.col(own).alias("own"), F.col(server).alias("server"))


def server_pairs(snapshots: DataFrame, positions: DataFrame) -> DataFrame:
    """Each figure an account reports beside the server's: margin, commission and positions.

    ``snapshots`` are decoded records, ``positions`` rows of the position view.
    Pairs that lack a number are left out, and a source row that was stored
    twice counts once.  Position pairs carry the row's place in its report and
    its code.
    """
    both = F.array(_pair("margin", "margin", "server_margin"), _pair("commission", "commission", "server_commission"))
    account = dated(snapshots).select(
        *POSITION, F.lit(None).cast("int").alias("row_pos"), F.lit(None).cast("string").alias("code"), "day", *ACCOUNT,
        F.inline(both),
    )
    held = positions.where(F.col("event_time").isNotNull()).select(
        *POSITION, "row_pos", "code", utc_date("event_time").alias("day"), *ACCOUNT,
        _pair("position", "real_position", "server_position").alias("_pair"),
    )
    pairs = account.unionByName(held.select("*", "_pair.*").drop("_pair"))
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("own", "server")]
    return pairs.where(known[0] & known[1]).dropDuplicates([*POSITION, "row_pos", "item"])


def server_breaks(pairs: DataFrame) -> DataFrame:
    """The pairs whose two numbers differ at all."""
    return pairs.where(F.col("own") != F.col("server"))


def server_reconciliation(pairs: DataFrame) -> DataFrame:
    """Per day, account and item: pairs compared, pairs that differ, and the largest difference."""
    gap = F.when(F.col("own") == F.col("server"), 0.0).otherwise(F.abs(F.col("own") - F.col("server")))
    return pairs.groupBy("day", *ACCOUNT, "item").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("own") != F.col("server")).alias("breaks"),
        F.max(gap).alias("largest_gap"),
    )
