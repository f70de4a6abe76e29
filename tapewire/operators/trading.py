"""What lies behind an account's trades: its state before each, the profit they realize and the positions they leave.

All reports look for the last of some rows before each row.  One account, or one
instrument of it, may have a large share of all trades, so no task puts a whole
history in order.  Rows are cut into stretches; within a stretch a running maximum
finds the last row, and the maxima of earlier stretches, one row each, carry over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.times import millis_to_timestamp, truncating_div
from tapewire.operators.accounts import ACCOUNT, PLACE, SPAN_MILLIS, dated, first_sent
from tapewire.operators.decode import POSITION
from tapewire.operators.views import metric_lookup
from tapewire.plans.storage import checkpoint

INSTRUMENT = [*ACCOUNT, "code"]
SIDES = {"B": "buy", "BUY": "buy", "S": "sell", "SELL": "sell"}
# Trades of an instrument, on average, whose volumes are put beside each other by one task.
TRADES_AT_ONCE = 4096


def with_last(rows: DataFrame, keys: Sequence[str], stretch: str, order: Window, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``last_<value>``: the greatest of each of ``values`` in earlier rows of the same ``keys``.

    ``values`` are structs that begin with what rows are ordered by, or NULL.
    ``order`` orders and frames the earlier rows of one stretch.  ``rows`` is read
    twice: pass a stored table.
    """
    group = [*keys, stretch]
    before = Window.partitionBy(*keys).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*group).agg(*(F.max(v).alias(v) for v in values))
    carried = carried.select(*group, *(F.max(v).over(before).alias(f"_carried_{v}") for v in values))
    joined = rows.join(carried, group)
    found = {f"last_{v}": F.coalesce(F.max(v).over(order), F.col(f"_carried_{v}")) for v in values}
    return joined.withColumns(found).drop(*(f"_carried_{v}" for v in values))


def trade_context(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each trade beside its account's last snapshot of an earlier event time.

    Both are decoded records.  A trade that was stored twice counts once.  Among
    snapshots of the same time, that of the greatest source position is taken.
    """
    state = F.struct(*PLACE, "total_value", "cash").alias("snapshot")
    deal = F.struct(*POSITION, "code", "value").alias("trade")
    both = (
        dated(trades).dropDuplicates(POSITION).select(*ACCOUNT, "event_time", deal)
        .unionByName(dated(snapshots).select(*ACCOUNT, "event_time", state), allowMissingColumns=True)
        .withColumn("_span", truncating_div("event_time", SPAN_MILLIS))
    )
    # By event time, so that no row of the same millisecond is in the frame.
    earlier = Window.partitionBy(*ACCOUNT, "_span").orderBy("event_time").rangeBetween(Window.unboundedPreceding, -1)
    found = with_last(checkpoint(both), ACCOUNT, "_span", earlier, ["snapshot"]).where(F.col("trade").isNotNull())
    last = F.col("last_snapshot")
    return found.select(
        "trade.src_partition",
        "trade.src_offset",
        *ACCOUNT,
        "trade.code",
        millis_to_timestamp("event_time").alias("trade_time"),
        "trade.value",
        millis_to_timestamp(last["event_time"]).alias("snapshot_time"),
        last["total_value"].alias("total_value"),
        last["cash"].alias("cash"),
        F.try_divide(F.col("trade.value"), last["total_value"]).alias("value_share"),
    )


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def counted_trades(trades: DataFrame) -> DataFrame:
    """Buys and sells with a price, each once although producers send some again, with their ``day`` and ``side``."""
    direction = F.translate("direction", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    side = F.lit(None).cast("string")
    for spelling, name in SIDES.items():
        side = F.when(direction == spelling, name).otherwise(side)
    priced = dated(trades).withColumn("side", side).where(F.col("side").isNotNull() & _finite("value") & _finite("volume") & (F.col("volume") > 0))
    return first_sent(priced, ["day", "market_type", "code", *PLACE, "side", "value", "volume"])


def _through(trades: DataFrame) -> DataFrame:
    """``trades`` with ``start``: the volume that their side of the instrument traded before each."""
    side = [*INSTRUMENT, "side"]
    spans = trades.withColumn("_span", truncating_div("event_time", SPAN_MILLIS))
    earlier_spans = Window.partitionBy(*side).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.groupBy(*side, "_span").agg(F.sum("volume").alias("_volume")).select(
        *side, "_span", F.coalesce(F.sum("_volume").over(earlier_spans), F.lit(0.0)).alias("_before")
    )
    earlier = Window.partitionBy(*side, "_span").orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("volume").over(earlier), F.lit(0.0))
    return spans.join(before, [*side, "_span"]).withColumn("start", F.col("_before") + own).drop("_span", "_before")


def matched_trades(trades: DataFrame) -> DataFrame:
    """Buys and sells of ``counted_trades`` (a stored table), matched first-in-first-out, with the volume of each match.

    The volumes of each side lie end to end from 0 on.  A buy and a sell match where
    they overlap.  Each overlap begins where one of the two begins, within the
    other, so it is found from there: from a trade to the last one of the other side
    that began before it, or, for a buy, with it.
    """
    mean = trades.groupBy(*INSTRUMENT).agg((F.avg("volume") * TRADES_AT_ONCE).alias("_width"))
    fields = F.struct("start", "volume", "day", *POSITION, (F.col("value") / F.col("volume")).alias("price"))
    placed = _through(trades).join(mean, INSTRUMENT).select(
        *INSTRUMENT,
        F.floor(F.col("start") / F.col("_width")).alias("_stretch"),
        "start",
        "side",
        *(F.when(F.col("side") == s, fields).alias(s) for s in ("buy", "sell")),
    )
    # At the same start, sells come first.
    earlier = Window.partitionBy(*INSTRUMENT, "_stretch").orderBy("start", F.desc("side")).rowsBetween(Window.unboundedPreceding, -1)
    found = with_last(checkpoint(placed), INSTRUMENT, "_stretch", earlier, ["buy", "sell"])
    pairs = found.select(*INSTRUMENT, "start", F.coalesce("buy", "last_buy").alias("buy"), F.coalesce("sell", "last_sell").alias("sell"))
    ends = [F.col(s)["start"] + F.col(s)["volume"] for s in ("buy", "sell")]
    return (
        pairs.withColumn("volume", F.least(*ends) - F.col("start"))
        .where(F.col("buy").isNotNull() & F.col("sell").isNotNull() & (F.col("volume") > 0))
        .select(
            F.greatest("buy.day", "sell.day").alias("day"),
            *INSTRUMENT,
            *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("buy", "sell") for c in (*POSITION, "price")),
            "volume",
        )
    )


def realized_pnl(trades: DataFrame, matches: DataFrame) -> DataFrame:
    """Per day and instrument with a counted trade: the volume closed and the profit or loss it realized."""
    keys = ["day", *INSTRUMENT]
    gain = F.col("volume") * (F.col("sell_price") - F.col("buy_price"))
    closed = matches.groupBy(*keys).agg(F.sum("volume").alias("closed_volume"), F.sum(gain).alias("realized_pnl"))
    return trades.select(*keys).distinct().join(closed, keys, "left").select(
        *keys, *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("closed_volume", "realized_pnl"))
    )


def reported_positions(reports: DataFrame) -> DataFrame:
    """``instance, code, position`` and source place of each code whose real position a decoded report states.

    A code that a report lists several times has the sum of its positions.
    """
    rows = dated(reports).select("instance", *PLACE, "columns", F.posexplode("rows").alias("row_pos", "row"))
    stated = rows.select(
        "instance", F.col("row.code").alias("code"), *PLACE, "row_pos", metric_lookup(F.col("columns"), F.col("row.data"), "real_position").alias("position")
    ).where(F.col("position").isNotNull() & ~F.isnan("position"))
    return stated.dropDuplicates([*POSITION, "row_pos"]).groupBy("instance", "code", *PLACE).agg(F.sum("position").alias("position"))


def position_replay(trades: DataFrame, positions: DataFrame) -> DataFrame:
    """Each reported position beside the one before it and the volume traded between the two.

    ``trades`` are ``counted_trades``, ``positions`` ``reported_positions``.  ``gap`` is the
    part of the change that no trade explains.  A trade belongs to the first report
    at or after its time; the first report of a code has none before it and gives no row.
    """
    keys = ["instance", "code"]
    signed = F.when(F.col("side") == "buy", F.col("volume")).otherwise(-F.col("volume")).alias("volume")
    both = (
        trades.select(*keys, *PLACE, signed)
        .unionByName(positions.select(*keys, *PLACE, F.struct(*PLACE, "position").alias("report")), allowMissingColumns=True)
        .withColumn("_span", truncating_div("event_time", SPAN_MILLIS))
    )
    # Trades come before the reports of their millisecond, which include them.
    earlier = (
        Window.partitionBy(*keys, "_span")
        .orderBy("event_time", F.col("report").isNotNull(), *POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = with_last(checkpoint(both), keys, "_span", earlier, ["report"]).where(F.col("last_report").isNotNull())
    # What follows a report, up to the next one, makes a group.
    between = found.groupBy(*keys, "last_report").agg(F.max("report").alias("report"), F.coalesce(F.sum("volume"), F.lit(0.0)).alias("net_volume"))
    now, before = F.col("report.position"), F.col("last_report.position")
    return between.where(F.col("report").isNotNull()).select(
        *(F.col(f"report.{c}") for c in POSITION),
        *keys,
        millis_to_timestamp("report.event_time").alias("report_time"),
        before.alias("previous_position"),
        "net_volume",
        now.alias("reported_position"),
        (now - before - F.col("net_volume")).alias("gap"),
    )
