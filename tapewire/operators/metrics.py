"""Windowed metrics over the typed views.

Every metric is a tumbling-window aggregation: windows are aligned to the
epoch and half-open, ``time`` is the window start, rows with a NULL
``event_time`` are left out, and empty windows give no row.  The aggregates
are all algebraic (sum, mean), so Spark combines them map-side before the
shuffle: a hot instance costs one partial row per task, not a skewed reducer.
The same functions run on streaming input, where Spark keeps the partial
aggregates in its state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling(
    view: DataFrame,
    size: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    with_end: bool = False,
) -> DataFrame:
    """Aggregate ``view`` per tumbling ``size`` window of ``event_time`` and ``keys``."""
    grouped = (
        view.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", size).alias("_window"), *keys)
        .agg(*aggregates)
    )
    head = [F.col("_window.start").alias("time")]
    if with_end:
        head.append(F.col("_window.end").alias("window_end"))
    values = [c for c in grouped.columns if c not in ("_window", *keys)]
    return grouped.select(*head, *keys, *values)


def cash_1min(snapshots: DataFrame) -> DataFrame:
    """Mean cash and mean total value per minute, instance and market type."""
    return tumbling(
        snapshots,
        "1 minute",
        ["instance", "market_type"],
        [F.avg("cash").alias("cash"), F.avg("total_value").alias("total_value")],
        with_end=True,
    )


def cash_ratio(cash_minutes: DataFrame) -> DataFrame:
    """Share of assets held in cash per minute over all instances and markets.

    A ratio of summed per-group means, not of raw sums.  A zero denominator
    gives NULL, whatever the cash; otherwise a NaN in either sum gives NaN.
    """
    return cash_minutes.groupBy("time").agg(
        F.try_divide(F.sum("cash"), F.sum("total_value")).alias("cash_ratio")
    )


def pnl_1min(snapshots: DataFrame) -> DataFrame:
    """Mean daily P&L, mean and summed total value per minute and instance."""
    return tumbling(
        snapshots,
        "1 minute",
        ["instance"],
        [
            F.avg("daily_pnl").alias("daily_pnl"),
            F.avg("total_value").alias("total_value"),
            F.sum("total_value").alias("sum_total_value"),
        ],
    )


def traded_value(trades: DataFrame, size: str) -> DataFrame:
    """Summed trade value per ``size`` window and instance."""
    return tumbling(trades, size, ["instance"], [F.sum("value").alias("value")])


def traded_value_15min(trades: DataFrame) -> DataFrame:
    return traded_value(trades, "15 minutes")


def traded_value_30min(trades: DataFrame) -> DataFrame:
    return traded_value(trades, "30 minutes")


def traded_value_by_direction(trades: DataFrame) -> DataFrame:
    """Summed trade value per 15-minute window, instance and direction as sent."""
    return tumbling(trades, "15 minutes", ["instance", "direction"], [F.sum("value").alias("value")])


def market_value_1min(positions: DataFrame) -> DataFrame:
    """Summed market value of every reported instrument per minute and instance."""
    return tumbling(positions, "1 minute", ["instance"], [F.sum("market_value").alias("market_value")])


def position_1min(positions: DataFrame) -> DataFrame:
    """Mean real and mean target position per minute and instance, side by side."""
    return tumbling(
        positions,
        "1 minute",
        ["instance"],
        [F.avg("real_position").alias("real_position"), F.avg("target_position").alias("target_position")],
    )


# Key columns of each metric's output, for upserts and comparisons.
METRIC_KEYS = {
    "cash_1min": ["time", "instance", "market_type"],
    "pnl_1min": ["time", "instance"],
    "traded_value_15min": ["time", "instance"],
    "traded_value_30min": ["time", "instance"],
    "traded_value_by_direction": ["time", "instance", "direction"],
    "market_value_1min": ["time", "instance"],
    "position_1min": ["time", "instance"],
}
