"""Quantiles of account values per minute that combine into longer periods.

Each minute of an account is kept as its number of snapshots and a KLL sketch of
their values.  Sketches merge, so hours are built from minutes, days from hours and
months from days, and no period reads the snapshots again.  Sketches are built
before the shuffle, so an account with a large share of all snapshots is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.plans.storage import SECONDS_PER_DAY, checkpoint, utc_date

# Values that a sketch keeps at most in a level; 1024 give ranks within about 0.3 %.
SKETCH_SIZE = 1024
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _start(seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds("time") / F.lit(seconds)) * seconds)


def longer_periods() -> dict[str, Column]:
    """How the start of each period follows from ``time``, the start of the one before it, in UTC."""
    month = F.unix_date(F.trunc(utc_date("time"), "month")).cast("long") * SECONDS_PER_DAY
    return {"hour": _start(3600), "day": _start(SECONDS_PER_DAY), "month": F.timestamp_seconds(month)}


def minute_summaries(snapshots: DataFrame) -> DataFrame:
    """``instance, time, snapshots, sketch`` for each minute of the snapshot view; rows without time or value are left out."""
    valued = snapshots.where(F.col("event_time").isNotNull() & F.col("total_value").isNotNull() & ~F.isnan("total_value"))
    return (
        valued.select("instance", F.col("event_time").alias("time"), "total_value")
        .groupBy("instance", _start(60).alias("time"))
        .agg(F.count("*").alias("snapshots"), F.kll_sketch_agg_double("total_value", SKETCH_SIZE).alias("sketch"))
    )


def value_quantiles(minutes: DataFrame) -> DataFrame:
    """Number of snapshots and approximate quantiles per instance and minute, hour, day and month.

    ``minutes`` are stored ``minute_summaries``.
    """
    level, levels = minutes, [minutes.withColumn("period", F.lit("minute"))]
    for period, start in longer_periods().items():
        merged = level.groupBy("instance", start.alias("time")).agg(
            F.sum("snapshots").alias("snapshots"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
        )
        level = checkpoint(merged)
        levels.append(level.withColumn("period", F.lit(period)))
    ranks = F.array(*(F.lit(q) for q in QUANTILES.values()))
    found = [
        one.withColumn("_values", F.kll_sketch_get_quantile_double("sketch", ranks)).select(
            "instance", "period", "time", "snapshots", *(F.col("_values")[i].alias(name) for i, name in enumerate(QUANTILES))
        )
        for one in levels
    ]
    result = found[0]
    for one in found[1:]:
        result = result.unionByName(one)
    return result
