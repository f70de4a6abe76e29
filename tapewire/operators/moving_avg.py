"""Sixteen-row moving average of snapshot market value per instance.

For each snapshot with an event time, the mean of its market value and the
market values of up to 15 snapshots before it in its instance, ordered by
``event_time, src_partition, src_offset``.  It is a row frame, not a time
range: 16 rows, fewer at the start of an instance.

A plain ``Window.partitionBy("instance")`` would sort an instance's whole
history in one task, and one instance may send a large share of all
messages.  Instead the work is split by time bucket:

1. Within each ``(instance, bucket)`` a window computes every row's frame.
   Rows at position 16 or later of their bucket have their whole frame
   inside the bucket, so their average is final.
2. The first 15 rows of a bucket (its head) need up to 15 rows from earlier
   buckets.  Those are always among the last 15 rows (the tail) of the
   earlier buckets, so a second window over heads and tails only gives the
   heads their exact frames.

The second window runs in stages, first within each day and then over the whole
instance, and each stage passes on only heads and tails of its groups.  So the
largest group holds one bucket's rows, 30 rows per bucket of a day, or 30 rows
per day.  All stages run in one pipeline over a single decode of the input; no row
is joined back, so repeated rows (full copies that sort together) keep one output
row each.  With ``stored``, as large tables need it, what the days give is stored
first; only their heads and tails are shuffled again, and all other rows are final.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions.times import truncating_div
from tapewire.plans.storage import checkpoint

ORDER = ["time", "src_partition", "src_offset"]
FRAME_ROWS = 16
DEFAULT_BUCKET_SECONDS = 5
DAY_SECONDS = 86400


def snapshot_points(snapshot_view: DataFrame) -> DataFrame:
    """Snapshot view rows with an event time, as ``src_partition, src_offset, time, instance, market_value``."""
    return snapshot_view.where(F.col("event_time").isNotNull()).select(
        "src_partition",
        "src_offset",
        F.col("event_time").alias("time"),
        "instance",
        "market_value",
    )


def moving_average(
    points: DataFrame,
    frame_rows: int = FRAME_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    value: str = "market_value",
    out: str = "moving_avg_15min",
    flag: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Row-frame moving average of ``value`` per instance over ``points``.

    ``points`` needs ``instance``, ``time``, ``src_partition``, ``src_offset``
    and ``value``; other columns are carried through unchanged.  With
    ``flag`` (a boolean column), ``<flag>_in_frame`` tells whether any row of
    the frame has the flag set.  ``stored`` runs all but the last stage at
    once and keeps its rows, so that finished ones are not shuffled again.
    """
    staged = points.withColumn("_edge", F.lit(True)).withColumn("_open", F.lit(True))
    bucket = truncating_div(F.unix_seconds("time"), bucket_seconds)
    for group in (bucket, truncating_div(F.unix_seconds("time"), DAY_SECONDS)):
        staged = _averaged(staged, group, bucket, frame_rows, value, flag)
    if stored:
        by_day = checkpoint(staged)
        ends = _averaged(by_day.where("_edge"), F.lit(0), bucket, frame_rows, value, flag)
        done = by_day.where("not _edge").unionByName(ends)
    else:
        done = _averaged(staged, F.lit(0), bucket, frame_rows, value, flag)
    outputs = [F.col("_avg").alias(out)] + ([F.col("_flag").alias(f"{flag}_in_frame")] if flag else [])
    return done.select(*points.columns, *outputs)


def _averaged(
    rows: DataFrame, group: Column, bucket: Column, frame_rows: int, value: str, flag: str | None
) -> DataFrame:
    """One stage: frames within ``group`` for the rows that are still ``_open``.

    Only ``_edge`` rows take part; the others stay apart in their ``bucket``.
    Afterwards the edges are the first and last rows of each group, and those of
    the first rows whose frame may reach further back stay open.
    """
    before = frame_rows - 1
    grouped = rows.withColumn("_group", F.when(F.col("_edge"), group).otherwise(bucket))
    whole = Window.partitionBy("instance", "_edge", "_group")
    ordered = whole.orderBy(*ORDER)
    frame = ordered.rowsBetween(-before, 0)
    found = {"_pos": F.row_number().over(ordered), "_count": F.count(F.lit(1)).over(whole), "_new_avg": F.avg(value).over(frame)}
    if flag:
        found["_new_flag"] = F.max(F.col(flag)).over(frame)
    done = grouped.withColumns(found)
    for column in ("_avg", "_flag") if flag else ("_avg",):
        kept = F.col(column) if column in rows.columns else F.lit(None)
        done = done.withColumn(column, F.when(F.col("_open"), F.col(f"_new{column}")).otherwise(kept))
    head, tail = F.col("_pos") <= before, F.col("_pos") > F.col("_count") - before
    return done.withColumns({"_open": F.col("_open") & head, "_edge": F.col("_edge") & (head | tail)}).drop("_group", *found)


def market_value_moving_avg(
    snapshot_view: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, stored: bool = False
) -> DataFrame:
    """``src_partition, src_offset, time, instance, market_value, moving_avg_15min``."""
    return moving_average(snapshot_points(snapshot_view), bucket_seconds=bucket_seconds, stored=stored)
