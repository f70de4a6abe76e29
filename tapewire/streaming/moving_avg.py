"""The sixteen-row moving average kept current on a stream.

Spark rejects row-frame windows on streams, and a late snapshot changes the
averages of up to 15 rows after it, so each micro-batch is handled in
``foreachBatch``:

1. The batch's snapshot points are stored in a history table
   (a folder for each batch and event day, overwritten on retry).
2. Per-bucket row counts (30-second buckets of event time) pick the rows
   that can change: buckets holding new rows and those up to 15 rows after
   them, plus up to 15 rows before them as context.  Only those rows are
   windowed, so a row days late costs its neighbourhood, not the days after it.
3. Of those, the rows with a new row in their frame (a new row and up to 15
   after it) are upserted by source position, so a batch writes at most 16
   rows per new row.

Row counts per instance and day, kept beside the history, tell which days those
rows lie in, and only these days are read: a snapshot that is years late, or has
a wrong event time, opens its own day and the nearest ones that hold 15 rows.
Full copies of one message share a source position, so stored rows are keyed by
position plus a copy number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewire.operators.moving_avg import FRAME_ROWS, ORDER, moving_average, snapshot_points
from tapewire.streaming.sinks import with_trigger
from tapewire.streaming.upserts import BATCH_COLUMN, create_table, read_batches, read_upserted, write_batch

OUTPUT = ["src_partition", "src_offset", "time", "instance", "market_value", "moving_avg_15min"]
_OUTPUT_DDL = (
    "src_partition int, src_offset bigint, time timestamp, instance string, "
    "market_value double, moving_avg_15min double, copy_no int"
)
KEYS = ["src_partition", "src_offset", "copy_no"]
DAY_COLUMN = "event_day"
_HISTORY_DDL = (
    "src_partition int, src_offset bigint, time timestamp, instance string, "
    f"market_value double, {BATCH_COLUMN} bigint, {DAY_COLUMN} bigint"
)
SECONDS_PER_DAY = 86400
DAY_KEYS = ["instance", DAY_COLUMN]
_DAYS_DDL = f"instance string, {DAY_COLUMN} bigint, rows bigint"
# Width of the time buckets that decide which rows a batch recomputes.
BUCKET_SECONDS = 30


def _history(base: str) -> str:
    return f"{base.rstrip('/')}/history"


def _table(base: str) -> str:
    return f"{base.rstrip('/')}/table"


def _days(base: str) -> str:
    return f"{base.rstrip('/')}/day_rows"


def event_day(time: str = "time"):
    """Days since 1970-01-01 UTC, independent of the session time zone."""
    return F.floor(F.unix_seconds(time) / F.lit(SECONDS_PER_DAY)).cast("long")


def store_points(points: DataFrame, base: str, batch_id: int) -> None:
    """Store one micro-batch's points in the history, one folder per event day."""
    write_batch(points.withColumn(DAY_COLUMN, event_day()), _history(base), batch_id, [DAY_COLUMN])


def count_days(points: DataFrame, base: str, batch_id: int) -> DataFrame:
    """Rows per instance and event day so far, for the instances in the batch ``points``.

    Returns ``instance, event_day, _rows, _has_new`` and stores the counts that
    the batch changed.  Only versions of earlier batches are read, so a retried
    batch counts its rows once.
    """
    spark, table = points.sparkSession, _days(base)
    create_table(spark, table, _DAYS_DDL)
    new = points.groupBy("instance", event_day().alias(DAY_COLUMN)).agg(F.count(F.lit(1)).alias("_new"))
    stored = read_upserted(spark, table, DAY_KEYS, before=batch_id)
    known = stored.join(new.select("instance").distinct(), "instance", "left_semi")
    rows = F.coalesce("rows", F.lit(0)) + F.coalesce("_new", F.lit(0))
    counts = known.join(new, DAY_KEYS, "full").select(*DAY_KEYS, rows.alias("_rows"), F.col("_new").isNotNull().alias("_has_new"))
    counts = counts.persist()
    write_batch(counts.where("_has_new").select(*DAY_KEYS, F.col("_rows").alias("rows")), table, batch_id)
    return counts


def _chosen_buckets(recent: DataFrame, batch_id: int, reach: int) -> DataFrame:
    """``instance, _bucket, _emit`` for the time buckets a batch must recompute.

    From row counts per bucket (a small aggregate): a bucket is emitted when it
    holds a new row or fewer than ``reach`` rows separate it from an earlier
    bucket that does, since only those rows can have a new row in their frame;
    it is context when fewer than ``reach`` rows separate it from a later
    bucket holding a new row, since emitted frames reach that far back.
    """
    counts = recent.groupBy("instance", "_bucket").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col(BATCH_COLUMN) == F.lit(batch_id)).alias("_has_new"),
    )
    return _near_new(counts, reach)


def _near_new(counts: DataFrame, reach: int) -> DataFrame:
    """The choice of ``_chosen_buckets`` from ``counts(instance, _bucket, _rows, _has_new)``."""
    by_bucket = Window.partitionBy("instance").orderBy("_bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    later = by_bucket.rowsBetween(1, Window.unboundedFollowing)
    ranged = counts.withColumn(
        "_through", F.sum("_rows").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_before", F.col("_through") - F.col("_rows"))
    marked = ranged.withColumn(
        "_last_new", F.max(F.when(F.col("_has_new"), F.col("_through"))).over(earlier)
    ).withColumn("_next_new", F.min(F.when(F.col("_has_new"), F.col("_before"))).over(later))
    emit = F.col("_has_new") | (F.col("_before") - F.col("_last_new") < reach)
    context = F.col("_next_new") - F.col("_through") < reach
    return marked.where(emit | context).select(
        "instance", "_bucket", F.coalesce(emit, F.lit(False)).alias("_emit")
    )


def near_rows(spark: SparkSession, base: str, batch_id: int, day_counts: DataFrame, frame_rows: int = FRAME_ROWS) -> DataFrame:
    """Stored rows of the days that hold new rows or lie within ``frame_rows - 1`` rows of them.

    ``day_counts`` (see ``count_days``) tells these days for each instance; only
    their folders are opened.
    """
    days = _near_new(day_counts.withColumnRenamed(DAY_COLUMN, "_bucket"), frame_rows - 1).select(
        "instance", F.col("_bucket").alias(DAY_COLUMN)
    )
    opened = [r[0] for r in days.select(DAY_COLUMN).distinct().collect()]  # days near the batch's rows
    return (
        read_batches(spark, _history(base), _HISTORY_DDL, before=batch_id + 1)
        .where(F.col(DAY_COLUMN).isin(opened))
        .join(days, DAY_KEYS)
        .select("instance", *ORDER, "market_value", BATCH_COLUMN)
    )


def revised_rows(
    spark: SparkSession,
    base: str,
    batch_id: int,
    day_counts: DataFrame,
    frame_rows: int = FRAME_ROWS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Rows whose average batch ``batch_id`` may change, recomputed.

    Of the rows in ``near_rows``, the time buckets are chosen as the days are.
    """
    reach = frame_rows - 1
    bucket = F.floor(F.unix_seconds("time") / F.lit(bucket_seconds)).cast("long")
    recent = near_rows(spark, base, batch_id, day_counts, frame_rows).withColumn("_bucket", bucket)
    frame_input = recent.join(_chosen_buckets(recent, batch_id, reach), ["instance", "_bucket"]).drop("_bucket")
    frame_input = frame_input.withColumn("_new", F.col(BATCH_COLUMN) == F.lit(batch_id)).drop(BATCH_COLUMN)
    recomputed = moving_average(frame_input, frame_rows=frame_rows, flag="_new", stored=True)
    # A row changes only if a new row is in its frame.  All copies of one
    # source position are rewritten together, so their copy numbers stay a
    # consistent set.
    position = Window.partitionBy("src_partition", "src_offset")
    changed = recomputed.where("_emit").withColumn("_touched", F.max("_new_in_frame").over(position))
    copy_no = F.row_number().over(position.orderBy("moving_avg_15min"))
    return changed.where("_touched").withColumn("copy_no", copy_no).select(*OUTPUT, "copy_no")


def _apply_batch(base: str):
    def apply(view_batch: DataFrame, batch_id: int) -> None:
        spark = view_batch.sparkSession
        # The batch is decoded once and reused by the store and the counts.
        persisted = [points := snapshot_points(view_batch).persist()]
        try:
            store_points(points, base, batch_id)
            persisted.append(day_counts := count_days(points, base, batch_id))
            write_batch(revised_rows(spark, base, batch_id, day_counts), _table(base), batch_id)
        finally:
            for df in persisted:
                df.unpersist()

    return apply


def maintain_moving_avg(view_stream: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the moving average of ``view_stream`` (the snapshot view) stored under ``base``."""
    create_table(view_stream.sparkSession, _table(base), _OUTPUT_DDL)
    writer = view_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_apply_batch(base))
    return with_trigger(writer, trigger).start()


def read_moving_avg(spark: SparkSession, base: str) -> DataFrame:
    """The stored moving average as it stands; empty before the first snapshot."""
    return read_upserted(spark, _table(base), KEYS).select(*OUTPUT)
