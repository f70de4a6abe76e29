"""Reports on the health of the topic itself: delay, repeats, name spellings.

The streaming views take every row however late it arrives, keep every
delivery of a repeated row, and group instance names exactly as sent.  These
reports measure all three, so an operator can choose a watermark for the
bounded-state variant, see where producers retry or consumers re-read, and
find accounts whose metrics are split across spellings of one name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewire.functions import udfs, wire
from tapewire.functions.times import truncating_div
from tapewire.operators.decode import POSITION, tag_messages

# Quantiles of delivery delay reported per stream and hour.
LATENESS_QUANTILES = [0.5, 0.9, 0.99]
# Relative accuracy of percentile_approx (the default of Spark's function).
PERCENTILE_ACCURACY = 10000


# Offsets that are put in order by one task.
BLOCK_OFFSETS = 1 << 20

# Streams whose payloads the reports read.
_PAYLOAD_STREAMS = [wire.SNAPSHOT_STREAM, wire.TRADE_STREAM, wire.INSTRUMENT_STREAM]


def _decoded_fields(raw: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """``stream``, the named header fields and ``keep`` for every decodable message of the three streams.

    One pass: keys are tagged once and each payload's header is parsed by its
    own stream's message type, without building instrument rows.
    """
    extra = list(keep or [])
    tagged = tag_messages(raw.select(*POSITION, "key", "value", *extra), keep=extra)
    return (
        tagged.where(F.col("stream").isin(*_PAYLOAD_STREAMS))
        .select("stream", udfs.decode_header("stream", "value").alias("_rec"), *extra)
        .where(F.col("_rec").isNotNull())
        .select("stream", *[F.col(f"_rec.{f}").alias(f) for f in fields], *extra)
    )


def _event_times(raw: DataFrame) -> DataFrame:
    """``stream, event_time, broker_ts`` for every decodable message of the three streams."""
    return _decoded_fields(raw, ["event_time"], keep=["broker_ts"])


def delivery_lateness(raw: DataFrame) -> DataFrame:
    """Per stream and hour of broker time: messages and how far event time lags delivery.

    ``lateness_s`` is ``broker_ts`` minus ``event_time`` in seconds (negative
    when an event time lies in the future, as mis-scaled epochs do).  Returns
    ``stream, hour, messages, p50_s, p90_s, p99_s, max_s``.
    """
    # Exact in decimal: a nanosecond epoch sent as milliseconds would
    # overflow a long once scaled to microseconds.
    micros = F.unix_micros("broker_ts").cast("decimal(38,0)") - F.col("event_time").cast("decimal(38,0)") * F.lit(1000)
    lateness = (micros / F.lit(1_000_000)).cast("double")
    points = _event_times(raw).withColumn("lateness_s", lateness)
    quantiles = F.percentile_approx("lateness_s", LATENESS_QUANTILES, PERCENTILE_ACCURACY)
    out = points.groupBy("stream", F.window("broker_ts", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("messages"),
        quantiles.alias("_q"),
        F.max("lateness_s").alias("max_s"),
    )
    return out.select(
        "stream",
        F.col("_w.start").alias("hour"),
        "messages",
        *[F.col("_q")[i].alias(f"p{int(q * 100)}_s") for i, q in enumerate(LATENESS_QUANTILES)],
        "max_s",
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Messages seen more than once, with how.

    ``redelivered``: one source position delivered ``copies`` times (a
    consumer re-read).  ``retried``: one key and payload at ``positions``
    distinct source positions (a producer retry; NULL and empty payloads are left out).  Returns
    ``kind, src_partition, first_offset, copies, positions``.
    """
    same_position = (
        raw.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit("redelivered").alias("kind"),
            "src_partition",
            F.col("src_offset").alias("first_offset"),
            "copies",
            F.lit(1).cast("bigint").alias("positions"),
        )
    )
    # Payloads are compared by SHA-256 digest, so the two shuffles below carry
    # 32 bytes per row instead of the payload; both combine map-side, so a
    # payload repeated at a huge number of positions costs one row per task.
    # Payloads without content are alike by nature, not because one was sent again.
    digested = raw.where(F.octet_length("value") > 0).select("key", F.unhex(F.sha2("value", 256)).alias("_digest"), *POSITION)
    distinct_positions = digested.dropDuplicates(["key", "_digest", *POSITION])
    same_payload = (
        distinct_positions.groupBy("key", "_digest")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.min(F.struct(*POSITION)).alias("_first"),
        )
        .where(F.col("positions") > 1)
        .select(
            F.lit("retried").alias("kind"),
            F.col("_first.src_partition").alias("src_partition"),
            F.col("_first.src_offset").alias("first_offset"),
            F.col("positions").alias("copies"),
            "positions",
        )
    )
    return same_position.unionByName(same_payload)


def delivered_runs(raw: DataFrame) -> DataFrame:
    """Unbroken runs of delivered offsets: ``src_partition, first_offset, last_offset, missing_after``.

    A topic partition's offsets are looked at in blocks, each of which knows the
    last offset of the blocks before it.  Only the starts of runs are then put in
    order for a whole partition.  Repeated deliveries change nothing.
    """
    offsets = raw.select(*POSITION, truncating_div("src_offset", BLOCK_OFFSETS).alias("_block"))
    block = ["src_partition", "_block"]
    before = Window.partitionBy("src_partition").orderBy("_block")
    blocks = offsets.groupBy(*block).agg(F.max("src_offset").alias("_last")).select(
        *block, F.lag("_last").over(before).alias("_before"), F.max("_last").over(Window.partitionBy("src_partition")).alias("_end")
    )
    previous = F.lag("src_offset").over(Window.partitionBy(*block).orderBy("src_offset"))
    starts = (
        offsets.withColumn("_previous", previous)
        .join(blocks, block)
        .withColumn("_previous", F.coalesce("_previous", "_before"))
        .where(F.col("_previous").isNull() | (F.col("src_offset") > F.col("_previous") + 1))
    )
    following = Window.partitionBy("src_partition").orderBy("src_offset")
    last = F.coalesce(F.lead("_previous").over(following), F.col("_end"))
    return starts.select(
        "src_partition",
        F.col("src_offset").alias("first_offset"),
        last.alias("last_offset"),
        (F.lead("src_offset").over(following) - last - 1).alias("missing_after"),
    )


def missing_ranges(runs: DataFrame) -> DataFrame:
    """The offsets between the runs: ``src_partition, first_missing, last_missing``."""
    return runs.where(F.col("missing_after").isNotNull()).select(
        "src_partition",
        (F.col("last_offset") + 1).alias("first_missing"),
        (F.col("last_offset") + F.col("missing_after")).alias("last_missing"),
    )


def instance_spelling_variants(raw: DataFrame) -> DataFrame:
    """Instance names that differ only by letter case or surrounding spaces.

    Metrics group instances exactly as sent, so such spellings split one
    account's figures.  One row per spelling of every name that has more than
    one: ``normalized`` (lower case, spaces trimmed), ``instance`` as sent,
    ``messages`` decoded under that spelling (all three streams) and
    ``spellings`` of the normalized name.
    """
    names = _decoded_fields(raw, ["instance"]).withColumn("normalized", F.lower(F.trim("instance")))
    per_spelling = names.groupBy("normalized", "instance").agg(F.count(F.lit(1)).alias("messages"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        per_spelling.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select("normalized", "instance", "messages", "spellings")
    )
