"""Accounts that stopped reporting, kept current while messages arrive in any order.

A silence lies between two signs of life of an account that are more than
``SILENCE_SECONDS`` apart, by broker time.  Within a slot of that length there is
none, so the first and last sign of each slot are all that counts.  The stream
keeps these two per account and slot.  Each micro-batch stores the slots it
changed in ``heard`` and, in ``pauses``, the time from each slot to the next one
that begins or ends with a changed slot.  A late message thereby shortens, splits
or ends a stored silence.

A pause without an end is an account that has not been heard since.  It becomes a
silence once the topic has gone on for long enough without that account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewire.functions import udfs
from tapewire.operators.decode import tag_messages
from tapewire.streaming.sinks import with_trigger
from tapewire.streaming.upserts import BATCH_COLUMN, latest, read_batches, read_upserted, write_batch
from tapewire.streaming.windowed import ROCKSDB_STATE, session_settings

SILENCE_SECONDS = 15 * 60
KEYS = ["instance", "slot"]


def heard_slots(raw: DataFrame) -> DataFrame:
    """``instance, slot, first_seen, last_seen`` of the raw topic.

    Messages that name no account count for the NULL instance: they tell how far the topic has got.
    """
    named = tag_messages(raw, keep=["broker_ts"]).select(udfs.decode_header("stream", "value")["instance"].alias("instance"), "broker_ts")
    signs = named.withColumn("instance", F.nullif("instance", F.lit("")))
    slot = F.floor(F.unix_seconds("broker_ts") / F.lit(SILENCE_SECONDS)).alias("slot")
    return signs.groupBy("instance", slot).agg(F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))


def changed_pauses(heard: DataFrame, batch_id: int) -> DataFrame:
    """``instance, slot, last_seen, resumed_at`` of the pauses that batch ``batch_id`` changed.

    ``heard`` has the latest version of each slot, with the batch that wrote it.
    """
    changed = heard.where((F.col(BATCH_COLUMN) == batch_id) & F.col("instance").isNotNull())
    following = Window.partitionBy("instance").orderBy("slot")
    pauses = heard.join(changed.select("instance").distinct(), "instance", "left_semi").select(
        *KEYS,
        "last_seen",
        F.lead("first_seen").over(following).alias("resumed_at"),
        F.greatest(BATCH_COLUMN, F.lead(BATCH_COLUMN).over(following)).alias("_changed"),
    )
    return pauses.where(F.col("_changed") == batch_id).drop("_changed")


def maintain_silences(raw: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the slots and pauses of every account in the topic stream ``raw`` stored under ``base``."""

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{base}/heard", batch_id)
        stored = read_batches(batch.sparkSession, f"{base}/heard", before=batch_id + 1)
        write_batch(changed_pauses(latest(stored, KEYS), batch_id), f"{base}/pauses", batch_id)

    writer = heard_slots(raw).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    with session_settings(raw.sparkSession, ROCKSDB_STATE):
        return with_trigger(writer, trigger).start()


def silent_accounts(spark: SparkSession, base: str) -> DataFrame:
    """``instance, last_seen, resumed_at`` of every silence; those that last have no ``resumed_at``."""
    now = F.unix_micros(F.max("last_seen"))
    latest_message = read_batches(spark, f"{base}/heard").agg(now).first()[0]
    end = F.coalesce(F.unix_micros("resumed_at"), F.lit(latest_message).cast("long"))
    pauses = read_upserted(spark, f"{base}/pauses", KEYS)
    return pauses.where(end - F.unix_micros("last_seen") > SILENCE_SECONDS * 1_000_000).select("instance", "last_seen", "resumed_at")
