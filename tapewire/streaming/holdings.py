"""What every account holds now, kept current from instrument reports.

An account's latest report replaces its earlier ones, whatever order they
arrive in.  Each micro-batch stores the latest report per account it brought;
readers take the latest of those, so late and repeated reports change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewire.functions.times import millis_to_timestamp
from tapewire.operators.decode import POSITION
from tapewire.operators.views import metric_lookup
from tapewire.streaming.sinks import with_trigger
from tapewire.streaming.upserts import latest, read_upserted, upsert_writer

EXPOSURES = ["real_position", "target_position", "market_value", "target_market_value"]
KEYS = ["instance"]
NEWEST_BY = ["event_time", *POSITION]


def reported_holdings(records: DataFrame) -> DataFrame:
    """Decoded reports with a valid event time, their rows as ``holdings``: code and the exposures looked up by name."""
    holding = F.transform(
        "rows",
        lambda row: F.struct(row["code"].alias("code"), *(metric_lookup(F.col("columns"), row["data"], m).alias(m) for m in EXPOSURES)),
    )
    return records.where(millis_to_timestamp("event_time").isNotNull()).select(*KEYS, *NEWEST_BY, holding.alias("holdings"))


def maintain_holdings(
    records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest report of every instance in the stream ``records`` stored at ``table``."""
    upsert = upsert_writer(table)
    writer = (
        reported_holdings(records)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: upsert(latest(batch, KEYS, NEWEST_BY), batch_id))
    )
    return with_trigger(writer, trigger).start()


def read_holdings(spark: SparkSession, table: str) -> DataFrame:
    """``instance`` and its current ``holdings``; an account whose latest report is empty holds nothing."""
    return read_upserted(spark, table, KEYS, newest_by=NEWEST_BY).select(*KEYS, "holdings")


def firm_exposure(holdings: DataFrame) -> DataFrame:
    """Per instrument code: the instances that list it and the sums of their exposures."""
    rows = holdings.select(*KEYS, F.inline("holdings"))
    per_account = rows.groupBy("code", *KEYS).agg(*(F.sum(m).alias(m) for m in EXPOSURES))
    return per_account.groupBy("code").agg(F.count(F.lit(1)).alias("instances"), *(F.sum(m).alias(m) for m in EXPOSURES))
