"""Event times that producers sent in the wrong unit or left out.

A message is delivered soon after its event, so the time at which the broker took it
tells which reading of the number sent can be right.  Records keep the number
they came with as ``sent_time`` and name the reading that fits as ``unit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.operators.decode import POSITION

# How far event and delivery may lie apart, in days.
DAYS_APART = 7
# Readings in the order in which they are tried: name, column and nanoseconds of its unit.
READINGS = [
    ("ms", "event_time", 1_000_000),
    ("s", "event_time", 1_000_000_000),
    ("us", "event_time", 1_000),
    ("ns", "event_time", 1),
    ("log_time", "log_time", 1_000),
]


def _nanos(number: Column, unit: int) -> Column:
    """Exact, as a wrong reading may lie beyond the range of a long."""
    return number.cast("decimal(19,0)") * F.lit(unit).cast("decimal(10,0)")


def with_true_times(records: DataFrame) -> DataFrame:
    """Decoded records, with ``broker_ts``, by their true ``event_time`` in milliseconds; NULL records are left out.

    Adds ``sent_time`` and ``unit``.  Where no reading fits, ``event_time`` and ``unit`` are NULL.
    """
    delivered = _nanos(F.unix_micros("broker_ts"), 1000)
    fitting = [
        F.when(F.abs(_nanos(F.col(column), size) - delivered) <= DAYS_APART * 86400 * 10**9,
               F.struct(F.lit(unit).alias("unit"), F.floor(_nanos(F.col(column), size) / 1_000_000).cast("long").alias("millis")))
        for unit, column, size in READINGS
    ]
    found = records.where(F.col("event_time").isNotNull()).withColumn("_found", F.coalesce(*fitting))
    return found.withColumns({"sent_time": F.col("event_time"), "event_time": F.col("_found.millis"), "unit": F.col("_found.unit")}).drop("_found")


def repairs(records: DataFrame, stream: str) -> DataFrame:
    """The records of ``with_true_times`` that were not sent in milliseconds, each source position once."""
    wrong = records.where(F.col("unit").isNull() | (F.col("unit") != "ms")).dropDuplicates(POSITION)
    return wrong.select(
        *POSITION,
        F.lit(stream).alias("stream"),
        "instance",
        F.col("sent_time").alias("event_time"),
        "unit",
        F.timestamp_millis("event_time").alias("repaired_time"),
    )
