"""Epoch integers to whole-second timestamps.

Message times are epoch integers: ``ds`` and ``event_time`` in milliseconds,
``log_time`` in microseconds.  Views show them as timestamps of whole seconds,
dividing with truncation toward zero.  A second outside years 1 to 9999 (for
example a nanosecond value sent as milliseconds) becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of timestamps Spark can hold, in epoch seconds:
# 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_timestamp(seconds: Column | str) -> Column:
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.timestamp_seconds(s))


def truncating_div(c: Column | str, divisor: int) -> Column:
    """Integral division rounding toward zero, as SQL ``div`` does."""
    return F.call_function("div", _col(c), F.lit(divisor))


def millis_to_timestamp(millis: Column | str) -> Column:
    return seconds_to_timestamp(truncating_div(millis, 1000))


def micros_to_timestamp(micros: Column | str) -> Column:
    return seconds_to_timestamp(truncating_div(micros, 1_000_000))


def common_time_columns(prefix: str = "") -> list[Column]:
    """``ds, instance, market_type, event_time, log_time`` with times as timestamps."""
    return [
        millis_to_timestamp(F.col(prefix + "ds")).alias("ds"),
        F.col(prefix + "instance").alias("instance"),
        F.col(prefix + "market_type").alias("market_type"),
        millis_to_timestamp(F.col(prefix + "event_time")).alias("event_time"),
        micros_to_timestamp(F.col(prefix + "log_time")).alias("log_time"),
    ]
