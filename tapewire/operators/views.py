"""Typed views over decoded records: flattening, whole-second times, lookups.

None of these shuffle: each output row depends on one input row, so they run
inside the scan's stage and stream as well as they batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewire.functions.times import common_time_columns
from tapewire.operators.decode import POSITION, parse_instrument_rows

# The five position metrics an instrument report may carry, by column name.
POSITION_METRICS = [
    "target_position",
    "real_position",
    "market_value",
    "target_market_value",
    "server_position",
]

SNAPSHOT_VIEW_VALUES = ["total_value", "cash", "frozen_cash", "daily_pnl", "market_value", "margin"]
TRADE_VIEW_VALUES = ["order_ref", "code", "direction", "value", "price", "volume"]

# Declared order of the row-level views.
VIEW_ORDER = ["ds", "instance", "market_type", "event_time", "log_time"]


def snapshot_view(snapshots: DataFrame) -> DataFrame:
    """Decoded snapshots as the typed snapshot view.

    Times become whole-second timestamps; commission and both server fields
    are dropped.  A record that failed to decode stays as a row of NULLs.
    """
    return snapshots.select(*POSITION, *common_time_columns(), *SNAPSHOT_VIEW_VALUES)


def trade_view(trades: DataFrame) -> DataFrame:
    """Decoded trades as the typed trade view; trade id and offset are dropped."""
    return trades.select(*POSITION, *common_time_columns(), *TRADE_VIEW_VALUES)


def instrument_columns(records: DataFrame) -> DataFrame:
    """One row per metric name each report declares, with its 0-based position."""
    return records.select(
        *POSITION,
        *common_time_columns(),
        F.posexplode("columns").alias("column_pos", "column_name"),
    ).withColumn("column_pos", F.col("column_pos").cast("int"))


def metric_lookup(columns: Column, data: Column, name: str) -> Column:
    """``data[i]`` for the first ``i`` where ``columns[i] == name``, else NULL.

    A missing name, NULL data or a row shorter than ``i + 1`` give NULL.
    """
    index = F.array_position(columns, F.lit(name)).cast("int") - 1
    return F.get(data, index)


def _positions(rows: DataFrame) -> DataFrame:
    """Common columns, row position, code and the five metrics looked up by name."""
    return rows.select(
        *POSITION,
        *common_time_columns(),
        F.col("row_pos"),
        F.col("code"),
        *[metric_lookup(F.col("columns"), F.col("data"), m).alias(m) for m in POSITION_METRICS],
    )


def position_view(records: DataFrame) -> DataFrame:
    """One typed position row per instrument in each decoded report (typed rows)."""
    exploded = records.select(
        *POSITION,
        "ds", "instance", "market_type", "event_time", "log_time", "columns",
        F.posexplode("rows").alias("row_pos", "_row"),
    ).select(
        "*",
        F.col("_row.code").alias("code"),
        F.col("_row.data").alias("data"),
    )
    return _positions(exploded.withColumn("row_pos", F.col("row_pos").cast("int")))


def archive_position_view(reports: DataFrame) -> DataFrame:
    """One typed position row per instrument of stored reports whose rows are JSON text.

    Each report row is exploded once and parsed in place, so the report's
    column list stays beside its rows without a join back.
    """
    return _positions(parse_instrument_rows(reports, keep=["columns"]))


def preview(routed: DataFrame, decode, n: int = 10) -> DataFrame:
    """The first ``n`` routed rows by source position, then decoded.

    Spark plans the sort and limit as a distributed top-k, and only the kept
    rows reach the payload decoder.
    """
    first = routed.orderBy(*POSITION).limit(n)
    return decode(first).orderBy(*POSITION)


def sort_columns(keys: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last: the declared order of every view."""
    return [F.asc_nulls_last(k) for k in keys]
