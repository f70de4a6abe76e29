"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A group's rows are numbered in so many separate lanes, so that a group with a
# third of a huge table is still spread over many tasks.
LANES = 1024


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` plus ``name``: 0, 1, 2, ... within each value of ``group``.

    Rows go to lanes by a hash of the ``order`` columns.  The lanes of a group
    are counted, their running total tells where each lane starts, and rows are
    numbered inside their lane.  ``rows`` is read twice: pass a stored table.
    The numbers repeat from run to run as long as rows that tie in all
    ``order`` columns are equal.  NULL groups are one group.
    """
    laned = rows.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(LANES)))
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        laned.groupBy(F.col(group).alias("_of"), F.col("_lane").alias("_at"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    within = Window.partitionBy(group, "_lane").orderBy(*order)
    return (
        laned.join(starts, F.col(group).eqNullSafe(F.col("_of")) & (F.col("_lane") == F.col("_at")))
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_of", "_at", "_start", "_lane")
    )
