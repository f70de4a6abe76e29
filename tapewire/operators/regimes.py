"""Times at which the level of an account's profit and loss shifts.

An account's minutes are cut into segments so that the squared deviations from the
segments' means, plus a price for each segment, are least.  The price is twice the
account's variance times the logarithm of its number of minutes, so that the unit
of its profit and loss does not matter.

The series is grouped to one row a minute before it is cut, so one task holds at most
the minutes of the period for one account.  The cuts are found from the end of the
series backwards.  A cut that can no longer be the next one of any earlier minute is
given up, which leaves few to try, unless a long series never shifts: then the time
grows with the square of its length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "instance string, start_second long, end_second long, minutes long, mean_pnl double, shift double"
# Totals closer than this, in variances, are equal: they differ by rounding alone.
TIE = 1e-9


def level_starts(values: np.ndarray) -> list[int]:
    """Where each segment of ``values`` starts; of equal totals, that with fewer segments, then earlier cuts."""
    n = len(values)
    if values.min() == values.max():
        return [0]
    scaled = values / np.abs(values).max()
    scaled = (scaled - scaled.mean()) / scaled.std()
    sums = np.concatenate([[0.0], np.cumsum(scaled)])
    squares = np.concatenate([[0.0], np.cumsum(scaled**2)])
    price = 2 * np.log(n)
    # Of the series from each minute on: the least total, its number of segments and the end of its first.
    total, segments, first_end = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    ends = np.array([], dtype=int)
    for start in range(n - 1, -1, -1):
        ends = np.concatenate([[start + 1], ends])
        deviation = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        unpriced = deviation + total[ends]
        total[start] = unpriced.min() + price
        best = ends[unpriced <= unpriced.min() + TIE]
        first_end[start] = best[np.argmin(segments[best])]
        segments[start] = segments[first_end[start]] + 1
        ends = ends[unpriced <= total[start] + TIE]
    starts = [0]
    while first_end[starts[-1]] < n:
        starts.append(int(first_end[starts[-1]]))
    return starts


def _levels(minutes: pd.DataFrame) -> pd.DataFrame:
    minutes = minutes.sort_values("second")
    values = minutes["daily_pnl"].to_numpy()
    starts = np.array(level_starts(values))
    ends = np.append(starts[1:], len(values))
    means = pd.Series([values[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame({
        "instance": minutes["instance"].iloc[0],
        "start_second": minutes["second"].to_numpy()[starts],
        "end_second": minutes["second"].to_numpy()[ends - 1],
        "minutes": ends - starts,
        "mean_pnl": means,
        "shift": means.diff(),
    })


def regime_changes(pnl: DataFrame) -> DataFrame:
    """Segments of level profit and loss per instance of the ``pnl_1min`` metric, each with its ``shift`` from the one before.

    Minutes without a finite profit and loss are left out.
    """
    finite = pnl.where(F.col("daily_pnl").isNotNull() & ~F.isnan("daily_pnl") & (F.abs("daily_pnl") < float("inf")))
    series = finite.select("instance", F.unix_seconds("time").alias("second"), "daily_pnl")
    return series.groupBy("instance").applyInPandas(_levels, SEGMENTS).select(
        "instance", *(F.timestamp_seconds(f"{edge}_second").alias(f"{edge}_time") for edge in ("start", "end")), "minutes", "mean_pnl", "shift"
    )
