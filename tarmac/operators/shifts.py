"""Finds the dates on which a share changed for good.

A series has a number of rows and of bad ones per date.  It is cut into stretches with one
share each, so that the whole is as likely as possible while every further stretch has to be
worth its price.  All cuts are compared, by dynamic programming over the dates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The price of a stretch is so many times the logarithm of the number of dates.
PRICE = 3.0


def best_cut(rows: np.ndarray, bad: np.ndarray, price: float = PRICE) -> list[int]:
    """The first place of each stretch in the cheapest cut."""
    count = len(rows)
    all_rows, all_bad = (np.concatenate(([0], np.cumsum(values, dtype=np.int64))) for values in (rows, bad))
    cost, start = np.zeros(count + 1), np.zeros(count + 1, np.int64)
    for end in range(1, count + 1):
        n, r = all_rows[end] - all_rows[:end], all_bad[end] - all_bad[:end]
        surprise = sum(np.where(part > 0, part * np.log(np.maximum(part, 1) / n), 0.0) for part in (r, n - r))
        total = cost[:end] + price * np.log(count) - 2 * surprise
        start[end] = total.argmin()
        cost[end] = total[start[end]]
    cuts, end = [], count
    while end > 0:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def stretches(series: DataFrame, names: list[str]) -> DataFrame:
    """``names``, ``first_date``, ``last_date``, ``row_count`` and ``bad_rows`` of each stretch of each series.

    ``series`` has ``names``, ``date``, ``row_count`` (positive) and ``bad_rows``, one row per
    date.  A series is as long as the calendar, whatever the size of the feed.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        found = np.zeros(len(days), np.int64)
        found[best_cut(days["row_count"].to_numpy(), days["bad_rows"].to_numpy())] = 1
        return days.assign(stretch=found.cumsum())

    cast = series.select(*names, "date", F.col("row_count").cast("bigint"), F.col("bad_rows").cast("bigint"))
    numbered = cast.groupBy(*names).applyInPandas(cut, cast.withColumn("stretch", F.lit(0).cast("bigint")).schema)
    return numbered.groupBy(*names, "stretch").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("row_count").alias("row_count"), F.sum("bad_rows").alias("bad_rows")
    ).drop("stretch")
