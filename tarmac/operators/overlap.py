"""Which intervals of a key overlap, without comparing them pair by pair.

An interval overlaps all those that start before it ends, less those that end by the time
it starts.  Both are running counts over the sorted starts and ends of a key.  Its first
partner comes from the same order.  A busy key is cut into parts along time; each part
takes over the counts of those before it, so no task holds a whole key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def overlapping_intervals(
    intervals: DataFrame, key: str, name: str, start: str, end: str, part: Callable[[Column], Column]
) -> DataFrame:
    """The intervals that overlap another one of their ``key``.

    ``name`` identifies an interval, and ``start`` must lie before ``end``.  One that ends when
    another starts does not overlap it.  ``part`` maps a time to its part and must never fall
    as time goes on.  Returns the four columns, ``overlaps`` (how many others) and ``first``
    (the name of the one that starts first, ties to the smallest name).
    """
    edge = lambda at, opens: F.struct(F.col(at).alias("at"), F.lit(opens).alias("opens"))
    own = F.struct(F.col(start).alias("start"), F.col(name).alias("name"))
    edges = (
        intervals.select(key, own.alias("own"), F.explode(F.array(edge(start, 1), edge(end, 0))).alias("edge"))
        .select(key, "own", "edge.at", "edge.opens")
        .withColumn("part", part(F.col("at")))
    )
    is_start = F.col("opens") == 1
    # Of edges at the same time, ends come first: touching intervals do not overlap.
    order = ["at", "opens", "own"]
    so_far = (Window.unboundedPreceding, -1)
    before = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(*so_far)
    after = Window.partitionBy(key, "part").orderBy(*(F.desc(c) for c in order)).rowsBetween(*so_far)
    parts_before = Window.partitionBy(key).orderBy("part").rowsBetween(*so_far)
    parts_after = Window.partitionBy(key).orderBy(F.desc("part")).rowsBetween(*so_far)

    counted = {"started": F.col("opens"), "ended": 1 - F.col("opens")}
    lowest = {"next_start": F.when(is_start, F.col("own")), "still_open": F.when(~is_start, F.col("own"))}
    carried = edges.groupBy(key, "part").agg(
        *(F.sum(c).alias(n) for n, c in counted.items()), *(F.min(c).alias(n) for n, c in lowest.items())
    ).select(
        F.col(key).alias("__key"), F.col("part").alias("__part"),
        *(F.sum(n).over(parts_before).alias(f"{n}_carried") for n in counted),
        *(F.min(n).over(parts_after).alias(f"{n}_carried") for n in lowest),
    )
    placed = edges.withColumns(
        {n: F.sum(c).over(before) for n, c in counted.items()} | {n: F.min(c).over(after) for n, c in lowest.items()}
    ).join(carried, (F.col(key) == F.col("__key")) & (F.col("part") == F.col("__part")))
    total = lambda n: F.coalesce(n, F.lit(0)) + F.coalesce(f"{n}_carried", F.lit(0))
    nearest = lambda n: F.least(n, f"{n}_carried")
    at_start, at_end = (lambda c: F.max(F.when(is_start, c))), (lambda c: F.max(F.when(~is_start, c)))
    joined = placed.groupBy(key, "own").agg(
        at_end(F.col("at")).alias(end),
        (at_end(total("started")) - at_start(total("ended")) - 1).alias("overlaps"),
        at_start(nearest("still_open")).alias("still_open"),
        at_start(nearest("next_start")).alias("next_start"),
    )
    # The earliest interval still open may be the interval itself; then the next to start is its first partner.
    first = F.when(F.col("still_open") == F.col("own"), F.col("next_start.name")).otherwise(F.col("still_open.name"))
    return joined.filter("overlaps > 0").select(
        F.col("own.name").alias(name), key, F.col("own.start").alias(start), end, "overlaps", first.alias("first")
    )
