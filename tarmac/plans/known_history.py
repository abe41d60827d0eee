"""The aircraft history as it was known at any past time.

A history has two time axes: when a version was in force, and when that was known.  Changes
arrive late, and repeats displace records that were kept before.  So each version is stored
with the stretch of time in which it was known with the same values.  Any earlier report can
then be reproduced by looking only at what was known when it was made.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.keyed import ranking_struct
from tarmac.operators.quality import valid_rows
from tarmac.plans import silver
from tarmac.plans.feeds import AIRCRAFT_CHANGES
from tarmac.session import checkpointed, configure
from tarmac.sources.catalog import Namespaces, publish

#: Stands for "not yet" among times in microseconds.
NEVER = 2**63 - 1


def kept_records(changes: DataFrame) -> DataFrame:
    """Which row stood for each change id, and when: the columns of ``changes``, ``known_from`` and ``known_to``.

    At any time the survivor is the best of the rows that had arrived by then.
    """
    key = AIRCRAFT_CHANGES.key
    ranking, ranked = ranking_struct(changes, [key], AIRCRAFT_CHANGES.survivor_order)
    arrived = Window.partitionBy(key).orderBy("_ingested_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_time = Window.partitionBy(key).orderBy("known_from")
    best = changes.select(key, F.col("_ingested_at").alias("known_from"), F.min(ranking).over(arrived).alias("best")).distinct()
    changed = best.withColumn("before", F.lag("best").over(in_time)).filter(~F.col("best").eqNullSafe(F.col("before")))
    return changed.withColumn("known_to", F.lead("known_from").over(in_time)).select(
        key, *(F.col(f"best.v{i}").alias(name) for i, name in enumerate(ranked)), "known_from", "known_to"
    )


def followers(rows: pd.DataFrame) -> pd.DataFrame:
    """When each record of one aircraft was followed by which time of change.

    ``rows`` are records with the stretch in which each was known.  Time is walked once; a
    record that comes or goes changes only what follows itself and the record before it.
    """
    rows = rows.assign(unnamed=rows["cdc_event_id"].isna(), name=rows["cdc_event_id"].fillna(""))
    rows = rows.sort_values(["sequence_number", "effective_from", "unnamed", "name", "known_from"], ignore_index=True)
    effective = rows["effective_from"].tolist()
    moments: dict[int, list[tuple[bool, int]]] = defaultdict(list)
    for place, (start, end) in enumerate(zip(rows["known_from"].tolist(), rows["known_to"].tolist(), strict=True)):
        moments[start].append((True, place))
        moments[end].append((False, place))
    alive: list[int] = []
    since: dict[int, tuple[int, int]] = {}
    found = []
    for moment in sorted(moments):
        if moment == NEVER:
            break
        touched = set()
        for comes, place in moments[moment]:
            at = bisect_left(alive, place)
            if comes:
                insort(alive, place)
            else:
                alive.pop(at)
            touched |= {place, *alive[max(at - 1, 0) : at]}
        for place in touched:
            at = bisect_left(alive, place)
            lives = at < len(alive) and alive[at] == place
            follower = (effective[alive[at + 1]] if at + 1 < len(alive) else NEVER) if lives else None
            start, known = since.get(place, (moment, None))
            if known != follower:
                if known is not None:
                    found.append((place, start, moment, known))
                since[place] = (moment, follower)
    found += [(place, start, NEVER, known) for place, (start, known) in since.items() if known is not None]
    places = [f[0] for f in found]
    out = rows.loc[places, ["cdc_event_id", "record_from"]].reset_index(drop=True)
    return out.assign(known_from=[f[1] for f in found], known_to=[f[2] for f in found], effective_to=[f[3] for f in found])


def history_as_known_from(changes: DataFrame) -> DataFrame:
    """Aircraft versions with the stretches in which they were known, from all valid changes, repeats included.

    The log of a single aircraft is walked in one task; it holds what happened to one
    machine, so it stays small however many aircraft there are.
    """
    records = checkpointed(kept_records(changes))
    micros = lambda c: F.coalesce(F.unix_micros(c), F.lit(NEVER))
    moment = lambda c: F.timestamp_micros(F.nullif(c, F.lit(NEVER)))
    walked = records.select(
        "aircraft_id", "cdc_event_id", "sequence_number", micros("effective_time_utc").alias("effective_from"),
        micros("known_from").alias("record_from"), micros("known_from").alias("known_from"), micros("known_to").alias("known_to"),
    ).groupBy("aircraft_id").applyInPandas(followers, "cdc_event_id string, record_from long, known_from long, known_to long, effective_to long")
    spans = walked.select(
        F.col("cdc_event_id").alias("of_id"), moment(F.col("record_from")).alias("of_record"),
        *(moment(F.col(c)).alias(c) for c in ("known_from", "known_to", "effective_to")), (F.col("effective_to") == NEVER).alias("is_current"),
    )
    same = F.col("cdc_event_id").eqNullSafe(F.col("of_id")) & (F.col("record_from") == F.col("of_record"))
    versions = records.filter("operation != 'DELETE'").withColumnsRenamed({"known_from": "record_from", "effective_time_utc": "effective_from"}).drop("known_to")
    return _joined_stretches(versions.join(spans, same).select(*silver.HISTORY_COLUMNS, "known_from", "known_to"))


def _joined_stretches(versions: DataFrame) -> DataFrame:
    """Stretches that touch and have the same values become one."""
    values = F.struct(*silver.HISTORY_COLUMNS)
    in_time = Window.partitionBy("cdc_event_id").orderBy("known_from")
    goes_on = F.lag(values).over(in_time).eqNullSafe(values) & F.lag("known_to").over(in_time).eqNullSafe(F.col("known_from"))
    numbered = versions.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("stretch", F.sum("starts").over(in_time))
    return numbered.groupBy("cdc_event_id", "stretch").agg(
        F.min(values).alias("version"), F.min("known_from").alias("known_from"),
        F.when(F.count("known_to") == F.count(F.lit(1)), F.max("known_to")).alias("known_to"),
    ).select("version.*", "known_from", "known_to")


def known_at(history: DataFrame, moment) -> DataFrame:
    """The history as it was known at ``moment``."""
    known = (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))
    return history.filter(known).drop("known_from", "known_to")


def aircraft_history_as_known(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Publish the aircraft history with both time axes and return it."""
    configure(spark)
    tagged = silver.tagged_from(silver.standardized(spark, tables_dir, AIRCRAFT_CHANGES), AIRCRAFT_CHANGES)
    return publish(history_as_known_from(valid_rows(tagged, AIRCRAFT_CHANGES.reason_column)), f"{ns.silver}.aircraft_history_as_known")
