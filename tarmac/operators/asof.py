"""Point-in-time lookups without pairing every fact with every candidate.

``latest_at_or_before`` finds, for each fact, the latest observation of the same
key taken at or before the fact's time (an as-of join).  It never joins a fact
to all observations of its key:

1. Facts and observations are unioned and bucketed by time (an hour by
   default).  Within each (key, bucket) a running ``last(..., ignorenulls)``
   gives every fact the latest observation earlier in its own bucket.
2. For the facts whose bucket holds no earlier observation, the latest
   observation of any earlier bucket comes from a per-(key, bucket) summary
   (one row per bucket with observations), carried forward over buckets with a
   window on that small summary, and joined back on (key, bucket).

A busy key (a hub airport) is split into one window partition per bucket, and
the carried summary has at most one row per key and bucket.

``in_force_at`` attaches the interval (version) in force at a fact's time with
the same discipline: closed intervals are exploded over the day buckets they
cover, clamped to the facts' time range, and joined on (key, bucket); the one
open-ended interval per key is joined on the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.keyed import latest

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def latest_at_or_before(
    facts: DataFrame,
    observations: DataFrame,
    fact_key: str,
    fact_time: str,
    obs_key: str,
    obs_time: str,
    obs_tiebreak: str,
    obs_columns: list[str],
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """``facts`` plus a struct column ``match`` holding ``obs_columns`` of the latest
    observation with ``obs_time <= fact_time`` (ties to the highest ``obs_tiebreak``),
    or NULL when there is none or the fact's key or time is NULL.

    Facts without a key or time are set aside first, as they would all meet in one task.
    ``facts`` and ``observations`` are read several times; pass stored rows."""
    findable = F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()
    aside, facts = facts.filter(~findable), facts.filter(findable)
    payload = F.struct(
        F.col(obs_time).alias("__t"), F.col(obs_tiebreak).alias("__id"), *(F.col(c) for c in obs_columns)
    )
    obs = observations.filter(F.col(obs_key).isNotNull() & F.col(obs_time).isNotNull()).select(
        F.col(obs_key).alias("__key"),
        _bucket(F.col(obs_time), bucket_seconds).alias("__bucket"),
        F.col(obs_time).alias("__at"),
        F.lit(0).alias("__kind"),
        F.col(obs_tiebreak).alias("__tie"),
        payload.alias("__obs"),
    )
    fact_cols = facts.columns
    fact_rows = facts.select(
        F.col(fact_key).alias("__key"),
        _bucket(F.col(fact_time), bucket_seconds).alias("__bucket"),
        F.col(fact_time).alias("__at"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(obs.schema["__tie"].dataType).alias("__tie"),
        F.lit(None).cast(obs.schema["__obs"].dataType).alias("__obs"),
        *fact_cols,
    )
    obs = obs.select("*", *(F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols))
    both = fact_rows.unionByName(obs)

    # 1. latest earlier observation inside the fact's own bucket
    within = Window.partitionBy("__key", "__bucket").orderBy(
        F.col("__at").asc(), F.col("__kind").asc(), F.col("__tie").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_bucket = (
        both.withColumn("__same", F.last("__obs", ignorenulls=True).over(within))
        .filter(F.col("__kind") == 1)
    )

    # 2. latest observation of any earlier bucket, from a per-bucket summary
    per_bucket = observations.filter(F.col(obs_key).isNotNull() & F.col(obs_time).isNotNull()).select(
        F.col(obs_key).alias("__key"),
        _bucket(F.col(obs_time), bucket_seconds).alias("__bucket"),
        payload.alias("__obs"),
    )
    per_bucket = latest(per_bucket, ["__key", "__bucket"], ["__obs"]).select(
        "__key", "__bucket", F.lit(1).alias("__kind"), "__obs"
    )
    fact_buckets = (
        facts.select(
            F.col(fact_key).alias("__key"), _bucket(F.col(fact_time), bucket_seconds).alias("__bucket")
        )
        .distinct()
        .select("__key", "__bucket", F.lit(0).alias("__kind"), F.lit(None).cast(per_bucket.schema["__obs"].dataType).alias("__obs"))
    )
    earlier = Window.partitionBy("__key").orderBy("__bucket", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = (
        fact_buckets.unionByName(per_bucket)
        .withColumn("__carry", F.last("__obs", ignorenulls=True).over(earlier))
        .filter(F.col("__kind") == 0)
        .select("__key", "__bucket", "__carry")
    )
    joined = same_bucket.join(carried, ["__key", "__bucket"], "left")
    found = joined.select(*fact_cols, F.coalesce("__same", "__carry").alias("match"))
    return found.unionByName(aside.withColumn("match", F.lit(None).cast(found.schema["match"].dataType)))


def in_force_at(
    facts: DataFrame,
    intervals: DataFrame,
    fact_id: str,
    fact_key: str,
    fact_time: str,
    key: str,
    start: str,
    end: str,
    rank: list[str],
    columns: list[str],
) -> DataFrame:
    """One row per ``fact_id``: the fact's columns and ``match``, a struct of
    ``columns`` of the interval with ``start <= time < end`` (``end`` NULL = open)
    ranked highest by ``rank``; NULL when none is in force."""
    facts_k = facts.filter(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()).select(
        fact_id, fact_key, fact_time
    )
    span = facts_k.agg(F.min(fact_time).alias("lo"), F.max(fact_time).alias("hi")).first()
    value = F.struct(*(F.col(c) for c in rank), *(F.col(c) for c in columns))
    open_ended = intervals.filter(F.col(end).isNull() & F.col(key).isNotNull() & F.col(start).isNotNull())
    closed = intervals.filter(
        F.col(end).isNotNull() & F.col(key).isNotNull() & F.col(start).isNotNull() & (F.col(start) < F.col(end))
    )
    candidates = []
    candidates.append(
        facts_k.join(
            open_ended.select(F.col(key).alias(fact_key), F.col(start).alias("__start"), value.alias("__v")),
            fact_key,
        ).filter(F.col("__start") <= F.col(fact_time))
    )
    if span is not None and span["lo"] is not None:
        lo, hi = span["lo"], span["hi"]
        first = F.greatest(_bucket(F.col(start), DAY_SECONDS), _bucket(F.lit(lo), DAY_SECONDS))
        last = F.least(_bucket(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"), DAY_SECONDS), _bucket(F.lit(hi), DAY_SECONDS))
        exploded = closed.filter(first <= last).select(
            F.col(key).alias(fact_key),
            F.explode(F.sequence(first, last)).alias("__bucket"),
            F.col(start).alias("__start"),
            F.col(end).alias("__end"),
            value.alias("__v"),
        )
        candidates.append(
            facts_k.withColumn("__bucket", _bucket(F.col(fact_time), DAY_SECONDS))
            .join(exploded, [fact_key, "__bucket"])
            .filter((F.col("__start") <= F.col(fact_time)) & (F.col(fact_time) < F.col("__end")))
            .select(fact_id, fact_key, fact_time, "__start", "__v")
        )
    found = candidates[0]
    for more in candidates[1:]:
        found = found.unionByName(more)
    best = latest(found.select(fact_id, "__v"), [fact_id], ["__v"])
    return facts.join(best, fact_id, "left").withColumnRenamed("__v", "match")
