"""Recognizes flight events that another system reports under ids of its own.

Records are compared by content.  A pair is only looked at where the flight and the time of the
event fit; each record looks for partners by one of three keys, by what it has filled.  Agreement
then counts by how rarely it comes about by chance: an equal airline says little, an equal
gate more.  An event and a record are a match if each is the other's best.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpointed

#: Share of matching pairs whose values agree where both are filled.
AGREEING = 0.98
#: The other system notes an event up to this much later.
LATEST_SECONDS = 180
COMPARED = [
    "flight_number", "scheduled_departure_utc", "airline_code", "origin_airport", "destination_airport",
    "scheduled_arrival_utc", "gate", "status", "delay_minutes", "source_system",
]


def _comparable(events: DataFrame, key: str) -> DataFrame:
    """``id``, the time in seconds, and the compared values; of flight numbers only the digits count."""
    digits = F.nullif(F.regexp_replace("flight_number", "[^0-9]", ""), F.lit(""))
    seconds = F.unix_micros(F.col("event_time_utc").cast("timestamp")) / 1_000_000
    return events.withColumn("flight_number", digits).select(F.col(key).alias("id"), seconds.alias("seconds"), *COMPARED)


def chance_agreement(events: DataFrame) -> dict[str, float]:
    """For each compared column, how often two of its values picked at random are equal."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in COMPARED])).alias("v")
    counts = events.select(values).select("v.*").filter("value IS NOT NULL").groupBy("field", "value").count()
    shares = counts.groupBy("field").agg(F.sum(F.pow(F.col("count").cast("double"), 2)) / F.pow(F.sum("count").cast("double"), 2))
    found = {field: min(max(share, 1e-9), 0.99) for field, share in shares.collect()}
    return {c: found.get(c, 0.99) for c in COMPARED}


def _keys(*slots: Column) -> Column:
    """One of three search keys: flight and departure, flight and time, or route and departure."""
    slot = slots[0] if slots else F.floor(F.col("seconds") / LATEST_SECONDS)
    text = lambda *columns: F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])
    number, departure = F.col("flight_number"), F.col("scheduled_departure_utc")
    route = [F.col("origin_airport"), F.col("destination_airport")]
    return F.array(
        F.when(number.isNotNull() & departure.isNotNull(), text(F.lit("departure"), number, departure)),
        F.when(number.isNotNull() & slot.isNotNull(), text(F.lit("time"), number, slot)),
        F.when(departure.isNotNull() & slot.isNotNull(), text(F.lit("route"), *route, departure, slot)),
    )


def match_events(events: DataFrame, others: DataFrame, key: str = "event_id", other_key: str = "other_event_id") -> DataFrame:
    """``key``, ``other_key`` and ``match_probability`` of the events that both systems report.

    Both have ``event_time_utc`` and the columns of ``COMPARED``, NULL where unknown; an id
    occurs once.  No id is in two matches.  Records that lack two of flight number, departure
    and time have no match.  Among equally good partners the smallest id is taken.
    """
    ours, theirs = checkpointed(_comparable(events, key)), _comparable(others, other_key)
    by_chance, known = chance_agreement(ours), ours.count()
    searched = ours.select(F.struct("*").alias("a"), F.explode(F.array_compact(_keys())).alias("search"))
    # A record noted later may lie one slot behind its event.
    slot = F.floor(F.col("seconds") / LATEST_SECONDS)
    searching = theirs.select(F.struct("*").alias("b"), F.explode(F.array(F.lit(0), F.lit(1))).alias("back"), "*")
    first = F.get(F.array_compact(_keys(slot - F.col("back"))), F.lit(0))
    searching = searching.select("b", first.alias("search")).filter("search IS NOT NULL").distinct()

    later = F.col("b.seconds") - F.col("a.seconds")
    # Events of one flight agree in nearly everything else, so time decides where it is known.
    pairs = searching.join(searched, "search").filter(later.isNull() | later.between(0, LATEST_SECONDS))
    weight = F.lit(0.0)
    for c in COMPARED:
        equal, chance = F.col(f"a.{c}") == F.col(f"b.{c}"), by_chance[c]
        weight += F.when(equal, math.log(AGREEING / chance)).when(~equal, math.log((1 - AGREEING) / (1 - chance))).otherwise(0.0)
    scored = checkpointed(pairs.select(F.col("a.id").alias(key), F.col("b.id").alias(other_key), F.exp(weight).alias("odds")))
    best = lambda one, other: scored.groupBy(one).agg(F.min(F.struct((-F.col("odds")).alias("less"), F.col(other))).alias("best"), F.sum("odds").alias("all_odds"))
    of_record = best(other_key, key).select(other_key, F.col(f"best.{key}").alias(key), (-F.col("best.less") / (known + F.col("all_odds"))).alias("match_probability"))
    of_event = best(key, other_key).select(key, F.col(f"best.{other_key}").alias(other_key))
    return of_record.join(of_event, [key, other_key]).select(key, other_key, "match_probability")
