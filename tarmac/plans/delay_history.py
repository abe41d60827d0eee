"""How late a flight's airline, origin, route and aircraft ran before its departure.

Every flight looks back over 28 days of what had been delivered by then.  Joining each
flight with all events of that time would multiply a busy airline's rows, so events become
running counts along the time of delivery, and a flight reads the count at the two ends of
its period.  The running counts are made in two steps, within each hour and over the hours,
so that no task holds all events of a busy code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans import silver
from tarmac.plans.analytics import latest_status_from
from tarmac.plans.feeds import DELAY_THRESHOLD_MINUTES, FLIGHTS
from tarmac.session import kept

HISTORY_DAYS = 28
#: What a flight's history is about, and the columns that say so.
SUBJECTS = {
    "airline": ["airline_code"],
    "origin": ["origin_airport"],
    "route": ["origin_airport", "destination_airport"],
    "aircraft": ["aircraft_id"],
}
HOUR = 3_600_000_000
PERIOD = HISTORY_DAYS * 24 * HOUR


def _subjects() -> Column:
    """One entry for each subject of which the row has all codes."""
    entries = [
        F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in codes]), F.struct(F.lit(name).alias("subject"), F.array(*codes).alias("codes")))
        for name, codes in SUBJECTS.items()
    ]
    return F.explode(F.array_compact(F.array(*entries))).alias("about")


def counts_before(events: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """``points`` with ``events`` and ``delayed``: the sums over earlier rows of ``events`` with equal ``keys``.

    Both have ``keys`` (not NULL) and ``at`` in microseconds; an event at a point's own time
    is not before it.  ``events`` also has the numbers ``events`` and ``delayed``.
    """
    asked = points.select(*keys, "at").distinct().select("*", F.lit(0).alias("events"), F.lit(0).alias("delayed"), F.lit(True).alias("asked"))
    rows = asked.unionByName(events.select(*keys, "at", "events", "delayed", F.lit(False).alias("asked")))
    rows = kept(rows.withColumn("hour", F.floor(F.col("at") / HOUR)))
    within = Window.partitionBy(*keys, "hour").orderBy("at", F.col("asked").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    sums = ["events", "delayed"]
    hours = rows.groupBy(*keys, "hour").agg(*[F.sum(c).alias(c) for c in sums])
    hours = hours.select(*keys, "hour", *[F.coalesce(F.sum(c).over(over), F.lit(0)).alias(f"{c}_earlier") for c in sums])
    running = rows.select(*keys, "hour", "at", "asked", *[F.sum(c).over(within).alias(c) for c in sums]).filter("asked")
    found = running.join(hours, [*keys, "hour"]).select(*keys, "at", *[(F.col(c) + F.col(f"{c}_earlier")).alias(c) for c in sums])
    return points.join(found, [*keys, "at"])


def delay_history_from(flights_clean: DataFrame) -> DataFrame:
    """Per flight with a departure time: events of its subjects in the 28 days before, and the share delayed.

    Only events of other flights count, and only those delivered before departure.  A subject
    whose code the flight lacks has no events; without events the share is NULL.
    """
    clean = kept(flights_clean.select(
        "flight_id", "event_id", "status", "delay_minutes", "event_time_utc", "airline_code", "origin_airport", "destination_airport",
        "aircraft_id", "scheduled_departure_utc", F.unix_micros(F.col("_ingested_at").cast("timestamp")).alias("at"),
    ))
    late = F.coalesce(F.col("delay_minutes") > DELAY_THRESHOLD_MINUTES, F.lit(False)).cast("int")
    known = clean.filter("at IS NOT NULL").select("flight_id", "at", late.alias("late"), _subjects())
    # Deliveries bring many events at a time, so this leaves few rows for a busy code.
    events = known.groupBy("about.subject", "about.codes", "at").agg(F.count(F.lit(1)).alias("events"), F.sum("late").alias("delayed"))

    flights = latest_status_from(clean).filter("scheduled_departure_utc IS NOT NULL")
    departure = F.unix_micros(F.col("scheduled_departure_utc").cast("timestamp"))
    subjects = flights.select("flight_id", departure.alias("departure"), _subjects()).select("flight_id", "departure", "about.*")
    ends = F.explode(F.array(F.struct(F.col("departure").alias("at"), F.lit(1).alias("sign")), F.struct((F.col("departure") - PERIOD).alias("at"), F.lit(-1).alias("sign"))))
    points = subjects.select("flight_id", "subject", "codes", ends.alias("end")).select("flight_id", "subject", "codes", "end.*")
    counted = counts_before(events, points, ["subject", "codes"])
    counted = counted.select("flight_id", "subject", *[(F.col("sign") * F.col(c)).alias(c) for c in ("events", "delayed")])

    own = subjects.join(known.select("flight_id", "at", "late", "about.*"), ["flight_id", "subject", "codes"])
    own = own.filter((F.col("at") >= F.col("departure") - PERIOD) & (F.col("at") < F.col("departure")))
    own = own.select("flight_id", "subject", F.lit(-1).alias("events"), (-F.col("late")).alias("delayed"))

    of = lambda name, c: F.coalesce(F.sum(F.when(F.col("subject") == name, F.col(c))), F.lit(0))
    columns = [column for name in SUBJECTS for column in (
        of(name, "events").alias(f"{name}_events"),
        F.try_divide(of(name, "delayed").cast("double"), of(name, "events")).alias(f"{name}_delayed_share"),
    )]
    history = counted.unionByName(own).groupBy("flight_id").agg(*columns)
    none = {f"{name}_events": 0 for name in SUBJECTS}
    return flights.select("flight_id", "scheduled_departure_utc").join(history, "flight_id", "left").fillna(none)


def delay_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_history_from(silver.clean(spark, tables_dir, FLIGHTS))
