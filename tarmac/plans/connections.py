"""Earliest arrivals from every airport at every other, changing flights where needed.

Each round takes every airport that was reached earlier than before one flight further.  Of a
route's flights only the one that arrives first matters, among those that can still be
caught.  For each route and day the useful flights are kept together, with the best of all
later days, so a round joins airports with days and never with all flights that follow.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.keyed import latest
from tarmac.plans import silver
from tarmac.plans.feeds import FLIGHTS
from tarmac.session import checkpointed

#: Minutes to change from one flight to the next.
CHANGE_MINUTES = 30
TRAVEL_FROM = datetime(2024, 3, 1)


def timetable_from(flights_clean: DataFrame) -> DataFrame:
    """``flight_id``, ``origin``, ``destination``, ``departs`` and ``arrives`` of the flights that are to take place."""
    flights = latest(flights_clean, ["flight_id"], ["event_time_utc", "event_id"])
    return flights.filter("status != 'CANCELLED' AND scheduled_arrival_utc > scheduled_departure_utc").select(
        "flight_id", F.col("origin_airport").alias("origin"), F.col("destination_airport").alias("destination"),
        F.col("scheduled_departure_utc").alias("departs"), F.col("scheduled_arrival_utc").alias("arrives"),
    )


def departures_by_day(timetable: DataFrame, start: datetime) -> DataFrame:
    """What can be caught at ``origin`` on each ``day``: a route's ``flights`` of its next day with any, and the best one ``later``.

    A flight that leaves no later than another and arrives no earlier is never of use, so a
    day of a route has at most as many flights as there are different departure times.
    """
    route, arrival = ["origin", "destination"], F.struct("arrives", "flight_id", "departs")
    dated = timetable.filter(F.col("departs") >= start).withColumn("flown_on", F.to_date("departs"))
    after = Window.partitionBy(*route, "flown_on").orderBy(F.desc("departs"), "arrives", "flight_id").rowsBetween(Window.unboundedPreceding, -1)
    useful = dated.withColumn("best_after", F.min("arrives").over(after)).filter("best_after IS NULL OR arrives < best_after")
    days = useful.groupBy(*route, "flown_on").agg(F.collect_list(arrival).alias("flights"), F.min(arrival).alias("best"))
    later_days = Window.partitionBy(*route).orderBy(F.desc("flown_on")).rowsBetween(Window.unboundedPreceding, -1)
    first_day = F.coalesce(F.date_add(F.lag("flown_on").over(Window.partitionBy(*route).orderBy("flown_on")), 1), F.to_date(F.lit(start)))
    return days.withColumns({"later": F.min("best").over(later_days), "first_day": first_day}).select(
        *route, F.explode(F.sequence("first_day", "flown_on")).alias("day"), "flights", "later"
    )


def earliest_arrivals(timetable: DataFrame, start: datetime) -> DataFrame:
    """``origin``, ``destination``, ``arrives`` and ``flight_ids`` of a journey that arrives first, for each pair that has any.

    Journeys begin at or after ``start``.  The number of rounds is that of the flights in the
    longest journey; reached pairs grow with airports, not with flights.
    """
    departures = checkpointed(departures_by_day(timetable, start))
    onward = departures.select(F.col("origin").alias("via"), F.col("destination").alias("to"), "day", "flights", "later")
    ready = F.timestamp_micros(F.unix_micros("arrives") + CHANGE_MINUTES * 60_000_000)
    reached = checkpointed(departures.select("origin", F.col("origin").alias("destination")).distinct().select(
        "origin", "destination", F.lit(None).cast("timestamp").alias("arrives"), F.array().cast("array<string>").alias("flight_ids")
    ))
    frontier = reached.withColumn("ready", F.lit(start))
    while True:
        caught = F.array_min(F.filter("flights", lambda f: f["departs"] >= F.col("ready")).cast(departures.schema["flights"].dataType))
        step = (
            frontier.join(onward, (F.col("destination") == F.col("via")) & (F.to_date("ready") == F.col("day")))
            .select("origin", F.col("to").alias("destination"), F.least(caught, F.col("later")).alias("flight"), "flight_ids")
            .filter("flight IS NOT NULL AND origin != destination")
        )
        journey = F.struct(F.col("flight.arrives").alias("arrives"), F.concat("flight_ids", F.array("flight.flight_id")).alias("flight_ids"))
        best = step.groupBy("origin", "destination").agg(F.min(journey).alias("new"))
        merged = checkpointed(reached.join(best, ["origin", "destination"], "full").withColumn(
            "earlier", F.col("new").isNotNull() & (F.col("arrives").isNull() | (F.col("new.arrives") < F.col("arrives")))
        ))
        pick = lambda c: F.when(F.col("earlier"), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
        reached = merged.select("origin", "destination", pick("arrives"), pick("flight_ids"))
        frontier = merged.filter("earlier").select("origin", "destination", pick("arrives"), pick("flight_ids")).withColumn("ready", ready)
        if frontier.isEmpty():
            return reached.filter("origin != destination")


def earliest_arrival_with_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When passengers leaving any airport from 1 March 2024 on can be at any other, and by which flights."""
    found = earliest_arrivals(timetable_from(silver.clean(spark, tables_dir, FLIGHTS)), TRAVEL_FROM)
    return found.select(
        F.col("origin").alias("origin_airport"), F.col("destination").alias("destination_airport"), F.col("arrives").alias("arrival_utc"), "flight_ids"
    )
