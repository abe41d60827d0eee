"""Delays that travel along an aircraft's rotation, and the seats it offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import latest
from tarmac.operators.sequence import with_neighbour, with_run_start
from tarmac.plans import analytics, gold, silver
from tarmac.plans.feeds import DELAY_THRESHOLD_MINUTES, FLIGHTS, read_raw
from tarmac.session import checkpointed


def delay_chains_from(flights_clean: DataFrame) -> DataFrame:
    """Each delayed flight with the flight that started its chain of delays, and its place in the chain.

    A delayed flight inherits its delay if the aircraft's flight just before it is delayed
    too and came in after this one should have left.  So a chain is a run of flights in a row.
    """
    flights = latest(flights_clean, ["flight_id"], ["event_time_utc", "event_id"]).filter("aircraft_id IS NOT NULL AND scheduled_departure_utc IS NOT NULL")
    came_in = F.timestamp_micros(F.unix_micros("scheduled_arrival_utc") + F.col("delay_minutes").cast("long") * 60_000_000)
    delayed = F.col("delay_minutes") > DELAY_THRESHOLD_MINUTES
    flights = flights.select("flight_id", "aircraft_id", "delay_minutes", "scheduled_departure_utc", delayed.alias("delayed"), came_in.alias("came_in"))
    order, day = ["scheduled_departure_utc", "flight_id"], F.to_date("scheduled_departure_utc")
    linked = with_neighbour(flights, "aircraft_id", order, day, ["delayed", "came_in"], "before", previous=True)
    inherits = F.coalesce(F.col("delayed") & F.col("before.delayed") & (F.col("before.came_in") > F.col("scheduled_departure_utc")), F.lit(False))
    runs = with_run_start(linked, "aircraft_id", order, day, ~inherits, ["flight_id"], "first")
    return runs.filter("delayed").select(
        "flight_id", "aircraft_id", "delay_minutes", F.col("first.flight_id").alias("first_flight_id"), F.col("first.position").alias("chain_position")
    )


def delay_chain_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the delay of each delayed flight began."""
    return delay_chains_from(silver.clean(spark, tables_dir, FLIGHTS))


def airline_monthly_seat_miles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and airline: flights, those with known seats and miles, and their seats times miles."""
    clean = checkpointed(silver.clean(spark, tables_dir, FLIGHTS))
    flights = analytics.latest_status_from(clean).filter("status != 'CANCELLED' AND scheduled_departure_utc IS NOT NULL")
    seats = analytics.version_at_departure_from(clean, silver.aircraft_history(spark, tables_dir)).select("event_id", "seat_capacity")
    miles = gold.flights_with_routes_from(clean, read_raw(spark, tables_dir, "routes")).groupBy("event_id").agg(F.min("distance_miles").alias("miles"))
    seat_miles = F.col("seat_capacity") * F.col("miles")
    return flights.join(seats, "event_id", "left").join(miles, "event_id", "left").groupBy(
        F.trunc("scheduled_departure_utc", "month").alias("flight_month"), "airline_code"
    ).agg(
        F.count(F.lit(1)).alias("flights"), F.count(seat_miles).alias("measured_flights"),
        F.coalesce(F.sum(seat_miles), F.lit(0)).cast("bigint").alias("seat_miles"),
    )
