"""Operational analytics over the clean flight, weather and aircraft tables.

Builders take clean DataFrames; the entry points of ``(spark, tables_dir)``
derive them lazily from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import half_up_percent, half_up_ratio, whole_minutes_between
from tarmac.operators.asof import in_force_at, latest_at_or_before
from tarmac.operators.keyed import latest
from tarmac.operators.overlap import overlapping_intervals
from tarmac.operators.sequence import with_neighbour
from tarmac.plans import silver
from tarmac.plans.feeds import DELAY_THRESHOLD_MINUTES, FLIGHTS, WEATHER
from tarmac.session import checkpointed

LATEST_STATUS_COLUMNS = [
    "flight_id", "event_id", "status", "delay_minutes", "event_time_utc", "airline_code",
    "origin_airport", "destination_airport", "aircraft_id", "scheduled_departure_utc",
]


def _clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.clean(spark, tables_dir, FLIGHTS)


def latest_status_from(flights_clean: DataFrame) -> DataFrame:
    """Each flight's most recent event; NULL times rank lowest, ties to the highest event id."""
    return latest(flights_clean, ["flight_id"], ["event_time_utc", "event_id"]).select(*LATEST_STATUS_COLUMNS)


def flight_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_status_from(_clean_flights(spark, tables_dir))


def flight_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive status pairs within each flight's event sequence."""
    flights = _clean_flights(spark, tables_dir).filter(F.col("event_time_utc").isNotNull())
    pairs = with_neighbour(
        flights.select("flight_id", "event_time_utc", "event_id", "status"),
        "flight_id", ["event_time_utc", "event_id"], F.to_date("event_time_utc"), ["status"], "before", previous=True,
    ).filter(F.col("before").isNotNull())
    return pairs.groupBy(F.col("before.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transition_count")
    )


def airline_daily_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per departure date and airline, each flight counted once by its latest state."""
    latest_state = latest_status_from(_clean_flights(spark, tables_dir))
    cancelled = F.col("status") == "CANCELLED"
    delayed = ~cancelled & (F.col("delay_minutes") > DELAY_THRESHOLD_MINUTES)
    per_day = latest_state.groupBy(
        F.to_date("scheduled_departure_utc").alias("flight_date"), "airline_code"
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(delayed).alias("delayed"),
    )
    operated = F.col("flights") - F.col("cancelled")
    return per_day.withColumn(
        "on_time_pct", half_up_percent(operated - F.col("delayed"), operated)
    )


def airport_hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _clean_flights(spark, tables_dir).filter(F.col("scheduled_departure_utc").isNotNull())
    d = F.col("delay_minutes")
    return flights.groupBy("origin_airport", F.hour("scheduled_departure_utc").alias("departure_hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(d > DELAY_THRESHOLD_MINUTES).alias("delayed_events"),
        half_up_ratio(F.sum(d), F.count(d)).alias("average_delay_minutes"),
    )


def delay_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per airline and origin, per airline, and overall, in one rollup."""
    flights = _clean_flights(spark, tables_dir)
    d = F.col("delay_minutes")
    rolled = flights.rollup("airline_code", "origin_airport").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(d > DELAY_THRESHOLD_MINUTES).alias("delayed_flight_count"),
        half_up_ratio(F.sum(d), F.count(d)).alias("average_delay_minutes"),
    )
    level = (
        F.when(F.col("gid") == 0, "airline_origin").when(F.col("gid") == 1, "airline").otherwise("total")
    )
    return rolled.select(
        level.alias("grouping_level"), "airline_code", "origin_airport",
        "flight_count", "delayed_flight_count", "average_delay_minutes",
    )


def top_routes_by_volume(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The busiest origin-destination pairs; a top-k over the pair counts."""
    counts = _clean_flights(spark, tables_dir).groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flight_count")
    )
    order = [F.col("flight_count").desc(), F.col("origin_airport").asc(), F.col("destination_airport").asc()]
    leaders = counts.orderBy(*order).limit(top)
    ranked = leaders.withColumn("route_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("route_rank", "origin_airport", "destination_airport", "flight_count")


def aircraft_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _clean_flights(spark, tables_dir).filter(
        F.col("aircraft_id").isNotNull() & F.col("scheduled_departure_utc").isNotNull()
    )
    return flights.groupBy("aircraft_id", F.to_date("scheduled_departure_utc").alias("flight_date")).agg(
        F.count_distinct("flight_id").alias("flights"),
        F.min("scheduled_departure_utc").alias("first_departure"),
        F.max("scheduled_departure_utc").alias("last_departure"),
    )


def delay_propagation_by_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight with the previous flight of the same aircraft and the time between them."""
    flights = latest_status_from(_clean_flights(spark, tables_dir)).filter(
        F.col("aircraft_id").isNotNull() & F.col("scheduled_departure_utc").isNotNull()
    )
    rotation = with_neighbour(
        flights.select("flight_id", "aircraft_id", "scheduled_departure_utc", "delay_minutes"),
        "aircraft_id", ["scheduled_departure_utc", "flight_id"], F.date_trunc("week", "scheduled_departure_utc"),
        ["flight_id", "delay_minutes", "scheduled_departure_utc"], "before", previous=True,
    )
    return rotation.select(
        "flight_id", "aircraft_id", "scheduled_departure_utc", "delay_minutes",
        F.col("before.flight_id").alias("previous_flight_id"),
        F.col("before.delay_minutes").alias("previous_delay_minutes"),
        whole_minutes_between(F.col("before.scheduled_departure_utc"), F.col("scheduled_departure_utc")).alias(
            "minutes_since_previous_departure"
        ),
    )


def aircraft_schedule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose aircraft is scheduled to fly another flight at the same time."""
    flights = latest(_clean_flights(spark, tables_dir), ["flight_id"], ["event_time_utc", "event_id"]).filter(
        "status != 'CANCELLED' AND aircraft_id IS NOT NULL AND scheduled_arrival_utc > scheduled_departure_utc"
    )
    conflicts = overlapping_intervals(
        flights, "aircraft_id", "flight_id", "scheduled_departure_utc", "scheduled_arrival_utc",
        part=lambda t: F.date_trunc("week", t),
    )
    return conflicts.withColumnsRenamed({"overlaps": "conflicting_flights", "first": "first_conflicting_flight_id"})


def aircraft_version_at_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean flight event with the aircraft master-data version in force at departure."""
    return version_at_departure_from(_clean_flights(spark, tables_dir), silver.aircraft_history(spark, tables_dir))


def version_at_departure_from(flights_clean: DataFrame, history: DataFrame) -> DataFrame:
    flights = checkpointed(flights_clean.select("event_id", "aircraft_id", "scheduled_departure_utc"))
    matched = in_force_at(
        flights, history,
        fact_id="event_id", fact_key="aircraft_id", fact_time="scheduled_departure_utc",
        key="aircraft_id", start="effective_from", end="effective_to",
        rank=["sequence_number", "cdc_event_id"],
        columns=["tail_number", "model", "seat_capacity", "operational_status"],
    )
    return matched.select(
        "event_id", "aircraft_id", "scheduled_departure_utc",
        F.col("match.cdc_event_id").alias("version_id"),
        F.col("match.tail_number").alias("tail_number"),
        F.col("match.model").alias("model"),
        F.col("match.seat_capacity").alias("seat_capacity"),
        F.col("match.operational_status").alias("operational_status"),
    )


def point_in_time_weather_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin weather as last observed at or before scheduled departure (no look-ahead)."""
    flights = checkpointed(_clean_flights(spark, tables_dir).select("event_id", "origin_airport", "scheduled_departure_utc"))
    weather = checkpointed(silver.clean(spark, tables_dir, WEATHER))
    readings = ["temperature_f", "wind_speed_mph", "visibility_miles", "precipitation_inches", "weather_severity"]
    matched = latest_at_or_before(
        flights, weather,
        fact_key="origin_airport", fact_time="scheduled_departure_utc",
        obs_key="airport_code", obs_time="observation_time_utc", obs_tiebreak="weather_event_id",
        obs_columns=readings,
    )
    return matched.select(
        "event_id", "origin_airport", "scheduled_departure_utc",
        F.col("match.__id").alias("weather_event_id"),
        F.col("match.__t").alias("observation_time_utc"),
        whole_minutes_between(F.col("match.__t"), F.col("scheduled_departure_utc")).alias("observation_age_minutes"),
        *(F.col(f"match.{c}").alias(c) for c in readings),
    )


def approx_distinct_flights_by_airline_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct flights per departure date and airline (0.8% error, near exact for small groups)."""
    flights = _clean_flights(spark, tables_dir)
    return flights.groupBy(F.to_date("scheduled_departure_utc").alias("flight_date"), "airline_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("flight_id", 14)).cast("double").alias("distinct_flights")
    )


def approx_delay_percentiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile-sketch median, p90 and p99 delay per route (rank error 1/10,000)."""
    flights = _clean_flights(spark, tables_dir)
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], 10_000)
    per_route = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flight_count"), q.alias("q")
    )
    return per_route.select(
        "origin_airport", "destination_airport", "flight_count",
        F.col("q")[0].cast("int").alias("delay_p50"),
        F.col("q")[1].cast("int").alias("delay_p90"),
        F.col("q")[2].cast("int").alias("delay_p99"),
    )


def approx_heavy_routes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of clean flight events.

    Counting per pair is a map-side-combined aggregate, so the counts are exact
    (zero counting error) at the cost of one shuffle of one row per pair and
    partition; the total comes from the same aggregated rows.
    """
    counts = _clean_flights(spark, tables_dir).groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("estimated_count")
    )
    total = counts.agg(F.sum("estimated_count").alias("__total")).withColumn("__one", F.lit(1))
    joined = counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return joined.filter(F.col("estimated_count") >= F.lit(share) * F.col("__total")).select(
        "origin_airport", "destination_airport", "estimated_count"
    )
