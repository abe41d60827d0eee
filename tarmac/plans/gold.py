"""Gold layer: operations summary, latest weather and the delay feature table.

Builders take DataFrames (clean flights, clean weather, raw routes) so the same
code serves the batch refresh (reading published silver tables) and the query
entry points (deriving silver lazily from the raw tables).

Scale notes: the summary is one partial+final aggregate.  Latest weather is a
grouped max (partial aggregation, so a busy airport never lands whole in one
task) and has one row per airport.  It and the route list are joined as adaptive
execution chooses from their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import half_up_percent, half_up_ratio
from tarmac.operators.keyed import latest
from tarmac.operators.lookup import lookup_join
from tarmac.plans import silver
from tarmac.plans.feeds import DELAY_THRESHOLD_MINUTES, FLIGHTS, WEATHER, is_delayed, read_raw
from tarmac.session import configure
from tarmac.sources.catalog import Namespaces, publish

WEATHER_FEATURES = [
    "temperature_f", "wind_speed_mph", "visibility_miles", "precipitation_inches", "weather_severity",
]

FEATURE_COLUMNS = [
    "event_id", "flight_id", "airline_code", "origin_airport", "destination_airport", "aircraft_id",
    "status", "scheduled_departure_utc", "departure_hour", "departure_day_of_week",
    "distance_miles", "scheduled_duration_minutes", *WEATHER_FEATURES, "delay_minutes", "is_delayed",
]

SUMMARY_KEYS = ["flight_date", "airline_code", "origin_airport", "destination_airport", "status"]


def delay_measures(delay: str = "delay_minutes") -> list:
    """Flights, delayed, on time, exact half-up mean and maximum of a delay column."""
    d = F.col(delay)
    return [
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(d > DELAY_THRESHOLD_MINUTES).alias("delayed_flight_count"),
        F.count_if(d <= DELAY_THRESHOLD_MINUTES).alias("on_time_flight_count"),
        half_up_ratio(F.sum(d), F.count(d)).alias("average_delay_minutes"),
        F.max(d).alias("maximum_delay_minutes"),
    ]


def operations_summary_from(flights_clean: DataFrame) -> DataFrame:
    """One row per departure date, airline, origin, destination and status."""
    return (
        flights_clean.withColumn("flight_date", F.to_date("scheduled_departure_utc"))
        .groupBy(*SUMMARY_KEYS)
        .agg(*delay_measures())
    )


def latest_weather_from(weather_clean: DataFrame) -> DataFrame:
    """Latest observation per airport; NULL times rank lowest, ties to the highest id."""
    return latest(weather_clean, ["airport_code"], ["observation_time_utc", "weather_event_id"])


def flights_with_routes_from(flights_clean: DataFrame, routes_raw: DataFrame) -> DataFrame:
    """Left-join the raw route list on the exact route id; unmatched flights keep NULLs."""
    routes = routes_raw.select(
        "route_id",
        F.col("distance_miles").try_cast("int").alias("distance_miles"),
        F.col("scheduled_duration_minutes").try_cast("int").alias("scheduled_duration_minutes"),
    )
    return lookup_join(
        flights_clean, routes, [("route_id", "route_id")], ["distance_miles", "scheduled_duration_minutes"]
    )


def flights_with_weather_from(with_routes: DataFrame, latest_weather: DataFrame) -> DataFrame:
    """Attach the origin airport's latest observation overall (it may postdate departure)."""
    return lookup_join(with_routes, latest_weather, [("origin_airport", "airport_code")], WEATHER_FEATURES)


def calendar_columns(ts: str = "scheduled_departure_utc") -> list:
    t = F.col(ts)
    return [
        F.to_date(t).alias("flight_date"),
        F.hour(t).alias("departure_hour"),
        F.dayofweek(t).alias("departure_day_of_week"),
    ]


def delay_features_from(with_weather: DataFrame) -> DataFrame:
    """Model-ready rows: flight, calendar, route and weather features plus the label."""
    t = F.col("scheduled_departure_utc")
    return with_weather.select(
        "event_id", "flight_id", "airline_code", "origin_airport", "destination_airport",
        "aircraft_id", "status", "scheduled_departure_utc",
        F.hour(t).alias("departure_hour"),
        F.dayofweek(t).alias("departure_day_of_week"),
        "distance_miles", "scheduled_duration_minutes", *WEATHER_FEATURES,
        "delay_minutes",
        is_delayed().alias("is_delayed"),
    )


def delay_features_from_tables(flights_clean: DataFrame, weather_clean: DataFrame, routes_raw: DataFrame) -> DataFrame:
    with_routes = flights_with_routes_from(flights_clean, routes_raw)
    with_weather = flights_with_weather_from(with_routes, latest_weather_from(weather_clean))
    return delay_features_from(with_weather)


# ---------------------------------------------------------------- lazy inputs from raw tables


def _flights_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.clean(spark, tables_dir, FLIGHTS)


def _weather_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.clean(spark, tables_dir, WEATHER)


def delay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return delay_features_from_tables(
        _flights_clean(spark, tables_dir), _weather_clean(spark, tables_dir), read_raw(spark, tables_dir, "routes")
    )


# ---------------------------------------------------------------- query entry points


def flight_operations_summary(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Publish the daily operations summary and return it."""
    summary = operations_summary_from(_flights_clean(spark, tables_dir))
    return publish(summary, f"{ns.gold}.flight_operations_summary")


def latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_weather_from(_weather_clean(spark, tables_dir))


def flights_with_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _flights_clean(spark, tables_dir)
    return flights_with_routes_from(flights, read_raw(spark, tables_dir, "routes"))


def flights_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    with_routes = flights_with_routes(spark, tables_dir)
    return flights_with_weather_from(with_routes, latest_weather(spark, tables_dir))


def departure_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _flights_clean(spark, tables_dir)
    return flights.select("event_id", "scheduled_departure_utc", *calendar_columns())


def delay_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _flights_clean(spark, tables_dir)
    return flights.select("event_id", "delay_minutes", is_delayed().alias("is_delayed"))


def flight_delay_features(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Publish the delay feature table and return it."""
    return publish(delay_features(spark, tables_dir), f"{ns.gold}.flight_delay_features")


# ---------------------------------------------------------------- reports over the feature table


def route_delay_analysis_from(features: DataFrame) -> DataFrame:
    d = F.col("delay_minutes")
    return features.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("is_delayed") == 1).alias("delayed_flight_count"),
        half_up_percent(F.count_if(F.col("is_delayed") == 1), F.count(F.lit(1))).alias("delay_rate_pct"),
        half_up_ratio(F.sum(d), F.count(d)).alias("average_delay_minutes"),
        F.max(d).alias("maximum_delay_minutes"),
    )


def route_delay_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_delay_analysis_from(delay_features(spark, tables_dir))


def delay_validation_from(features: DataFrame) -> DataFrame:
    d = F.col("delay_minutes")
    expected = F.when(d > DELAY_THRESHOLD_MINUTES, 1).otherwise(0)
    delayed = F.count_if(d > DELAY_THRESHOLD_MINUTES)
    total = F.count(F.lit(1))
    return features.agg(
        total.alias("total_flights"),
        delayed.alias("delayed_flights"),
        F.count_if(d <= DELAY_THRESHOLD_MINUTES).alias("on_time_flights"),
        F.count_if(~F.col("is_delayed").eqNullSafe(expected)).alias("incorrect_delay_flags"),
        half_up_percent(delayed, total).alias("delay_rate_pct"),
    )


def delay_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_validation_from(delay_features(spark, tables_dir))


def feature_quality_checks_from(features: DataFrame) -> DataFrame:
    c = F.col
    return features.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        F.count_distinct("flight_id").alias("distinct_flight_ids"),
        F.count_if(c("flight_id").isNull()).alias("null_flight_ids"),
        F.count_if(c("origin_airport").isNull()).alias("null_origins"),
        F.count_if(c("destination_airport").isNull()).alias("null_destinations"),
        F.count_if(c("delay_minutes") < 0).alias("negative_delays"),
        F.count_if(~F.coalesce(c("is_delayed").isin(0, 1), F.lit(False))).alias("invalid_flags"),
    )


def feature_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_quality_checks_from(delay_features(spark, tables_dir))


def delay_statistics_from(features: DataFrame) -> DataFrame:
    d = F.col("delay_minutes")
    return features.agg(
        F.min(d).alias("minimum_delay_minutes"),
        F.max(d).alias("maximum_delay_minutes"),
        half_up_ratio(F.sum(d), F.count(d)).alias("average_delay_minutes"),
    )


def delay_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_statistics_from(delay_features(spark, tables_dir))


def delay_by_weather_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = delay_features(spark, tables_dir)
    d = F.col("delay_minutes")
    delayed = F.count_if(F.col("is_delayed") == 1)
    return features.groupBy("weather_severity").agg(
        F.count(F.lit(1)).alias("flight_rows"),
        delayed.alias("delayed"),
        half_up_percent(delayed, F.count(F.lit(1))).alias("delay_rate_pct"),
        half_up_ratio(F.sum(d), F.count(d)).alias("average_delay_minutes"),
    )
