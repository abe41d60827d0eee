"""Distinct flights, aircraft in use and typical delays for any period, from stored daily figures.

Distinct counts and percentiles of a month don't follow from those of its days.  Sketches of
the days do merge, so each day's flights are read once, and any period is answered from a few
kilobytes per airline and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import silver
from tarmac.plans.feeds import FLIGHTS
from tarmac.sources.catalog import Namespaces, publish

#: Distinct counts with 2**14 registers have a standard error of 0.8 %.
REGISTERS = 14
#: Quantiles from sketches of this size are off by 0.3 % of the ranks.
QUANTILE_SIZE = 1000
ROLLING_DAYS = 28


def daily_figures_from(flights_clean: DataFrame) -> DataFrame:
    """Per airline and departure date: the number of events, and sketches of flights, aircraft and delays."""
    dated = flights_clean.withColumn("flight_date", F.to_date("scheduled_departure_utc")).filter("airline_code IS NOT NULL AND flight_date IS NOT NULL")
    return dated.groupBy("airline_code", "flight_date").agg(
        F.count(F.lit(1)).alias("flight_events"),
        F.hll_sketch_agg("flight_id", REGISTERS).alias("flights"),
        F.hll_sketch_agg("aircraft_id", REGISTERS).alias("aircraft"),
        F.kll_sketch_agg_bigint(F.col("delay_minutes").cast("bigint"), QUANTILE_SIZE).alias("delays"),
    )


def figures_of_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Figures of each row of ``periods`` (``airline_code``, ``first_date``, ``last_date``, both included) that has flights."""
    keys = ["airline_code", "first_date", "last_date"]
    days = periods.select(*keys, F.explode(F.sequence("first_date", "last_date")).alias("flight_date"))
    merged = days.join(daily, ["airline_code", "flight_date"]).groupBy(*keys).agg(
        F.sum("flight_events").alias("flight_events"), F.hll_union_agg("flights").alias("flights"),
        F.hll_union_agg("aircraft").alias("aircraft"), F.kll_merge_agg_bigint("delays").alias("delays"),
    )
    distinct = lambda c: F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double")
    delay = lambda share: F.kll_sketch_get_quantile_bigint(F.col("delays"), F.lit(share)).cast("int")
    return merged.select(
        *keys, "flight_events", distinct("flights").alias("distinct_flights"), distinct("aircraft").alias("distinct_aircraft"),
        delay(0.5).alias("delay_p50"), delay(0.9).alias("delay_p90"),
    )


def airline_rolling_28_days(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Store each airline's daily figures, and answer the 28 days up to each of its dates from them."""
    daily = publish(daily_figures_from(silver.clean(spark, tables_dir, FLIGHTS)), f"{ns.gold}.airline_daily_figures")
    periods = daily.select("airline_code", F.date_sub("flight_date", ROLLING_DAYS - 1).alias("first_date"), F.col("flight_date").alias("last_date"))
    return figures_of_periods(daily, periods).drop("first_date").withColumnRenamed("last_date", "flight_date")
