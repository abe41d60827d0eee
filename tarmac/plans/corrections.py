"""What late, repeated and withdrawn deliveries do to figures that were already published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import deduplicate
from tarmac.operators.quality import valid_rows
from tarmac.plans import gold, silver
from tarmac.plans.feeds import DELAY_THRESHOLD_MINUTES, FLIGHTS, read_raw
from tarmac.session import checkpointed, configure
from tarmac.sources.catalog import Namespaces, publish

#: Deliveries of 1 March 2024, a day that the flight feed's sender took back.
BAD_DELIVERIES = (2024030100, 2024030123)


def flight_date() -> Column:
    return F.to_date("scheduled_departure_utc")


def restatement_from(flights_std: DataFrame) -> DataFrame:
    """Flights and delays of each departure date: as known when the date ended, and as known now.

    Rows arriving on the same day are known together or not at all, so each event is first
    reduced to its best row for a day of arrival.  Then each date looks only at these.
    """
    valid = valid_rows(silver.tagged_from(flights_std, FLIGHTS), FLIGHTS.reason_column)
    arrived = valid.withColumn("arrival_date", F.to_date("_ingested_at"))
    daily = checkpointed(deduplicate(arrived, [FLIGHTS.key, "arrival_date"], FLIGHTS.survivor_order))
    dates = daily.select(FLIGHTS.key, flight_date().alias("known_on")).filter("known_on IS NOT NULL").distinct()
    known = daily.join(dates, FLIGHTS.key).filter("arrival_date <= known_on").drop("arrival_date")
    first = deduplicate(known, [FLIGHTS.key, "known_on"], FLIGHTS.survivor_order).filter(flight_date() == F.col("known_on"))
    final = deduplicate(daily.drop("arrival_date"), [FLIGHTS.key], FLIGHTS.survivor_order)
    counted = [flight_date().alias("flight_date"), (F.col("delay_minutes") > DELAY_THRESHOLD_MINUTES).alias("delayed")]
    both = first.select(F.lit(True).alias("is_first"), *counted).unionByName(final.select(F.lit(False).alias("is_first"), *counted))
    is_first = F.col("is_first")
    return both.filter("flight_date IS NOT NULL").groupBy("flight_date").agg(
        F.count_if(is_first).alias("first_flight_count"),
        F.count_if(~is_first).alias("final_flight_count"),
        F.count_if(is_first & F.col("delayed")).alias("first_delayed_flight_count"),
        F.count_if(~is_first & F.col("delayed")).alias("final_delayed_flight_count"),
    )


def summary_restatement_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each departure date's counts moved after the date had ended."""
    configure(spark)
    return restatement_from(silver.standardized(spark, tables_dir, FLIGHTS))


def withdraw_deliveries(flights_raw: DataFrame, first_batch: int, last_batch: int, ns: Namespaces) -> DataFrame:
    """Takes the flight rows of a range of batches out of the published tables.

    Valid rows that had lost to a withdrawn one come back, the quarantine loses its withdrawn
    rows, and the summary is recomputed for the departure dates concerned.  The clean table
    is written last: it says what is left to do, so a run that stopped half way can be
    repeated, and repeating a finished one changes nothing.  Returns one row per clean row withdrawn.
    """
    spark = flights_raw.sparkSession
    withdrawn = F.coalesce(F.col("batch_id").between(first_batch, last_batch), F.lit(False))
    names = [f"{ns.silver}.{FLIGHTS.clean_table}", f"{ns.monitoring}.flight_events_quarantine", f"{ns.gold}.flight_operations_summary"]
    clean, quarantine, summary = map(spark.table, names)

    removed = checkpointed(clean.filter(withdrawn))
    left = silver.standardized_from(flights_raw, FLIGHTS).filter(~withdrawn)
    displaced = left.join(removed.select(FLIGHTS.key), FLIGHTS.key, "left_semi").select(left.columns)
    restored = checkpointed(silver.clean_from(displaced, FLIGHTS))
    corrected = checkpointed(clean.filter(~withdrawn).unionByName(restored))

    dates = removed.unionByName(restored).select(flight_date().alias("changed_date")).distinct()
    unchanged = summary.join(dates, F.col("flight_date").eqNullSafe(F.col("changed_date")), "left_anti")
    concerned = corrected.join(dates, flight_date().eqNullSafe(F.col("changed_date")), "left_semi")
    # Checkpointed first, as a table can't be read while it is replaced.
    publish(checkpointed(unchanged.unionByName(gold.operations_summary_from(concerned))), names[2])
    publish(checkpointed(quarantine.filter(~withdrawn)), names[1])
    publish(corrected, names[0])

    replacement = restored.select(
        FLIGHTS.key, F.lit("REPLACED").alias("change"),
        F.col("batch_id").alias("replacement_batch_id"), F.col("delay_minutes").alias("replacement_delay_minutes"),
    )
    return removed.join(replacement, FLIGHTS.key, "left").select(
        FLIGHTS.key, F.coalesce("change", F.lit("REMOVED")).alias("change"),
        F.col("batch_id").alias("withdrawn_batch_id"), F.col("delay_minutes").alias("withdrawn_delay_minutes"),
        "replacement_batch_id", "replacement_delay_minutes",
    )


def flight_delivery_withdrawal(spark: SparkSession, tables_dir: str, ns: Namespaces | None = None) -> DataFrame:
    """Builds the flight tables from all deliveries, then withdraws those of the bad day."""
    ns = ns or Namespaces.with_prefix("withdrawal")
    silver.flights_clean(spark, tables_dir, ns)
    silver.flights_quarantine(spark, tables_dir, ns)
    publish(gold.operations_summary_from(spark.table(f"{ns.silver}.{FLIGHTS.clean_table}")), f"{ns.gold}.flight_operations_summary")
    return withdraw_deliveries(read_raw(spark, tables_dir, FLIGHTS.raw_table), *BAD_DELIVERIES, ns)
