"""Silver layer: raw feeds -> standardized, validated, deduplicated tables.

Each builder is lazy (returns a DataFrame); the ``*_table`` jobs publish their
result, replacing rows and schema, and return the table as stored.

Scale notes: standardizing and validating are one narrow projection each (no
shuffle).  Deduplication is one shuffle on the feed key with partial
aggregation before it (see ``tarmac.operators.keyed``).  The change-log window
shuffles on the aircraft id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import history as hist
from tarmac.operators.keyed import deduplicate, surplus_rows
from tarmac.operators.quality import rejected_rows, tag, valid_rows
from tarmac.operators.standardize import standardize
from tarmac.plans.feeds import (
    AIRCRAFT_CHANGES,
    BAGGAGE,
    FLIGHTS,
    LINEAGE,
    WEATHER,
    Feed,
    read_raw,
)
from tarmac.session import configure
from tarmac.sources.catalog import Namespaces, publish

# Change-log order of one aircraft: sequence number, then effective time, then change id.
CHANGE_ORDER = ["sequence_number", "effective_time_utc", "cdc_event_id"]

HISTORY_COLUMNS = [
    "aircraft_id", "tail_number", "airline_code", "manufacturer", "model", "seat_capacity",
    "operational_status", "in_service_date", "sequence_number", "effective_from",
    "effective_to", "is_current", "cdc_event_id", "batch_id", "source_system",
]


def standardized(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Every raw row of ``feed``, standardized; repeats kept."""
    return standardized_from(read_raw(spark, tables_dir, feed.raw_table), feed)


def standardized_from(raw: DataFrame, feed: Feed) -> DataFrame:
    return standardize(raw, feed.columns)


def tagged_from(std: DataFrame, feed: Feed) -> DataFrame:
    return tag(std, feed.rules(), feed.reason_column)


def clean_from(std: DataFrame, feed: Feed) -> DataFrame:
    """Valid rows, one per key, the survivor chosen by the feed's total order."""
    valid = valid_rows(tagged_from(std, feed), feed.reason_column)
    clean = deduplicate(valid, [feed.key], feed.survivor_order)
    if feed is AIRCRAFT_CHANGES:
        clean = clean.drop(*LINEAGE)
    return clean


def rejected_from(std: DataFrame, feed: Feed) -> DataFrame:
    """Invalid rows with the first failed rule; repeats kept."""
    return rejected_rows(tagged_from(std, feed), feed.reason_column)


def duplicates_from(std: DataFrame, feed: Feed) -> DataFrame:
    """One row: valid rows removed as repeats of a key, counted from the valid rows."""
    valid = valid_rows(tagged_from(std, feed), feed.reason_column)
    return surplus_rows(valid, [feed.key])


def clean(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    configure(spark)
    return clean_from(standardized(spark, tables_dir, feed), feed)


def rejected(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    configure(spark)
    return rejected_from(standardized(spark, tables_dir, feed), feed)


def aircraft_history_from(changes_clean: DataFrame) -> DataFrame:
    """Type 2 aircraft history from clean aircraft changes."""
    versions = hist.scd2(
        changes_clean,
        key="aircraft_id",
        order=CHANGE_ORDER,
        effective_time="effective_time_utc",
        operation="operation",
    )
    return versions.select(*HISTORY_COLUMNS)


def aircraft_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft_history_from(clean(spark, tables_dir, AIRCRAFT_CHANGES))


# ---------------------------------------------------------------- query entry points


def flights_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight events with ids trimmed, codes upper-cased, times and delays parsed."""
    configure(spark)
    return standardized(spark, tables_dir, FLIGHTS)


def flights_clean(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Publish the clean flight table (valid, one row per event id) and return it."""
    return publish(clean(spark, tables_dir, FLIGHTS), f"{ns.silver}.{FLIGHTS.clean_table}")


def flights_quarantine(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Publish every invalid flight row with its quarantine reason and return it."""
    return publish(rejected(spark, tables_dir, FLIGHTS), f"{ns.monitoring}.flight_events_quarantine")


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined flight rows per reason."""
    q = rejected(spark, tables_dir, FLIGHTS)
    return q.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("row_count"))


def weather_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return standardized(spark, tables_dir, WEATHER)


def weather_clean(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    return publish(clean(spark, tables_dir, WEATHER), f"{ns.silver}.{WEATHER.clean_table}")


def weather_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected(spark, tables_dir, WEATHER)


def baggage_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return standardized(spark, tables_dir, BAGGAGE)


def baggage_clean(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    return publish(clean(spark, tables_dir, BAGGAGE), f"{ns.silver}.{BAGGAGE.clean_table}")


def baggage_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected(spark, tables_dir, BAGGAGE)


def aircraft_changes_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(spark, tables_dir, AIRCRAFT_CHANGES)


def aircraft_changes_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected(spark, tables_dir, AIRCRAFT_CHANGES)


def aircraft_history_scd2(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Publish the aircraft Type 2 history and return it."""
    return publish(aircraft_history(spark, tables_dir), f"{ns.silver}.aircraft_history")


def aircraft_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.current_versions(aircraft_history(spark, tables_dir))


def aircraft_history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = aircraft_history(spark, tables_dir)
    return hist.history_integrity(
        history, "aircraft_id", ["sequence_number", "effective_from", "cdc_event_id"]
    )
