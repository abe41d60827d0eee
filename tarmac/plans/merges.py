"""Incremental silver and gold: deliveries are merged into stored tables as they come.

After every delivery the tables equal those rebuilt from all deliveries so far, late and
repeated rows included, but only the departure dates or aircraft concerned are rewritten.
A delivery is a month of the feed's hourly batches; finished ones are noted, so a stopped
job goes on at the first unfinished one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.merge import PART, merge_rows
from tarmac.operators.quality import rejected_rows, valid_rows
from tarmac.plans import gold, silver
from tarmac.plans.feeds import AIRCRAFT_CHANGES, FLIGHTS
from tarmac.session import configure, kept, new_work_dir

#: Partitions of the aircraft history; an aircraft is in one of them.  A merge rewrites whole
#: partitions, so there are many, with few aircraft in each.
HISTORY_PARTS = 1024
#: Hourly batch numbers (yyyymmddhh) of a month.
MONTH = 10_000


def each_delivery(std: DataFrame, root: str, merge: Callable[[DataFrame, str], None]) -> None:
    """Call ``merge`` with the rows and name of each delivery, in order, rows without a batch last."""
    spark = std.sparkSession
    delivery = F.coalesce(F.floor(F.col("batch_id") / MONTH).cast("string"), F.lit("unknown"))
    finished, noted = f"{root}/finished", "delivery string"
    spark.createDataFrame([], noted).write.mode("append").parquet(finished)
    left = std.select(delivery.alias("delivery")).distinct().join(spark.read.schema(noted).parquet(finished), "delivery", "left_anti")
    for name in sorted(r["delivery"] for r in left.collect()):
        # A range of the raw column, so that the scan can skip what lies outside.
        of_month = F.col("batch_id").isNull() if name == "unknown" else F.col("batch_id").between(int(name) * MONTH, int(name) * MONTH + MONTH - 1)
        merge(std.filter(of_month), name)
        spark.createDataFrame([(name,)], noted).write.mode("append").parquet(finished)


def merge_flights(std: DataFrame, root: str, name: str) -> None:
    """Merge a delivery into the clean flights and the summary under ``root``, and store its rejects."""
    tagged = kept(silver.tagged_from(std, FLIGHTS))
    rejected_rows(tagged, FLIGHTS.reason_column).write.mode("overwrite").parquet(f"{root}/quarantine/delivery={name}")
    summary = lambda flights: gold.operations_summary_from(flights).withColumn(PART, F.col("flight_date"))
    merge_rows(
        valid_rows(tagged, FLIGHTS.reason_column), f"{root}/clean", FLIGHTS.key, FLIGHTS.survivor_order,
        F.to_date("scheduled_departure_utc"), {f"{root}/summary": summary},
    )


def merge_aircraft_changes(std: DataFrame, root: str) -> None:
    """Merge a delivery into the change log under ``root``; rebuild the history of the parts it touches."""
    part = F.pmod(F.xxhash64("aircraft_id"), F.lit(HISTORY_PARTS)).cast("int")
    history = lambda changes: silver.aircraft_history_from(changes).withColumn(PART, part)
    valid = kept(valid_rows(silver.tagged_from(std, AIRCRAFT_CHANGES), AIRCRAFT_CHANGES.reason_column))
    merge_rows(valid, f"{root}/changes", AIRCRAFT_CHANGES.key, AIRCRAFT_CHANGES.survivor_order, part, {f"{root}/history": history})


def _merged_flights(spark: SparkSession, tables_dir: str) -> str:
    configure(spark)
    root = new_work_dir(spark, "flight-merge")
    std = silver.standardized(spark, tables_dir, FLIGHTS)
    each_delivery(std, root, lambda rows, name: merge_flights(rows, root, name))
    return root


def flights_clean_merge_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean flight table after merging all deliveries one by one."""
    return spark.read.parquet(f"{_merged_flights(spark, tables_dir)}/clean").drop(PART)


def summary_refresh_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operations summary, recomputed after each delivery for the dates it changed."""
    return spark.read.parquet(f"{_merged_flights(spark, tables_dir)}/summary").drop(PART)


def aircraft_history_merge_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aircraft history after merging all deliveries of changes one by one."""
    configure(spark)
    root = new_work_dir(spark, "history-merge")
    std = silver.standardized(spark, tables_dir, AIRCRAFT_CHANGES)
    each_delivery(std, root, lambda rows, _: merge_aircraft_changes(rows, root))
    return spark.read.parquet(f"{root}/history").drop(PART)
