"""Aircraft master data: the snapshot compared with the change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.history import current_versions
from tarmac.operators.keyed import deduplicate
from tarmac.operators.standardize import standardize
from tarmac.plans import silver
from tarmac.plans.feeds import AIRCRAFT_ATTRIBUTES, read_raw
from tarmac.session import configure

COMPARED_FIELDS = [
    "tail_number", "airline_code", "manufacturer", "model", "seat_capacity",
    "operational_status", "in_service_date",
]


def snapshot_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aircraft snapshot standardized like the change log, exact repeats dropped.

    Rows without an aircraft id identify no aircraft and are left out.
    """
    snapshot = standardize(read_raw(spark, tables_dir, "aircraft"), AIRCRAFT_ATTRIBUTES)
    return snapshot.filter(F.col("aircraft_id").isNotNull()).distinct()


def aircraft_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft whose snapshot row and current history version differ or exist on one side only."""
    configure(spark)
    snapshot = snapshot_standardized(spark, tables_dir)
    versions = snapshot.groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("__rows"))
    one_row = deduplicate(snapshot, ["aircraft_id"], COMPARED_FIELDS)
    snap = one_row.join(versions, "aircraft_id").select(
        "aircraft_id", "__rows", *(F.col(c).alias(f"s_{c}") for c in COMPARED_FIELDS)
    )
    current = current_versions(silver.aircraft_history(spark, tables_dir)).select(
        "aircraft_id", *(F.col(c).alias(f"c_{c}") for c in COMPARED_FIELDS)
    )
    both = snap.withColumn("__in_s", F.lit(True)).join(
        current.withColumn("__in_c", F.lit(True)), "aircraft_id", "full_outer"
    )
    in_s = F.coalesce("__in_s", F.lit(False))
    in_c = F.coalesce("__in_c", F.lit(False))
    differing = F.concat_ws(
        ",",
        *(F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"c_{c}")), F.lit(c)) for c in COMPARED_FIELDS),
    )
    fields = (
        F.when(~in_s | ~in_c, F.lit(None).cast("string"))
        .when(F.col("__rows") > 1, F.lit("DUPLICATE_SNAPSHOT"))
        .otherwise(F.when(differing != "", differing))
    )
    report = both.select(
        "aircraft_id", in_s.alias("in_snapshot"), in_c.alias("in_current"), fields.alias("differing_fields")
    )
    return report.filter(~F.col("in_snapshot") | ~F.col("in_current") | F.col("differing_fields").isNotNull())
