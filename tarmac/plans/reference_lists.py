"""Clean reference lists: one row per airport, airline, aircraft and route.

Raw lists name some keys twice, so joining to them can multiply rows.  The clean tables
can't: of several rows for a key, the one delivered last stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.keyed import latest
from tarmac.operators.standardize import ColumnSpec, standardize
from tarmac.plans.feeds import AIRCRAFT_ATTRIBUTES, LINEAGE, REFERENCE_LISTS, read_raw
from tarmac.session import configure
from tarmac.sources.catalog import Namespaces, publish

KEYS = {"airports": "airport_code", "airlines": "airline_code", "aircraft": "aircraft_id", "routes": "route_id"}


def list_columns(name: str) -> list[ColumnSpec]:
    """Text is trimmed, and codes are upper-cased; aircraft are treated as in their change log."""
    if name == "aircraft":
        return AIRCRAFT_ATTRIBUTES
    treatment = lambda c, kind: "keep" if kind != "string" else "code" if c.endswith(("_code", "_airport")) else "id"
    return [ColumnSpec(c, treatment(c, kind)) for c, kind in REFERENCE_LISTS[name]]


def standardized_list(raw: DataFrame, name: str) -> DataFrame:
    """Rows of the list that have a key, repeats kept."""
    rows = standardize(raw, [*list_columns(name), *map(ColumnSpec, LINEAGE)])
    return rows.filter(F.col(KEYS[name]).isNotNull())


def list_entries(rows: DataFrame, name: str) -> DataFrame:
    """Per key: its rows, and how many different ones there are (lineage aside)."""
    entry = F.struct(*(c for c in rows.columns if c not in LINEAGE))
    return rows.groupBy(F.lit(name).alias("list_name"), F.col(KEYS[name]).alias("entry_key")).agg(
        F.count(F.lit(1)).alias("listed_rows"), F.count_distinct(entry).alias("distinct_entries")
    )


def reference_lists_refresh(spark: SparkSession, tables_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """Publish the four clean lists; report how often each key was listed and whether its rows agree."""
    configure(spark)
    reports = []
    for name, key in KEYS.items():
        rows = standardized_list(read_raw(spark, tables_dir, name), name)
        publish(latest(rows, [key], ["_ingested_at", "_source_file"]), f"{ns.silver}.{name}_clean")
        reports.append(list_entries(rows, name))
    return reduce(DataFrame.unionByName, reports)
