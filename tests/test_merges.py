"""Merged, withdrawn and drifting deliveries leave the tables that a full rebuild would give."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tarmac.operators import merge
from tarmac.operators.overlap import overlapping_intervals
from tarmac.plans import corrections, gold, merges, silver, silver_sql
from tarmac.plans.feeds import AIRCRAFT_CHANGES, FLIGHTS, read_raw
from tarmac.session import configure, kept
from tarmac.sources import drift
from tarmac.sources.catalog import Namespaces

SCHEMA = "id string, rank int, place string"


def same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def test_merge_moves_rows_between_partitions_and_rewrites_no_others(spark, tmp_path):
    path, counts = str(tmp_path / "rows"), str(tmp_path / "counts")
    derived = {counts: lambda rows: rows.groupBy("part").agg(F.count("*").alias("n"))}

    def merged(rows):
        merge.merge_rows(spark.createDataFrame(rows, SCHEMA), path, "id", ["rank"], F.col("place"), derived)
        files = {p: sorted(os.listdir(os.path.join(path, p))) for p in os.listdir(path) if p.startswith("part=")}
        return {tuple(r) for r in spark.read.parquet(path).drop("part").collect()}, files

    first, files = merged([("a", 5, "x"), ("b", 5, "y"), (None, 5, None), ("c", 1, "z")])
    assert first == {("a", 5, "x"), ("b", 5, "y"), (None, 5, None), ("c", 1, "z")}
    change = [("a", 3, "y"), ("c", 2, "x"), (None, 4, "y")]
    second, changed = merged(change)
    assert second == {("a", 3, "y"), ("b", 5, "y"), (None, 4, "y"), ("c", 1, "z")}
    assert changed["part=z"] == files["part=z"]
    assert {(r.part, r.n) for r in spark.read.parquet(counts).collect()} == {("y", 3), ("z", 1)}
    assert merged(change) == (second, changed)
    came = spark.createDataFrame([("c", 0, "new")], SCHEMA).withColumn("part", F.col("place"))
    assert {r.id for r in merge.touched_partitions(came, path, "id").collect()} == {"c"}


def test_only_rows_of_repeated_keys_are_compared(spark, tmp_path, monkeypatch):
    compared = []
    settle = merge.deduplicate
    monkeypatch.setattr(merge, "deduplicate", lambda rows, *by: compared.append(sorted(r.id for r in rows.collect())) or settle(rows, *by))
    for rows in ([("a", 1, "x"), ("b", 1, "x"), ("b", 2, "x")], [("a", 0, "x"), ("c", 1, "x"), ("d", 1, "y")]):
        merge.merge_rows(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "rows"), "id", ["rank"], F.col("place"))
    assert compared == [["b", "b"], ["a", "a"]]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "rows")).drop("part").collect()} == {("a", 0, "x"), ("b", 1, "x"), ("c", 1, "x"), ("d", 1, "y")}


def test_a_days_merge_opens_a_small_share_of_the_table(spark, tables, tmp_path):
    configure(spark)
    flights = silver.standardized(spark, os.path.join(tables, "odd"), FLIGHTS)
    merges.merge_flights(flights, str(tmp_path), "all")
    day = flights.filter("batch_id BETWEEN 2024050100 AND 2024050123 AND event_id != ''").withColumn("part", F.to_date("scheduled_departure_utc"))
    opened = merge.touched_partitions(day, str(tmp_path / "clean"), "event_id").select("part").distinct().count()
    assert 0 < opened < 0.15 * spark.read.parquet(str(tmp_path / "clean")).select("part").distinct().count()


def test_deliveries_resume_at_the_first_unfinished_one(spark, tmp_path):
    rows = spark.createDataFrame([(2024010100,), (2024020100,), (2024020200,), (None,)], "batch_id long")
    seen = []

    def stops_at_second(delivery, name):
        seen.append((name, delivery.count()))
        if len(seen) == 2:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        merges.each_delivery(rows, str(tmp_path), stops_at_second)
    for _ in range(2):
        merges.each_delivery(rows, str(tmp_path), stops_at_second)
    assert seen == [("202401", 1), ("202402", 2), ("202402", 2), ("unknown", 1)]


def test_merged_halves_equal_a_full_rebuild(spark, tables, tmp_path):
    configure(spark)
    tables_dir = os.path.join(tables, "odd")
    flights, changes = (silver.standardized(spark, tables_dir, feed) for feed in (FLIGHTS, AIRCRAFT_CHANGES))
    for half in (1, 0):
        in_half = F.pmod(F.hash("_source_file"), F.lit(2)) == half
        merges.merge_flights(flights.filter(in_half), str(tmp_path), str(half))
        merges.merge_aircraft_changes(changes.filter(in_half), str(tmp_path))
    clean = silver.clean_from(flights, FLIGHTS)
    assert same(clean, spark.read.parquet(str(tmp_path / "clean")))
    assert same(gold.operations_summary_from(clean), spark.read.parquet(str(tmp_path / "summary")))
    assert same(silver.rejected_from(flights, FLIGHTS), spark.read.parquet(str(tmp_path / "quarantine")))
    ok, message = compare(spark.read.parquet(str(tmp_path / "history")).drop("part"), silver_sql.AIRCRAFT_HISTORY_SQL, tables_dir)
    assert ok, message


def test_withdrawal_leaves_the_tables_of_the_other_deliveries(spark, tables):
    tables_dir, ns = os.path.join(tables, "odd"), Namespaces.with_prefix("withdrawal_test")
    assert corrections.flight_delivery_withdrawal(spark, tables_dir, ns).count() > 0
    raw = read_raw(spark, tables_dir, FLIGHTS.raw_table)
    low, high = corrections.BAD_DELIVERIES
    left = silver.standardized_from(raw.filter(~F.coalesce(F.col("batch_id").between(low, high), F.lit(False))), FLIGHTS)
    clean = silver.clean_from(left, FLIGHTS)
    for _ in range(2):
        assert same(clean, spark.table(f"{ns.silver}.flight_events_clean"))
        assert same(silver.rejected_from(left, FLIGHTS), spark.table(f"{ns.monitoring}.flight_events_quarantine"))
        assert same(gold.operations_summary_from(clean), spark.table(f"{ns.gold}.flight_operations_summary"))
        assert corrections.withdraw_deliveries(raw, low, high, ns).count() == 0


def test_overlaps_across_parts(spark):
    times = {"a": (0, 30), "b": (5, 6), "c": (6, 8), "d": (25, 31), "e": (31, 40), "f": (0, 30)}
    rows = spark.createDataFrame([("k", n, *t) for n, t in times.items()] + [("other", "g", 0, 99)], "key string, name string, s int, e int")
    expected = {}
    for n, (s, e) in times.items():
        others = sorted((s2, m) for m, (s2, e2) in times.items() if m != n and s < e2 and s2 < e)
        if others:
            expected[n] = (len(others), others[0][1])
    for width in (1, 7, 100):
        found = overlapping_intervals(rows, "key", "name", "s", "e", part=lambda t, w=width: F.floor(t / w))
        assert {r.name: (r.overlaps, r["first"]) for r in found.select("name", "overlaps", "first").collect()} == expected


def test_changed_layouts_are_read_and_reported(spark):
    # Landing lines made up for the test.
    layout = {"weather": drift.WEATHER}
    full = {name: "x" if kind == "string" else 1 for name, kind in drift.WEATHER.raw_fields}
    lines = [
        json.dumps(full),
        json.dumps(full | {"temperature_f": 71.5, "gusts": [1]}),
        json.dumps({k: v for k, v in full.items() if k != "airport_code"} | {"temperature_f": "70"}),
        '{"weather_event_id": "cut', "", None, "[1]", "{}",
    ]
    rows = spark.createDataFrame([("weather", x, "f", datetime(2024, 1, 1)) for x in lines], "feed string, line string, _source_file string, _ingested_at timestamp")
    parsed = drift.parsed(rows)
    records = drift.raw_rows(parsed, drift.WEATHER).collect()
    assert [r.temperature_f for r in records] == [1, 71, 70, None]
    assert [r._record is None for r in records] == [True, False, True, True]
    changes = drift.layout_changes(drift.files_of(parsed), drift.fields_of(parsed), layout)
    found = {(r.field, r.change, r.json_type, r.records) for r in changes.collect()}
    assert {("gusts", "ADDED", "list", 1), ("temperature_f", "RETYPED", "decimal", 1), ("temperature_f", "RETYPED", "string", 1)} <= found
    assert {("airport_code", "DROPPED", None, 2), ("source_system", "DROPPED", None, 1), (None, "UNREADABLE", None, 4)} <= found


def test_kept_rows_are_read_by_column(spark):
    rows = kept(spark.sql("SELECT id, if(id % 2 = 0, NULL, repeat('x', 1000)) AS text FROM range(100)"))
    assert rows.filter("text IS NULL").count() == 50 and rows.count() == 100
    plan = rows.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan
