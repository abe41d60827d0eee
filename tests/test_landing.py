"""Landing files of changing layout give the clean tables that a plain reading of their records gives."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import compare
from tarmac.plans import silver_sql
from tarmac.plans.feeds import read_raw
from tarmac.session import configure
from tarmac.sources import drift
from tarmac.sources.catalog import Namespaces

CLEAN_SQL = {
    "flights": silver_sql.FLIGHTS_CLEAN_SQL,
    "weather": silver_sql.WEATHER_CLEAN_SQL,
    "baggage": silver_sql.BAGGAGE_CLEAN_SQL,
    "aircraft_cdc": silver_sql.AIRCRAFT_CHANGES_CLEAN_SQL,
}
ARROW = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def _value(record, name, kind):
    value = record.get(name)
    value = record.get(drift.OTHER_NAMES.get(name)) if value is None else value
    if value is None or isinstance(value, (bool, list, dict)):
        return None
    if kind == "string":
        return str(value)
    return int(float(value)) if kind == "bigint" else float(value)


def _records(lines):
    for row in lines:
        try:
            record = json.loads(row.line or "")
        except ValueError:
            continue
        yield row, record


@pytest.fixture(scope="module")
def lines(spark, tables):
    configure(spark)
    return read_raw(spark, os.path.join(tables, "odd"), "landing_lines")


def test_clean_tables_keep_renamed_and_retyped_fields(spark, lines, tmp_path):
    store = drift.LandingStore.at(spark, str(tmp_path / "taken"))
    source = str(tmp_path / "source")
    for months in ([1, 2], [3, 4], [5, 6, 7]):
        lines.filter(F.month("_ingested_at").isin(months)).repartition(3).write.mode("append").parquet(source)
        for _ in range(2):
            drift.take_lines(spark.readStream.schema(lines.schema).parquet(source), store, str(tmp_path / "progress"))
    clean = drift.publish_silver(store, Namespaces.with_prefix("landing_test"))

    collected = lines.collect()
    records = list(_records(collected))
    for name, feed in drift.FEEDS.items():
        own = [(row, record) for row, record in records if row.feed == name]
        columns = {f: pa.array([_value(record, f, kind) for _, record in own], ARROW[kind]) for f, kind in feed.raw_fields}
        columns["_source_file"] = pa.array([row._source_file for row, _ in own])
        columns["_ingested_at"] = pa.array([row._ingested_at for row, _ in own], pa.timestamp("us"))
        pq.write_table(pa.table(columns), tmp_path / f"{feed.raw_table}.parquet")
        ok, message = compare(clean[name], CLEAN_SQL[name], str(tmp_path))
        assert ok, f"{name}: {message}"
        counts = drift.filled_counts({name: clean[name]}).collect()
        assert {r.column_name: r.filled_rows for r in counts} == {c: clean[name].filter(f"{c} IS NOT NULL").count() for c in clean[name].columns}
    assert spark.table("landing_test_monitoring.landing_lines_quarantine").count() == len(collected) - len(records) > 0
    belts = spark.table("landing_test_bronze.baggage_events").filter(F.try_variant_get("_record", "$.belt.hall", "string").isNotNull())
    assert belts.count() == sum(isinstance(record.get("belt"), dict) for row, record in records if row.feed == "baggage") > 0


def test_landing_files_are_taken_once_whatever_their_fields(spark, tmp_path):
    # Records made up for the test.
    folder, store = tmp_path / "in", drift.LandingStore.at(spark, str(tmp_path / "taken"))
    folder.mkdir()
    take = lambda: drift.take_lines(drift.landing_lines(spark, str(folder), "flights"), store, str(tmp_path / "progress"))
    (folder / "a.json").write_text('{"event_id": "1", "gate": "A1"}\n{"event_id": 2}\nno record\n')
    take()
    (folder / "b.json").write_text('{"event_id": "3", "gate": {"hall": "H2"}, "flight_no": "X1"}\n')
    take()
    take()
    rows = {r.event_id: r for r in drift.raw_rows(store.records.read(), drift.FLIGHTS).collect()}
    assert sorted(rows) == ["1", "2", "3"] and rows["3"].flight_number == "X1" and rows["3"].gate is None
    assert "H2" in str(rows["3"]._record) and rows["1"]._record is None
    assert store.unreadable.read().count() == 1
    assert rows["3"]._source_file.endswith("b.json")
