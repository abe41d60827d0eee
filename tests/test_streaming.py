"""Streaming jobs count late, future and repeated rows, and survive a batch that stopped half way."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from oracle import compare
from tarmac.operators.keyed import deduplicate, latest
from tarmac.plans import silver
from tarmac.plans.corrections_sql import LEFT_BEHIND_BAGS_SQL
from tarmac.plans.feeds import BAGGAGE, FLIGHTS, WEATHER, read_raw
from tarmac.session import configure
from tarmac.streaming import jobs


@pytest.fixture
def replay(spark, tables, tmp_path):
    """Raw flights in three files; rows of any age can be in each, and one event lies far ahead."""
    configure(spark)
    raw = read_raw(spark, os.path.join(tables, "sf0.001"), FLIGHTS.raw_table)
    ahead = raw.limit(1).withColumns({"event_id": F.lit("ahead"), "event_time_utc": F.lit("2031-01-01T00:00:00Z")})
    for part in (ahead, raw.filter("hash(event_id) % 2 = 0"), raw.filter("coalesce(hash(event_id) % 2 != 0, true)")):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "source"))
    return raw.union(ahead), stream, tmp_path


def test_monitor_counts_every_quarantined_row(spark, replay):
    raw, stream, folder = replay
    counts = jobs.EpochStore(spark, str(folder / "counts"))
    jobs.quarantine_monitor(stream, counts, str(folder / "progress"))
    monitored = jobs.summed_counts(counts, ["window_start", "quarantine_reason"]).agg(F.sum("quarantined_rows")).first()[0]
    tagged = jobs._tagged(raw, FLIGHTS)
    assert monitored == jobs.rejected_rows(tagged, FLIGHTS.reason_column).count()


def test_monitor_counts_rows_without_a_time_of_arrival(spark, replay):
    raw, stream, folder = replay
    some_unknown = lambda df: df.withColumn("_ingested_at", F.expr("if(hash(event_id) % 2 = 0, NULL, _ingested_at)"))
    counts = jobs.EpochStore(spark, str(folder / "counts"))
    jobs.quarantine_monitor(some_unknown(stream), counts, str(folder / "progress"))
    monitored = jobs.summed_counts(counts, ["window_start", "quarantine_reason"])
    rejected = jobs.rejected_rows(jobs._tagged(some_unknown(raw), FLIGHTS), FLIGHTS.reason_column)
    total = lambda df: df.agg(F.sum("quarantined_rows")).first()[0]
    assert total(monitored.filter("window_start IS NULL")) == rejected.filter("_ingested_at IS NULL").count() > 0
    timed = rejected.groupBy(F.window("_ingested_at", "15 minutes")["start"].alias("window_start"), "quarantine_reason").count()
    _same_rows(monitored.filter("window_start IS NOT NULL"), timed.withColumnRenamed("count", "quarantined_rows"))


def test_first_arrivals_restart_after_a_write_that_never_finished(spark, replay):
    raw, stream, folder = replay
    os.makedirs(folder / "emitted" / "epoch=0" / "_temporary")
    emitted, hourly = (jobs.EpochStore(spark, str(folder / name)) for name in ("emitted", "hourly"))
    for _ in range(2):
        jobs.first_arrivals(stream, emitted, str(folder / "progress"), hourly)
    ids = jobs.valid_rows(jobs._tagged(raw, FLIGHTS), FLIGHTS.reason_column).select("event_id").distinct().count()
    assert emitted.read().count() == ids
    timed = emitted.read().filter("event_time_utc IS NOT NULL").count()
    assert jobs.summed_counts(hourly, ["origin_airport", "window_start"]).agg(F.sum("events")).first()[0] == timed


def test_first_arrivals_read_only_the_days_on_which_a_repeat_can_come(spark, tables, tmp_path):
    """Flights land in order of arrival, each range in several files; an empty id comes every month."""
    configure(spark)
    raw = read_raw(spark, os.path.join(tables, "odd"), FLIGHTS.raw_table)
    source, emitted = str(tmp_path / "source"), jobs.EpochStore(spark, str(tmp_path / "emitted"))
    for month in range(1, 8):
        raw.filter(F.month("_ingested_at") == month).repartition(5).write.mode("append").parquet(source)
        jobs.first_arrivals(spark.readStream.schema(raw.schema).parquet(source), emitted, str(tmp_path / "progress"))
    valid = silver.valid_rows(silver.tagged_from(silver.standardized_from(raw, FLIGHTS), FLIGHTS), FLIGHTS.reason_column)
    _same_rows(jobs.first_arrivals_table(emitted), deduplicate(valid, [FLIGHTS.key], jobs.FIRST_ARRIVAL_ORDER))
    stored = emitted.read()
    june = stored.filter("event_id != '' AND month(arrived_on) = 6")
    read = stored.join(jobs.recent_ids(emitted, 99, june), "event_id", "left_semi")
    assert read.filter("event_id != ''").agg(F.min("arrived_on")).first()[0] >= date(2024, 5, 17)
    assert read.filter("event_id = ''").count() == 1


@pytest.fixture
def stopped_once(monkeypatch):
    """The second micro-batch of a job fails once, after its rows are written and before progress is noted."""
    write, stops = jobs.EpochStore.write, []

    def stopping(store, df, epoch, **options):
        write(store, df, epoch, **options)
        if epoch == 1 and not stops:
            stops.append(epoch)
            raise RuntimeError("stopped")

    monkeypatch.setattr(jobs.EpochStore, "write", stopping)
    return stops


def _restarted(job, stops):
    with pytest.raises(StreamingQueryException):
        job()
    job()
    job()
    assert stops == [1]


def _repeated(spark, tables, feed, folder):
    """The feed's rows over three micro-batches; some ids come again with a later time, first in line or last."""
    configure(spark)
    raw = read_raw(spark, os.path.join(tables, "sf0.001"), feed.raw_table)
    again = raw.filter(f"hash({feed.key}) % 10 = 0").withColumn(feed.event_time, F.lit("2030-01-01T00:00:00Z"))
    early, late = again.withColumn("batch_id", F.lit(1).cast("bigint")), again.withColumn("batch_id", F.lit(9999999999).cast("bigint"))
    parts = [late.filter(f"hash({feed.key}) % 20 = 0"), raw, early.filter(f"hash({feed.key}) % 20 != 0")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(folder / "source"))
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(str(folder / "source"))
    rows = parts[0].union(parts[1]).union(parts[2])
    return silver.standardized_from(rows, feed), stream


def _same_rows(got, want):
    assert got.columns == want.columns
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_clean_flights_equal_the_batch_result_after_a_restart(spark, tables, tmp_path, stopped_once):
    std, stream = _repeated(spark, tables, FLIGHTS, tmp_path)
    clean, quarantine = (jobs.EpochStore(spark, str(tmp_path / name)) for name in ("clean", "quarantine"))
    _restarted(lambda: jobs.clean_flights_upsert(stream, clean, quarantine, str(tmp_path / "progress")), stopped_once)
    _same_rows(jobs.clean_flights_table(clean), silver.clean_from(std, FLIGHTS))
    _same_rows(quarantine.read(), silver.rejected_from(std, FLIGHTS))


def test_left_behind_alerts_equal_the_batch_answer(spark, tables, tmp_path):
    configure(spark)
    tables_dir = os.path.join(tables, "odd")
    stores = []
    for feed in (FLIGHTS, BAGGAGE):
        raw = read_raw(spark, tables_dir, feed.raw_table)
        source = str(tmp_path / feed.name)
        raw.repartition(3).write.parquet(source)
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(source)
        stores.append(jobs.EpochStore(spark, str(tmp_path / f"{feed.name}-valid")))
        jobs.keep_valid(stream, feed, stores[-1], str(tmp_path / f"{feed.name}-progress"))
    ok, message = compare(jobs.left_behind_alerts(*stores), LEFT_BEHIND_BAGS_SQL, tables_dir)
    assert ok, message
