"""Structured Streaming jobs that keep keyed tables current from the raw streams.

Sinks are merge-on-read stores: every micro-batch writes its own partition
``epoch=<batch id>`` (overwritten if the batch is replayed after a failure, so a
replay changes nothing), and the table is read as the best row per key over all
partitions under the same total order the batch jobs use.  Appends never rewrite
earlier data, so a late row that ranks earlier simply wins at read time; a
periodic compaction can fold old partitions into one.

Progress lives in each query's checkpoint; a stopped job restarted with the
same checkpoint resumes at the first unfinished micro-batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.operators.keyed import deduplicate, latest
from tarmac.operators.quality import rejected_rows, tag, valid_rows
from tarmac.plans import silver
from tarmac.plans.baggage import left_behind_from
from tarmac.plans.feeds import BAGGAGE, FLIGHTS, WEATHER, Feed
from tarmac.session import checkpointed


class EpochStore:
    """A folder of per-micro-batch Parquet partitions, read as one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def write(self, df: DataFrame, epoch: int, by: str | None = None) -> None:
        """Store a batch's rows, in a folder for each value of the column ``by`` if one is named."""
        writer = df.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(f"{self.path}/epoch={epoch}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("epoch")

    def read_before(self, epoch: int, schema: StructType) -> DataFrame:
        """Rows of earlier micro-batches; empty if none has finished a write."""
        stored = self.spark.read.schema(StructType([*schema.fields, StructField("epoch", LongType())]))
        return stored.parquet(self.path).filter(F.col("epoch") < epoch)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Process everything available now through ``handle(batch, epoch)``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _tagged(batch: DataFrame, feed: Feed) -> DataFrame:
    return tag(silver.standardized_from(batch, feed), feed.rules(), feed.reason_column)


# ------------------------------------------------------------------ clean flights by upsert


def clean_flights_upsert(stream: DataFrame, clean: EpochStore, quarantine: EpochStore, checkpoint_dir: str) -> None:
    """Valid rows upserted by event id (best row under the survivor order wins);
    rejects appended with their reason."""

    def handle(batch: DataFrame, epoch: int) -> None:
        tagged = _tagged(batch, FLIGHTS)
        clean.write(deduplicate(valid_rows(tagged, FLIGHTS.reason_column), [FLIGHTS.key], FLIGHTS.survivor_order), epoch)
        quarantine.write(rejected_rows(tagged, FLIGHTS.reason_column), epoch)

    run_batches(stream, handle, checkpoint_dir)


def clean_flights_table(clean: EpochStore) -> DataFrame:
    return deduplicate(clean.read(), [FLIGHTS.key], FLIGHTS.survivor_order)


# ------------------------------------------------------------------ first arrival per event id


FIRST_ARRIVAL_ORDER = ["_ingested_at", "_source_file"]

#: A repeat comes at most so many days after the first arrival.
REPEAT_DAYS = 15

ARRIVED_ON = "arrived_on"


def first_arrivals(stream: DataFrame, emitted: EpochStore, checkpoint_dir: str, hourly: EpochStore | None = None) -> None:
    """Append-only output of the first valid arrival of each event id.

    Each batch keeps its own first row per id, then drops ids that an earlier batch has
    emitted.  The output is stored by day of arrival, and its ids of the last ``REPEAT_DAYS``
    days are all the state there is: older days are never read again, however long the
    stream runs.  Only an empty id, which stands for many events, is remembered for good.
    ``hourly`` also gets the batch's counts per hour and origin.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        valid = valid_rows(_tagged(batch, FLIGHTS), FLIGHTS.reason_column)
        day = F.when(F.col(FLIGHTS.key) != "", F.to_date("_ingested_at"))
        firsts = checkpointed(deduplicate(valid, [FLIGHTS.key], FIRST_ARRIVAL_ORDER).withColumn(ARRIVED_ON, day))
        if emitted.exists():
            recent = recent_ids(emitted, epoch, firsts)
            firsts = firsts.join(recent, FLIGHTS.key, "left_anti")
        emitted.write(firsts, epoch, by=ARRIVED_ON)
        if hourly is not None:
            hourly.write(_hourly_counts(firsts), epoch)

    run_batches(stream, handle, checkpoint_dir)


def recent_ids(emitted: EpochStore, epoch: int, arrivals: DataFrame) -> DataFrame:
    """Ids that earlier batches emitted on the days on which ``arrivals`` can have a first arrival."""
    oldest = arrivals.agg(F.date_sub(F.min(ARRIVED_ON), REPEAT_DAYS)).first()[0]
    on_day = F.col(ARRIVED_ON).isNull() if oldest is None else F.col(ARRIVED_ON).isNull() | (F.col(ARRIVED_ON) >= oldest)
    return emitted.read_before(epoch, arrivals.schema).filter(on_day).select(FLIGHTS.key)


def first_arrivals_table(emitted: EpochStore) -> DataFrame:
    return emitted.read().select(FLIGHTS.output_columns)


# ------------------------------------------------------------------ event-time hourly counts


def _hourly_counts(flights: DataFrame) -> DataFrame:
    timed = flights.filter(F.col("event_time_utc").isNotNull())
    return timed.groupBy("origin_airport", F.date_trunc("hour", "event_time_utc").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_minutes") > 15).alias("delayed_events"),
    )


def summed_counts(counts: EpochStore, keys: list[str]) -> DataFrame:
    """Totals per key over the partial counts of all micro-batches.

    A batch stores what it adds, so a row counts however late it comes, and a
    replayed batch replaces its own part only.
    """
    stored = counts.read()
    return stored.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in stored.columns if c not in keys])


# ------------------------------------------------------------------ latest row per key


def keep_valid(stream: DataFrame, feed: Feed, store: EpochStore, checkpoint_dir: str) -> None:
    """Store each batch's valid rows, one per event id.

    Reading settles ids repeated across batches by the feed's survivor order and then
    takes the latest row per key.  A batch's best row per key is not
    enough: a later repeat may take it back.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        valid = valid_rows(_tagged(batch, feed), feed.reason_column)
        store.write(deduplicate(valid, [feed.key], feed.survivor_order), epoch)

    run_batches(stream, handle, checkpoint_dir)


def settled(store: EpochStore, feed: Feed) -> DataFrame:
    """The feed's clean table, as far as the stream has come."""
    return deduplicate(store.read(), [feed.key], feed.survivor_order)


def latest_table(store: EpochStore, feed: Feed, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    return latest(settled(store, feed), keys, order).select(*columns)


WEATHER_LATEST = (["airport_code"], ["observation_time_utc", "weather_event_id"])
BAG_LATEST = (["bag_tag_id"], ["event_time_utc", "baggage_event_id"])


def latest_weather_stream(stream: DataFrame, store: EpochStore, checkpoint_dir: str) -> None:
    keep_valid(stream, WEATHER, store, checkpoint_dir)


def bag_status_stream(stream: DataFrame, store: EpochStore, checkpoint_dir: str) -> None:
    keep_valid(stream, BAGGAGE, store, checkpoint_dir)


# ------------------------------------------------------------------ left-behind bags


def left_behind_alerts(flights: EpochStore, bags: EpochStore) -> DataFrame:
    """Alerts that stand now, from the stores that ``keep_valid`` fills for flights and baggage.

    They follow from what has arrived, in whatever order: a late scan or departure adds,
    changes or withdraws an alert on the next read.
    """
    return left_behind_from(settled(flights, FLIGHTS), settled(bags, BAGGAGE))


# ------------------------------------------------------------------ overdue departures

#: Minutes after a flight is due before its silence is an alert.
OVERDUE_MINUTES = 30


def departures_watch(stream: DataFrame, flights: EpochStore, clock: EpochStore, checkpoint_dir: str) -> None:
    """Store each batch's valid flight rows, and the latest time of arrival of any row, by which alerts are judged."""

    def handle(batch: DataFrame, epoch: int) -> None:
        valid = valid_rows(_tagged(batch, FLIGHTS), FLIGHTS.reason_column)
        flights.write(deduplicate(valid, [FLIGHTS.key], FLIGHTS.survivor_order), epoch)
        clock.write(batch.agg(F.max("_ingested_at").cast("timestamp").alias("now")), epoch)

    run_batches(stream, handle, checkpoint_dir)


def overdue_alerts(flights: EpochStore, clock: EpochStore) -> DataFrame:
    """Flights that should have left and did not say so in time, as far as the stream has come.

    ``due_at`` comes from the latest event before departure.  ``settled_at`` is the first
    word that the flight left, arrived or was cancelled, if that came too late.  Any event,
    however late, can add, change or withdraw an alert on the next read.
    """
    events = settled(flights, FLIGHTS).filter("event_time_utc IS NOT NULL")
    ahead = F.col("status").isin("SCHEDULED", "BOARDING", "DELAYED")
    due_at = F.timestamp_micros(F.unix_micros("scheduled_departure_utc") + F.col("delay_minutes").cast("long") * 60_000_000)
    last_word = F.max(F.when(ahead, F.struct("event_time_utc", "event_id", due_at.alias("due_at"))))
    per_flight = events.groupBy("flight_id").agg(last_word.alias("last"), F.min(F.when(~ahead, F.col("event_time_utc"))).alias("settled_at"))
    now = clock.read().agg(F.max("now")).first()[0]
    limit = F.timestamp_micros(F.unix_micros("due_at") + OVERDUE_MINUTES * 60_000_000)
    found = per_flight.select("flight_id", F.col("last.due_at").alias("due_at"), "settled_at")
    return found.filter((limit < F.lit(now)) & (F.col("settled_at").isNull() | (F.col("settled_at") > limit)))


# ------------------------------------------------------------------ quarantine monitor


def quarantine_monitor(stream: DataFrame, counts: EpochStore, checkpoint_dir: str) -> None:
    """Quarantined rows per quarter hour of arrival and reason, as parts per micro-batch.

    Rows without a time of arrival are counted under a NULL window, which ``F.window`` would drop.
    """
    arrived = F.unix_micros("_ingested_at")
    window_start = F.timestamp_micros(arrived - F.pmod(arrived, F.lit(15 * 60 * 1_000_000))).alias("window_start")

    def handle(batch: DataFrame, epoch: int) -> None:
        rejected = rejected_rows(_tagged(batch, FLIGHTS), FLIGHTS.reason_column)
        counts.write(rejected.groupBy(window_start, "quarantine_reason").agg(F.count(F.lit(1)).alias("quarantined_rows")), epoch)

    run_batches(stream, handle, checkpoint_dir)
