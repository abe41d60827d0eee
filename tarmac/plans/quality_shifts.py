"""The dates on which the quality of a feed changed for good."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import half_up_percent
from tarmac.operators.quality import all_hold
from tarmac.operators.shifts import stretches
from tarmac.plans import silver
from tarmac.plans.feeds import EVENT_FEEDS, Feed, read_raw
from tarmac.session import checkpointed, configure
from tarmac.sources import drift


def arrival_date() -> Column:
    return F.to_date("_ingested_at").alias("date")


def rejected_by_date(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rows of a feed per date of arrival, and those that fail its rules."""
    std = silver.standardized_from(raw, feed)
    counts = std.groupBy(arrival_date()).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(~all_hold(feed.rules())).alias("bad_rows"))
    return counts.select(F.lit(feed.name).alias("feed"), F.lit("rejected").alias("measure"), "date", "row_count", "bad_rows")


def missing_by_date(lines: DataFrame) -> DataFrame:
    """Records of landing files per feed and date of arrival, and those without each field that the feed ever had."""
    records = lines.filter("record IS NOT NULL")
    totals = records.groupBy("feed", arrival_date()).agg(F.count(F.lit(1)).alias("row_count"))
    fields = records.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("record").outer())).filter("key IS NOT NULL")
    filled = checkpointed(fields.groupBy("feed", arrival_date(), F.col("key").alias("field")).agg(F.count_if(~F.is_variant_null("value")).alias("filled")))
    name = lambda column: F.coalesce(*(F.when(F.col(column) == landed, feed.name) for landed, feed in drift.FEEDS.items()), F.col(column))
    every = totals.join(filled.select("feed", "field").distinct(), "feed").join(filled, ["feed", "date", "field"], "left")
    return every.select(
        name("feed").alias("feed"), F.concat(F.lit("missing "), "field").alias("measure"), "date", "row_count",
        (F.col("row_count") - F.coalesce("filled", F.lit(0))).alias("bad_rows"),
    )


def feed_quality_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject rates of the feeds and missing fields of their records, each cut into stretches of dates with one level."""
    configure(spark)
    series = [rejected_by_date(read_raw(spark, tables_dir, feed.raw_table), feed) for feed in EVENT_FEEDS]
    series.append(missing_by_date(drift.parsed(read_raw(spark, tables_dir, "landing_lines"))))
    found = stretches(reduce(DataFrame.unionByName, series), ["feed", "measure"])
    return found.withColumn("bad_pct", half_up_percent("bad_rows", "row_count"))
