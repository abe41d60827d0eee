"""Takes in landing files whose record layout changes, and reports the changes.

A feed goes on when its sender adds, drops, renames or retypes fields.  Lines arrive as a
stream and are kept as whole records (VARIANT), so nothing is lost, whatever they hold.  Each
run also notes which fields the new files have and of what type.  Raw tables with declared
fields are read from the records, and the report of changes from the notes, so neither looks
at a landing file twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import silver
from tarmac.plans.feeds import AIRCRAFT_CHANGES, BAGGAGE, FLIGHTS, LINEAGE, WEATHER, Feed
from tarmac.session import checkpointed
from tarmac.sources.catalog import Namespaces, publish
from tarmac.streaming.jobs import EpochStore, run_batches

FEEDS = {"flights": FLIGHTS, "weather": WEATHER, "baggage": BAGGAGE, "aircraft_cdc": AIRCRAFT_CHANGES}

#: JSON types in which a declared field may come without being reported.
JSON_TYPES = {"string": ["string"], "bigint": ["integer"], "double": ["integer", "decimal"], "boolean": ["boolean"]}


#: Names under which senders also deliver a declared field.
OTHER_NAMES = {"flight_number": "flight_no", "weather_condition": "conditions", "operational_status": "fleet_status"}

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parsed(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``record``: the line's JSON object, NULL if it is none."""
    value = F.try_parse_json("line")
    return lines.withColumn("record", F.when(F.schema_of_variant(value).startswith("OBJECT"), value))


def _given(record: Column, name: str) -> Column:
    """A field's value, under its own name or else its other one; NULL if it is missing or null."""
    values = [F.try_variant_get(record, f"$.{n}", "variant") for n in (name, OTHER_NAMES.get(name)) if n]
    return F.coalesce(*(F.when(~F.is_variant_null(v), v) for v in values))


def _read(value: Column, kind: str) -> Column:
    """A text or number as the type ``kind``; whole numbers lose their fraction.  Anything else is NULL."""
    plain = F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE|FLOAT)")
    text = F.when(plain, F.try_variant_get(value, "$", "string"))
    if kind == "string":
        return text
    number = F.when(text.rlike(NUMBER), F.trim(text))
    return number.try_cast("double") if kind == "double" else number.try_cast("decimal(38,9)").try_cast(kind)


def raw_rows(parsed_lines: DataFrame, feed: Feed) -> DataFrame:
    """A feed's raw table: declared fields and lineage, and ``_record`` where these don't hold the whole record."""
    record = F.col("record")
    given = {name: _given(record, name) for name, _ in feed.raw_fields}
    fields = {name: _read(given[name], kind) for name, kind in feed.raw_fields}
    number = lambda c: c.try_cast("double")
    misfit = reduce(lambda a, b: a | b, (
        given[name].isNotNull() & (fields[name].isNull() if kind == "string" else ~number(fields[name]).eqNullSafe(number(_read(given[name], "string"))))
        for name, kind in feed.raw_fields
    ))
    known = F.array(*(F.lit(n) for name in fields for n in (name, OTHER_NAMES.get(name)) if n))
    unlisted = F.size(F.array_except(F.json_object_keys(F.to_json("record")), known)) > 0
    return parsed_lines.filter(record.isNotNull()).select(*(v.alias(n) for n, v in fields.items()), *LINEAGE, F.when(unlisted | misfit, record).alias("_record"))


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", None).when(kind == "BIGINT", "integer").when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "decimal")
        .when(kind.startswith("ARRAY"), "list").when(kind.startswith("OBJECT"), "object").otherwise(F.lower(kind))
    )


FILE = ["feed", "_source_file", "_ingested_at"]


def files_of(parsed_lines: DataFrame) -> DataFrame:
    """Per landing file: its records, and its lines that are none."""
    return parsed_lines.groupBy(*FILE).agg(F.count("record").alias("file_records"), F.count_if(F.col("record").isNull()).alias("unreadable"))


def fields_of(parsed_lines: DataFrame) -> DataFrame:
    """Per landing file, field and JSON type: the records that have it."""
    values = parsed_lines.filter("record IS NOT NULL").lateralJoin(parsed_lines.sparkSession.tvf.variant_explode(F.col("record").outer()))
    return values.groupBy(*FILE, F.col("key").alias("field"), _json_type(F.col("value")).alias("json_type")).agg(F.count(F.lit(1)).alias("records"))


def layout_changes(files: DataFrame, fields: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """Where landing files depart from the declared fields: one row per file, field and change.

    ``change`` is ADDED (not a declared field), DROPPED (a declared field that records lack),
    RETYPED (a value of another JSON type, named in ``json_type``) or UNREADABLE (lines that are no JSON object).
    ``records`` says how many are concerned, out of ``file_records``.
    """
    declared = F.broadcast(files.sparkSession.createDataFrame(
        [(name, field, JSON_TYPES[kind]) for name, feed in feeds.items() for field, kind in feed.raw_fields],
        "feed string, field string, declared array<string>",
    ))
    changes = ["field", "change", "json_type", "records"]
    typed = fields.join(declared, ["feed", "field"], "left")
    added = typed.filter("declared IS NULL").withColumn("change", F.lit("ADDED"))
    retyped = typed.filter("NOT array_contains(declared, json_type)").withColumn("change", F.lit("RETYPED"))
    present = fields.groupBy(*FILE, "field").agg(F.sum("records").alias("present"))
    dropped = (
        files.join(declared, "feed").join(present, [*FILE, "field"], "left")
        .withColumns({"records": F.col("file_records") - F.coalesce("present", F.lit(0)), "change": F.lit("DROPPED"), "json_type": F.lit(None).cast("string")})
        .filter("records > 0")
    )
    broken = files.filter("unreadable > 0").select(
        *FILE, F.lit(None).cast("string").alias("field"), F.lit("UNREADABLE").alias("change"),
        F.lit(None).cast("string").alias("json_type"), F.col("unreadable").alias("records"),
    )
    parts = [part.select(*FILE, *changes) for part in (added, retyped, dropped, broken)]
    return reduce(DataFrame.unionByName, parts).join(files.drop("unreadable"), FILE).select(*FILE, *changes, "file_records")


@dataclass(frozen=True)
class LandingStore:
    """What runs have taken in so far: records, lines that are none, and notes on layouts."""

    records: EpochStore
    unreadable: EpochStore
    files: EpochStore
    fields: EpochStore

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> LandingStore:
        return cls(*(EpochStore(spark, f"{root}/{part}") for part in ("records", "unreadable", "files", "fields")))


def landing_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """A stream of the lines of a feed's landing files, with lineage."""
    return spark.readStream.text(folder).select(
        F.lit(feed).alias("feed"), F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_source_file"), F.current_timestamp().alias("_ingested_at"),
    )


def take_lines(stream: DataFrame, store: LandingStore, checkpoint_dir: str) -> None:
    """Take in what has landed since the last run: columns ``feed``, ``line`` and lineage.

    A stopped run goes on where it was; a repeated batch replaces its own part of the store.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        lines = checkpointed(parsed(batch.select("feed", "line", *LINEAGE)))
        store.records.write(lines.filter("record IS NOT NULL").drop("line"), epoch)
        store.unreadable.write(lines.filter("record IS NULL").drop("record"), epoch)
        store.files.write(files_of(lines), epoch)
        store.fields.write(fields_of(lines), epoch)

    run_batches(stream, handle, checkpoint_dir)


def publish_silver(store: LandingStore, ns: Namespaces) -> dict[str, DataFrame]:
    """Publish the raw and clean table of each feed and the unreadable lines; returns the clean tables by feed."""
    publish(store.unreadable.read(), f"{ns.monitoring}.landing_lines_quarantine")
    records, clean = store.records.read(), {}
    for name, feed in FEEDS.items():
        raw = publish(raw_rows(records.filter(F.col("feed") == name), feed), f"{ns.bronze}.{feed.raw_table}")
        clean[name] = publish(silver.clean_from(silver.standardized_from(raw, feed), feed), f"{ns.silver}.{feed.clean_table}")
    return clean


def filled_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows each column of each table has filled: ``feed``, ``column_name``, ``clean_rows``, ``filled_rows``."""

    def counted(name: str, table: DataFrame) -> DataFrame:
        total = F.count(F.lit(1))
        counts = [F.struct(F.lit(c).alias("column_name"), total.alias("clean_rows"), F.count(c).alias("filled_rows")) for c in table.columns]
        return table.agg(F.array(*counts).alias("counts")).select(F.lit(name).alias("feed"), F.inline("counts"))

    return reduce(DataFrame.unionByName, (counted(*item) for item in tables.items()))
