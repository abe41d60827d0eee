"""The airline feeds: raw columns, standardization, validity rules and survivor order.

Everything feed-specific lives here as data handed to the generic operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import Rule
from tarmac.operators.standardize import ColumnSpec

# Flight statuses a clean flight event may carry.
FLIGHT_STATUSES = ["SCHEDULED", "BOARDING", "DELAYED", "DEPARTED", "ARRIVED", "CANCELLED"]

# Baggage scan statuses a clean scan may carry.
BAGGAGE_STATUSES = ["CHECKED_IN", "SECURITY_CLEARED", "LOADED", "TRANSFERRED", "ARRIVED", "MISROUTED"]

# Minutes of delay above which a flight event counts as delayed; exactly 15 is on time.
DELAY_THRESHOLD_MINUTES = 15

LINEAGE = ["_source_file", "_ingested_at"]


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw (landing-layer) table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feed:
    """A raw event feed and how it becomes a clean table."""

    name: str
    raw_table: str
    clean_table: str
    key: str
    event_time: str
    columns: list[ColumnSpec]
    rules_builder: object
    survivor_order: list[str]
    reason_column: str = "reject_reason"
    source_system: str = ""
    raw_fields: list[tuple[str, str]] = field(default_factory=list)

    def rules(self) -> list[Rule]:
        return self.rules_builder()

    @property
    def output_columns(self) -> list[str]:
        return [c.name for c in self.columns]


def _lineage_specs() -> list[ColumnSpec]:
    return [ColumnSpec("_source_file"), ColumnSpec("_ingested_at", "as_timestamp")]


def _flight_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("MISSING_EVENT_ID", c("event_id").isNotNull()),
        Rule("MISSING_FLIGHT_ID", c("flight_id").isNotNull()),
        Rule("MISSING_AIRPORT", c("origin_airport").isNotNull() & c("destination_airport").isNotNull()),
        Rule("INVALID_ROUTE", c("origin_airport") != c("destination_airport")),
        Rule("INVALID_STATUS", c("status").isin(FLIGHT_STATUSES)),
        Rule("INVALID_DELAY", c("delay_minutes").isNotNull() & (c("delay_minutes") >= 0)),
    ]


def _weather_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("MISSING_WEATHER_EVENT_ID", c("weather_event_id").isNotNull()),
        Rule("MISSING_AIRPORT", c("airport_code").isNotNull()),
        Rule("INVALID_SEVERITY", c("weather_severity").between(0, 2)),
        Rule("INVALID_VISIBILITY", c("visibility_miles") >= 0),
        Rule("INVALID_WIND", c("wind_speed_mph") >= 0),
    ]


def _baggage_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("MISSING_BAGGAGE_EVENT_ID", c("baggage_event_id").isNotNull()),
        Rule("MISSING_BAG_TAG", c("bag_tag_id").isNotNull()),
        Rule("MISSING_FLIGHT_ID", c("flight_id").isNotNull()),
        Rule("MISSING_AIRPORT", c("airport_code").isNotNull()),
        Rule("INVALID_STATUS", c("baggage_status").isin(BAGGAGE_STATUSES)),
    ]


def _aircraft_change_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("MISSING_AIRCRAFT_ID", c("aircraft_id").isNotNull()),
        Rule("MISSING_SEQUENCE_NUMBER", c("sequence_number").isNotNull()),
        Rule("MISSING_EFFECTIVE_TIME", c("effective_time_utc").isNotNull()),
    ]


FLIGHTS = Feed(
    name="flights",
    raw_table="flight_events",
    clean_table="flight_events_clean",
    key="event_id",
    event_time="event_time_utc",
    columns=[
        ColumnSpec("event_id", "id"),
        ColumnSpec("flight_id", "id"),
        ColumnSpec("airline_code", "code"),
        ColumnSpec("flight_number", "id"),
        ColumnSpec("route_id", "id"),
        ColumnSpec("origin_airport", "code"),
        ColumnSpec("destination_airport", "code"),
        ColumnSpec("aircraft_id", "id"),
        ColumnSpec("scheduled_departure_utc", "timestamp"),
        ColumnSpec("scheduled_arrival_utc", "timestamp"),
        ColumnSpec("gate", "code"),
        ColumnSpec("status", "code"),
        ColumnSpec("delay_minutes", "int_text"),
        ColumnSpec("event_time_utc", "timestamp"),
        ColumnSpec("batch_id", "long"),
        ColumnSpec("source_system"),
        *_lineage_specs(),
    ],
    rules_builder=_flight_rules,
    survivor_order=["batch_id", "event_time_utc", "_ingested_at", "_source_file"],
    reason_column="quarantine_reason",
    source_system="flight_operations",
    raw_fields=[
        ("event_id", "string"), ("flight_id", "string"), ("airline_code", "string"),
        ("flight_number", "string"), ("route_id", "string"), ("origin_airport", "string"),
        ("destination_airport", "string"), ("aircraft_id", "string"),
        ("scheduled_departure_utc", "string"), ("scheduled_arrival_utc", "string"),
        ("gate", "string"), ("status", "string"), ("delay_minutes", "string"),
        ("event_time_utc", "string"), ("batch_id", "bigint"), ("source_system", "string"),
    ],
)

WEATHER = Feed(
    name="weather",
    raw_table="weather_events",
    clean_table="weather_events_clean",
    key="weather_event_id",
    event_time="observation_time_utc",
    columns=[
        ColumnSpec("weather_event_id", "id"),
        ColumnSpec("airport_code", "code"),
        ColumnSpec("observation_time_utc", "timestamp"),
        ColumnSpec("temperature_f", "int"),
        ColumnSpec("wind_speed_mph", "int"),
        ColumnSpec("visibility_miles", "int_truncated"),
        ColumnSpec("precipitation_inches", "double"),
        ColumnSpec("weather_condition", "code"),
        ColumnSpec("weather_severity", "int"),
        ColumnSpec("batch_id", "long"),
        ColumnSpec("source_system"),
        *_lineage_specs(),
    ],
    rules_builder=_weather_rules,
    survivor_order=["batch_id", "observation_time_utc", "_ingested_at", "_source_file"],
    source_system="airport_weather_service",
    raw_fields=[
        ("weather_event_id", "string"), ("airport_code", "string"),
        ("observation_time_utc", "string"), ("temperature_f", "bigint"),
        ("wind_speed_mph", "bigint"), ("visibility_miles", "double"),
        ("precipitation_inches", "double"), ("weather_condition", "string"),
        ("weather_severity", "bigint"), ("batch_id", "bigint"), ("source_system", "string"),
    ],
)

BAGGAGE = Feed(
    name="baggage",
    raw_table="baggage_events",
    clean_table="baggage_events_clean",
    key="baggage_event_id",
    event_time="event_time_utc",
    columns=[
        ColumnSpec("baggage_event_id", "id"),
        ColumnSpec("bag_tag_id", "id"),
        ColumnSpec("flight_id", "id"),
        ColumnSpec("passenger_id", "id"),
        ColumnSpec("airport_code", "code"),
        ColumnSpec("baggage_status", "code"),
        ColumnSpec("scan_location", "code"),
        ColumnSpec("event_time_utc", "timestamp"),
        ColumnSpec("batch_id", "long"),
        ColumnSpec("source_system"),
        *_lineage_specs(),
    ],
    rules_builder=_baggage_rules,
    survivor_order=["batch_id", "event_time_utc", "_ingested_at", "_source_file"],
    source_system="baggage_tracking",
    raw_fields=[
        ("baggage_event_id", "string"), ("bag_tag_id", "string"), ("flight_id", "string"),
        ("passenger_id", "string"), ("airport_code", "string"), ("baggage_status", "string"),
        ("scan_location", "string"), ("event_time_utc", "string"), ("batch_id", "bigint"),
        ("source_system", "string"),
    ],
)

# Aircraft master-data attributes, shared by the change log and the snapshot.
AIRCRAFT_ATTRIBUTES = [
    ColumnSpec("aircraft_id", "id"),
    ColumnSpec("tail_number", "code"),
    ColumnSpec("airline_code", "code"),
    ColumnSpec("manufacturer", "id"),
    ColumnSpec("model", "id"),
    ColumnSpec("seat_capacity", "int"),
    ColumnSpec("operational_status", "code"),
    ColumnSpec("in_service_date", "date_prefix"),
]

AIRCRAFT_CHANGES = Feed(
    name="aircraft_changes",
    raw_table="aircraft_cdc_events",
    clean_table="aircraft_changes_clean",
    key="cdc_event_id",
    event_time="effective_time_utc",
    columns=[
        ColumnSpec("cdc_event_id"),
        *AIRCRAFT_ATTRIBUTES,
        ColumnSpec("operation", "code"),
        ColumnSpec("sequence_number", "long"),
        ColumnSpec("effective_time_utc", "timestamp"),
        ColumnSpec("batch_id", "long"),
        ColumnSpec("source_system"),
        *_lineage_specs(),
    ],
    rules_builder=_aircraft_change_rules,
    survivor_order=["batch_id", "_ingested_at", "_source_file"],
    source_system="aircraft_management",
    raw_fields=[
        ("cdc_event_id", "string"), ("aircraft_id", "string"), ("tail_number", "string"),
        ("airline_code", "string"), ("manufacturer", "string"), ("model", "string"),
        ("seat_capacity", "bigint"), ("operational_status", "string"),
        ("in_service_date", "string"), ("operation", "string"), ("sequence_number", "bigint"),
        ("effective_time_utc", "string"), ("batch_id", "bigint"), ("source_system", "string"),
    ],
)

EVENT_FEEDS = [FLIGHTS, WEATHER, BAGGAGE, AIRCRAFT_CHANGES]

# Reference lists: raw table -> declared landing fields.
REFERENCE_LISTS: dict[str, list[tuple[str, str]]] = {
    "airports": [
        ("airport_code", "string"), ("airport_name", "string"), ("city", "string"),
        ("country_code", "string"), ("time_zone", "string"), ("latitude", "double"),
        ("longitude", "double"), ("elevation_ft", "bigint"),
    ],
    "airlines": [
        ("airline_code", "string"), ("airline_name", "string"), ("country_code", "string"),
        ("is_active", "boolean"),
    ],
    "aircraft": [
        ("aircraft_id", "string"), ("tail_number", "string"), ("airline_code", "string"),
        ("manufacturer", "string"), ("model", "string"), ("seat_capacity", "bigint"),
        ("operational_status", "string"), ("in_service_date", "string"),
    ],
    "routes": [
        ("route_id", "string"), ("origin_airport", "string"), ("destination_airport", "string"),
        ("distance_miles", "double"), ("scheduled_duration_minutes", "bigint"),
    ],
}

REFERENCE_SOURCE_SYSTEM = "reference_data"


def is_delayed(delay: Column | str = "delay_minutes") -> Column:
    """Integer label: 1 when delay exceeds the threshold, else 0 (NULL delay gives 0)."""
    d = F.col(delay) if isinstance(delay, str) else delay
    return F.when(d > DELAY_THRESHOLD_MINUTES, 1).otherwise(0)
