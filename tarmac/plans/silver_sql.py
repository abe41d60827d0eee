"""Reference SQL (DuckDB dialect) stating what the silver queries return.

Each constant reads the raw tables as views named after them (``flight_events``,
``weather_events``, ...) and is used by the tests to check the Spark jobs row
for row.  The fragments spell out the same rules as ``tarmac.plans.feeds`` in
plain SQL: strict time grammar, whole-number delays, first-failure reasons and
the survivor order with NULLs last.
"""

# Time text: date, optional 'T'/space + HH:mm:ss, fraction and zone.
_TS_PATTERN = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"


def ts(col: str) -> str:
    """Parse time text to a UTC timestamp, NULL unless it follows the grammar."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_TS_PATTERN}') THEN "
        f"CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') "
        f"THEN try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE try_cast({col} AS TIMESTAMP) END END"
    )


def whole(col: str) -> str:
    """Signed whole-number text to INTEGER; anything else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?\\d+\\s*') THEN "
        f"try_cast(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
    )


def idt(col: str) -> str:
    return f"trim({col}, ' ')"


def code(col: str) -> str:
    return f"upper(trim({col}, ' '))"


def date_prefix(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ].*)?') "
        f"THEN try_cast(substr({col}, 1, 10) AS DATE) END"
    )


def order_nulls_last(columns: list[str], direction: str = "ASC") -> str:
    return ", ".join(f"{c} {direction} NULLS LAST" for c in columns)


FLIGHT_COLUMNS = [
    "event_id", "flight_id", "airline_code", "flight_number", "route_id", "origin_airport",
    "destination_airport", "aircraft_id", "scheduled_departure_utc", "scheduled_arrival_utc",
    "gate", "status", "delay_minutes", "event_time_utc", "batch_id", "source_system",
    "_source_file", "_ingested_at",
]

FLIGHTS_STANDARDIZED_SQL = f"""
SELECT {idt('event_id')} AS event_id, {idt('flight_id')} AS flight_id,
       {code('airline_code')} AS airline_code, {idt('flight_number')} AS flight_number,
       {idt('route_id')} AS route_id, {code('origin_airport')} AS origin_airport,
       {code('destination_airport')} AS destination_airport, {idt('aircraft_id')} AS aircraft_id,
       {ts('scheduled_departure_utc')} AS scheduled_departure_utc,
       {ts('scheduled_arrival_utc')} AS scheduled_arrival_utc,
       {code('gate')} AS gate, {code('status')} AS status,
       {whole('delay_minutes')} AS delay_minutes, {ts('event_time_utc')} AS event_time_utc,
       batch_id, source_system, _source_file, CAST(_ingested_at AS TIMESTAMP) AS _ingested_at
FROM flight_events
"""

FLIGHTS_TAGGED_SQL = f"""
SELECT *, CASE
  WHEN event_id IS NULL THEN 'MISSING_EVENT_ID'
  WHEN flight_id IS NULL THEN 'MISSING_FLIGHT_ID'
  WHEN origin_airport IS NULL OR destination_airport IS NULL THEN 'MISSING_AIRPORT'
  WHEN origin_airport = destination_airport THEN 'INVALID_ROUTE'
  WHEN status IS NULL OR status NOT IN ('SCHEDULED','BOARDING','DELAYED','DEPARTED','ARRIVED','CANCELLED')
    THEN 'INVALID_STATUS'
  WHEN delay_minutes IS NULL OR delay_minutes < 0 THEN 'INVALID_DELAY'
END AS quarantine_reason
FROM ({FLIGHTS_STANDARDIZED_SQL})
"""

FLIGHT_SURVIVOR = ["batch_id", "event_time_utc", "_ingested_at", "_source_file"] + [
    c for c in FLIGHT_COLUMNS if c not in ("event_id", "batch_id", "event_time_utc", "_ingested_at", "_source_file")
]

FLIGHTS_CLEAN_SQL = f"""
SELECT {', '.join(FLIGHT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {order_nulls_last(FLIGHT_SURVIVOR)}) AS rn
  FROM ({FLIGHTS_TAGGED_SQL}) WHERE quarantine_reason IS NULL
) WHERE rn = 1
"""

FLIGHTS_QUARANTINE_SQL = f"SELECT * FROM ({FLIGHTS_TAGGED_SQL}) WHERE quarantine_reason IS NOT NULL"

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT quarantine_reason, count(*) AS row_count FROM ({FLIGHTS_QUARANTINE_SQL}) GROUP BY quarantine_reason
"""

WEATHER_COLUMNS = [
    "weather_event_id", "airport_code", "observation_time_utc", "temperature_f", "wind_speed_mph",
    "visibility_miles", "precipitation_inches", "weather_condition", "weather_severity", "batch_id",
    "source_system", "_source_file", "_ingested_at",
]

WEATHER_STANDARDIZED_SQL = f"""
SELECT {idt('weather_event_id')} AS weather_event_id, {code('airport_code')} AS airport_code,
       {ts('observation_time_utc')} AS observation_time_utc,
       try_cast(temperature_f AS INTEGER) AS temperature_f,
       try_cast(wind_speed_mph AS INTEGER) AS wind_speed_mph,
       try_cast(trunc(visibility_miles) AS INTEGER) AS visibility_miles,
       precipitation_inches, {code('weather_condition')} AS weather_condition,
       try_cast(weather_severity AS INTEGER) AS weather_severity,
       batch_id, source_system, _source_file, CAST(_ingested_at AS TIMESTAMP) AS _ingested_at
FROM weather_events
"""

WEATHER_TAGGED_SQL = f"""
SELECT *, CASE
  WHEN weather_event_id IS NULL THEN 'MISSING_WEATHER_EVENT_ID'
  WHEN airport_code IS NULL THEN 'MISSING_AIRPORT'
  WHEN weather_severity IS NULL OR weather_severity NOT BETWEEN 0 AND 2 THEN 'INVALID_SEVERITY'
  WHEN visibility_miles IS NULL OR visibility_miles < 0 THEN 'INVALID_VISIBILITY'
  WHEN wind_speed_mph IS NULL OR wind_speed_mph < 0 THEN 'INVALID_WIND'
END AS reject_reason
FROM ({WEATHER_STANDARDIZED_SQL})
"""

_WEATHER_SURVIVOR = ["batch_id", "observation_time_utc", "_ingested_at", "_source_file"] + [
    c for c in WEATHER_COLUMNS
    if c not in ("weather_event_id", "batch_id", "observation_time_utc", "_ingested_at", "_source_file")
]

WEATHER_CLEAN_SQL = f"""
SELECT {', '.join(WEATHER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY weather_event_id ORDER BY {order_nulls_last(_WEATHER_SURVIVOR)}) AS rn
  FROM ({WEATHER_TAGGED_SQL}) WHERE reject_reason IS NULL
) WHERE rn = 1
"""

WEATHER_QUARANTINE_SQL = f"SELECT * FROM ({WEATHER_TAGGED_SQL}) WHERE reject_reason IS NOT NULL"

BAGGAGE_COLUMNS = [
    "baggage_event_id", "bag_tag_id", "flight_id", "passenger_id", "airport_code", "baggage_status",
    "scan_location", "event_time_utc", "batch_id", "source_system", "_source_file", "_ingested_at",
]

BAGGAGE_STANDARDIZED_SQL = f"""
SELECT {idt('baggage_event_id')} AS baggage_event_id, {idt('bag_tag_id')} AS bag_tag_id,
       {idt('flight_id')} AS flight_id, {idt('passenger_id')} AS passenger_id,
       {code('airport_code')} AS airport_code, {code('baggage_status')} AS baggage_status,
       {code('scan_location')} AS scan_location, {ts('event_time_utc')} AS event_time_utc,
       batch_id, source_system, _source_file, CAST(_ingested_at AS TIMESTAMP) AS _ingested_at
FROM baggage_events
"""

BAGGAGE_TAGGED_SQL = f"""
SELECT *, CASE
  WHEN baggage_event_id IS NULL THEN 'MISSING_BAGGAGE_EVENT_ID'
  WHEN bag_tag_id IS NULL THEN 'MISSING_BAG_TAG'
  WHEN flight_id IS NULL THEN 'MISSING_FLIGHT_ID'
  WHEN airport_code IS NULL THEN 'MISSING_AIRPORT'
  WHEN baggage_status IS NULL OR baggage_status NOT IN
    ('CHECKED_IN','SECURITY_CLEARED','LOADED','TRANSFERRED','ARRIVED','MISROUTED') THEN 'INVALID_STATUS'
END AS reject_reason
FROM ({BAGGAGE_STANDARDIZED_SQL})
"""

_BAGGAGE_SURVIVOR = ["batch_id", "event_time_utc", "_ingested_at", "_source_file"] + [
    c for c in BAGGAGE_COLUMNS
    if c not in ("baggage_event_id", "batch_id", "event_time_utc", "_ingested_at", "_source_file")
]

BAGGAGE_CLEAN_SQL = f"""
SELECT {', '.join(BAGGAGE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY baggage_event_id ORDER BY {order_nulls_last(_BAGGAGE_SURVIVOR)}) AS rn
  FROM ({BAGGAGE_TAGGED_SQL}) WHERE reject_reason IS NULL
) WHERE rn = 1
"""

BAGGAGE_QUARANTINE_SQL = f"SELECT * FROM ({BAGGAGE_TAGGED_SQL}) WHERE reject_reason IS NOT NULL"

CHANGE_COLUMNS = [
    "cdc_event_id", "aircraft_id", "tail_number", "airline_code", "manufacturer", "model",
    "seat_capacity", "operational_status", "in_service_date", "operation", "sequence_number",
    "effective_time_utc", "batch_id", "source_system",
]

AIRCRAFT_CHANGES_STANDARDIZED_SQL = f"""
SELECT cdc_event_id, {idt('aircraft_id')} AS aircraft_id, {code('tail_number')} AS tail_number,
       {code('airline_code')} AS airline_code, {idt('manufacturer')} AS manufacturer,
       {idt('model')} AS model, try_cast(seat_capacity AS INTEGER) AS seat_capacity,
       {code('operational_status')} AS operational_status,
       {date_prefix('in_service_date')} AS in_service_date, {code('operation')} AS operation,
       sequence_number, {ts('effective_time_utc')} AS effective_time_utc, batch_id, source_system,
       _source_file, CAST(_ingested_at AS TIMESTAMP) AS _ingested_at
FROM aircraft_cdc_events
"""

AIRCRAFT_CHANGES_TAGGED_SQL = f"""
SELECT *, CASE
  WHEN aircraft_id IS NULL THEN 'MISSING_AIRCRAFT_ID'
  WHEN sequence_number IS NULL THEN 'MISSING_SEQUENCE_NUMBER'
  WHEN effective_time_utc IS NULL THEN 'MISSING_EFFECTIVE_TIME'
END AS reject_reason
FROM ({AIRCRAFT_CHANGES_STANDARDIZED_SQL})
"""

_CHANGE_SURVIVOR = ["batch_id", "_ingested_at", "_source_file"] + [
    c for c in CHANGE_COLUMNS if c not in ("cdc_event_id", "batch_id")
]

AIRCRAFT_CHANGES_CLEAN_SQL = f"""
SELECT {', '.join(CHANGE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY cdc_event_id ORDER BY {order_nulls_last(_CHANGE_SURVIVOR)}) AS rn
  FROM ({AIRCRAFT_CHANGES_TAGGED_SQL}) WHERE reject_reason IS NULL
) WHERE rn = 1
"""

AIRCRAFT_CHANGES_QUARANTINE_SQL = f"SELECT * FROM ({AIRCRAFT_CHANGES_TAGGED_SQL}) WHERE reject_reason IS NOT NULL"

AIRCRAFT_HISTORY_SQL = f"""
SELECT aircraft_id, tail_number, airline_code, manufacturer, model, seat_capacity, operational_status,
       in_service_date, sequence_number, effective_from, effective_to, is_current, cdc_event_id,
       batch_id, source_system
FROM (
  SELECT *, effective_time_utc AS effective_from,
         lead(effective_time_utc) OVER w AS effective_to,
         lead(1) OVER w IS NULL AS is_current
  FROM ({AIRCRAFT_CHANGES_CLEAN_SQL})
  WINDOW w AS (PARTITION BY aircraft_id ORDER BY sequence_number ASC NULLS LAST,
               effective_time_utc ASC NULLS LAST, cdc_event_id ASC NULLS LAST)
) WHERE coalesce(operation <> 'DELETE', false)
"""

AIRCRAFT_CURRENT_SQL = f"SELECT * FROM ({AIRCRAFT_HISTORY_SQL}) WHERE is_current"
