"""Reference SQL (DuckDB dialect) for restatements, withdrawals, reference lists, left-behind bags, schedule conflicts and input shifts."""

from tarmac.plans.feeds import REFERENCE_LISTS
from tarmac.plans.gold_sql import FLIGHT_DELAY_FEATURES_SQL
from tarmac.plans.silver_sql import (
    BAGGAGE_CLEAN_SQL,
    FLIGHT_SURVIVOR,
    FLIGHTS_CLEAN_SQL,
    FLIGHTS_TAGGED_SQL,
    code,
    date_prefix,
    idt,
    order_nulls_last,
)

SUMMARY_RESTATEMENT_SQL = f"""
WITH valid AS MATERIALIZED (SELECT *, CAST(scheduled_departure_utc AS DATE) AS flight_date FROM ({FLIGHTS_TAGGED_SQL}) WHERE quarantine_reason IS NULL),
     dates AS (SELECT DISTINCT flight_date AS known_on FROM valid WHERE flight_date IS NOT NULL),
     first AS (SELECT * FROM (
       SELECT *, row_number() OVER (PARTITION BY known_on, event_id ORDER BY {order_nulls_last(FLIGHT_SURVIVOR)}) AS rn
       FROM valid JOIN dates ON _ingested_at < known_on + INTERVAL 1 DAY) WHERE rn = 1 AND flight_date = known_on),
     final AS (SELECT *, CAST(scheduled_departure_utc AS DATE) AS flight_date FROM ({FLIGHTS_CLEAN_SQL})),
     both_figures AS (SELECT flight_date, delay_minutes, 1 AS is_first FROM first UNION ALL SELECT flight_date, delay_minutes, 0 FROM final)
SELECT flight_date, count(*) FILTER (WHERE is_first = 1) AS first_flight_count,
       count(*) FILTER (WHERE is_first = 0) AS final_flight_count,
       count(*) FILTER (WHERE is_first = 1 AND delay_minutes > 15) AS first_delayed_flight_count,
       count(*) FILTER (WHERE is_first = 0 AND delay_minutes > 15) AS final_delayed_flight_count
FROM both_figures WHERE flight_date IS NOT NULL GROUP BY flight_date
"""

_WITHDRAWN = "coalesce(batch_id BETWEEN 2024030100 AND 2024030123, false)"

_FLIGHTS_LEFT_SQL = FLIGHTS_CLEAN_SQL.replace("FROM flight_events", f"FROM (SELECT * FROM flight_events WHERE NOT {_WITHDRAWN})")

FLIGHT_DELIVERY_WITHDRAWAL_SQL = f"""
SELECT old.event_id, CASE WHEN new.event_id IS NULL THEN 'REMOVED' ELSE 'REPLACED' END AS change,
       old.batch_id AS withdrawn_batch_id, old.delay_minutes AS withdrawn_delay_minutes,
       new.batch_id AS replacement_batch_id, new.delay_minutes AS replacement_delay_minutes
FROM (SELECT * FROM ({FLIGHTS_CLEAN_SQL}) WHERE {_WITHDRAWN}) old LEFT JOIN ({_FLIGHTS_LEFT_SQL}) new USING (event_id)
"""


def _entries(name: str, key: str, columns: dict[str, str]) -> str:
    chosen = ", ".join(f"{sql} AS {column}" for column, sql in columns.items())
    return f"""SELECT '{name}' AS list_name, {key} AS entry_key, count(*) AS listed_rows,
       count(DISTINCT row({', '.join(columns)})) AS distinct_entries
FROM (SELECT {chosen} FROM {name}) WHERE {key} IS NOT NULL GROUP BY {key}"""


def _plain(name: str) -> dict[str, str]:
    """Text trimmed, codes in capitals, other values as they are."""
    text = lambda c: code(c) if c.endswith(("_code", "_airport")) else idt(c)
    return {c: text(c) if kind == "string" else c for c, kind in REFERENCE_LISTS[name]}


_AIRCRAFT = {
    "aircraft_id": idt("aircraft_id"), "tail_number": code("tail_number"), "airline_code": code("airline_code"),
    "manufacturer": idt("manufacturer"), "model": idt("model"), "seat_capacity": "try_cast(seat_capacity AS INTEGER)",
    "operational_status": code("operational_status"), "in_service_date": date_prefix("in_service_date"),
}

REFERENCE_LISTS_SQL = " UNION ALL ".join([
    _entries("airports", "airport_code", _plain("airports")),
    _entries("airlines", "airline_code", _plain("airlines")),
    _entries("aircraft", "aircraft_id", _AIRCRAFT),
    _entries("routes", "route_id", _plain("routes")),
])

LEFT_BEHIND_BAGS_SQL = f"""
WITH scans AS (SELECT * FROM ({BAGGAGE_CLEAN_SQL})),
     departures AS (SELECT flight_id, min(event_time_utc) AS departed_at FROM ({FLIGHTS_CLEAN_SQL}) WHERE status = 'DEPARTED' GROUP BY flight_id),
     checked AS (SELECT flight_id, bag_tag_id, min(event_time_utc) AS checked_in_at FROM scans WHERE baggage_status = 'CHECKED_IN' GROUP BY ALL)
SELECT flight_id, bag_tag_id, checked_in_at, departed_at FROM checked JOIN departures USING (flight_id)
WHERE checked_in_at <= departed_at AND NOT EXISTS (
  SELECT 1 FROM scans WHERE scans.flight_id = checked.flight_id AND scans.bag_tag_id IS NOT DISTINCT FROM checked.bag_tag_id
    AND baggage_status = 'LOADED' AND event_time_utc <= departed_at)
"""

AIRCRAFT_SCHEDULE_CONFLICTS_SQL = f"""
WITH latest AS (
       SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY event_time_utc DESC NULLS LAST, event_id DESC) AS rn FROM ({FLIGHTS_CLEAN_SQL})),
     f AS MATERIALIZED (SELECT * FROM latest WHERE rn = 1 AND status <> 'CANCELLED' AND aircraft_id IS NOT NULL
                          AND scheduled_arrival_utc > scheduled_departure_utc)
SELECT a.flight_id, a.aircraft_id, a.scheduled_departure_utc, a.scheduled_arrival_utc, count(*) AS conflicting_flights,
       first(b.flight_id ORDER BY b.scheduled_departure_utc, b.flight_id) AS first_conflicting_flight_id
FROM f a JOIN f b ON a.aircraft_id = b.aircraft_id AND a.flight_id <> b.flight_id
  AND a.scheduled_departure_utc < b.scheduled_arrival_utc AND b.scheduled_departure_utc < a.scheduled_arrival_utc
GROUP BY ALL
"""


def _shift(feature: str) -> str:
    share = lambda late: f"count(*) FILTER (WHERE late = {late}) / nullif((SELECT count(*) FROM f WHERE late = {late}), 0)"
    return f"""SELECT '{feature}' AS feature,
  sum(CASE WHEN v IS NULL THEN a ELSE a * 0 END) AS training_null_share,
  sum(CASE WHEN v IS NULL THEN b ELSE b * 0 END) AS later_null_share, sum(abs(a - b)) / 2 AS shift
FROM (SELECT {feature} AS v, {share('false')} AS a, {share('true')} AS b FROM f GROUP BY {feature})"""


DELAY_FEATURE_SHIFT_SQL = f"""
WITH f AS MATERIALIZED (SELECT *, scheduled_departure_utc >= TIMESTAMP '2024-06-01' AS late
                        FROM ({FLIGHT_DELAY_FEATURES_SQL}) WHERE scheduled_departure_utc IS NOT NULL)
""" + " UNION ALL ".join(map(_shift, [
    "airline_code", "origin_airport", "destination_airport", "departure_hour", "departure_day_of_week", "distance_miles",
    "scheduled_duration_minutes", "temperature_f", "wind_speed_mph", "visibility_miles", "precipitation_inches", "weather_severity",
]))
