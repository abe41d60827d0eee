"""Reference SQL (DuckDB dialect) for the delays before each flight, by a plain join."""

from tarmac.plans.analytics_sql import FLIGHT_LATEST_STATUS_SQL
from tarmac.plans.silver_sql import FLIGHTS_CLEAN_SQL

_SUBJECTS = {
    "airline": "e.airline_code = f.airline_code",
    "origin": "e.origin_airport = f.origin_airport",
    "route": "e.origin_airport = f.origin_airport AND e.destination_airport = f.destination_airport",
    "aircraft": "e.aircraft_id = f.aircraft_id",
}

_COLUMNS = ",\n       ".join(
    f"count(*) FILTER (WHERE {same}) AS {name}_events, "
    f"count(*) FILTER (WHERE {same} AND e.delay_minutes > 15) / nullif(count(*) FILTER (WHERE {same}), 0) AS {name}_delayed_share"
    for name, same in _SUBJECTS.items()
)

DELAY_HISTORY_FEATURES_SQL = f"""
WITH events AS MATERIALIZED ({FLIGHTS_CLEAN_SQL}),
     flights AS MATERIALIZED ({FLIGHT_LATEST_STATUS_SQL})
SELECT f.flight_id, f.scheduled_departure_utc, {_COLUMNS}
FROM flights f LEFT JOIN events e ON e.flight_id <> f.flight_id
  AND e._ingested_at >= f.scheduled_departure_utc - INTERVAL 672 HOUR AND e._ingested_at < f.scheduled_departure_utc
WHERE f.scheduled_departure_utc IS NOT NULL GROUP BY ALL
"""
