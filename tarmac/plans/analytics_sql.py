"""Reference SQL (DuckDB dialect) for the analytics, baggage, aircraft and report queries."""

from tarmac.plans.gold_sql import half_up, half_up_pct
from tarmac.plans.silver_sql import (
    AIRCRAFT_CHANGES_CLEAN_SQL,
    AIRCRAFT_CHANGES_QUARANTINE_SQL,
    AIRCRAFT_CHANGES_TAGGED_SQL,
    AIRCRAFT_CURRENT_SQL,
    AIRCRAFT_HISTORY_SQL,
    BAGGAGE_CLEAN_SQL,
    BAGGAGE_QUARANTINE_SQL,
    BAGGAGE_TAGGED_SQL,
    FLIGHTS_CLEAN_SQL,
    FLIGHTS_QUARANTINE_SQL,
    FLIGHTS_TAGGED_SQL,
    WEATHER_CLEAN_SQL,
    WEATHER_QUARANTINE_SQL,
    WEATHER_TAGGED_SQL,
    code,
    date_prefix,
    idt,
    ts,
)

FLIGHT_LATEST_STATUS_SQL = f"""
SELECT flight_id, event_id, status, delay_minutes, event_time_utc, airline_code, origin_airport,
       destination_airport, aircraft_id, scheduled_departure_utc
FROM (SELECT *, row_number() OVER (PARTITION BY flight_id
        ORDER BY event_time_utc DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
      FROM ({FLIGHTS_CLEAN_SQL})) WHERE rn = 1
"""

FLIGHT_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transition_count FROM (
  SELECT lag(status) OVER (PARTITION BY flight_id ORDER BY event_time_utc, event_id) AS from_status,
         status AS to_status,
         row_number() OVER (PARTITION BY flight_id ORDER BY event_time_utc, event_id) AS rn
  FROM ({FLIGHTS_CLEAN_SQL}) WHERE event_time_utc IS NOT NULL
) WHERE rn > 1 GROUP BY ALL
"""

AIRLINE_DAILY_ON_TIME_SQL = f"""
SELECT flight_date, airline_code, flights, cancelled, delayed,
       {half_up_pct('flights - cancelled - delayed', 'flights - cancelled')} AS on_time_pct
FROM (
  SELECT CAST(scheduled_departure_utc AS DATE) AS flight_date, airline_code, count(*) AS flights,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
         count(*) FILTER (WHERE status <> 'CANCELLED' AND delay_minutes > 15) AS delayed
  FROM ({FLIGHT_LATEST_STATUS_SQL}) GROUP BY ALL
)
"""

AIRPORT_HOURLY_DELAY_PROFILE_SQL = f"""
SELECT origin_airport, CAST(hour(scheduled_departure_utc) AS INTEGER) AS departure_hour, count(*) AS events,
       count(*) FILTER (WHERE delay_minutes > 15) AS delayed_events,
       {half_up('sum(delay_minutes)', 'count(delay_minutes)')} AS average_delay_minutes
FROM ({FLIGHTS_CLEAN_SQL}) WHERE scheduled_departure_utc IS NOT NULL GROUP BY ALL
"""

DELAY_SUMMARY_ROLLUP_SQL = f"""
SELECT CASE grouping(airline_code, origin_airport) WHEN 0 THEN 'airline_origin' WHEN 1 THEN 'airline'
         ELSE 'total' END AS grouping_level,
       airline_code, origin_airport, count(*) AS flight_count,
       count(*) FILTER (WHERE delay_minutes > 15) AS delayed_flight_count,
       {half_up('sum(delay_minutes)', 'count(delay_minutes)')} AS average_delay_minutes
FROM ({FLIGHTS_CLEAN_SQL}) GROUP BY ROLLUP (airline_code, origin_airport)
"""

TOP_ROUTES_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC, origin_airport, destination_airport) AS INTEGER)
         AS route_rank, origin_airport, destination_airport, flight_count
FROM (SELECT origin_airport, destination_airport, count(*) AS flight_count FROM ({FLIGHTS_CLEAN_SQL}) GROUP BY ALL)
ORDER BY flight_count DESC, origin_airport, destination_airport LIMIT 10
"""

AIRCRAFT_DAILY_UTILIZATION_SQL = f"""
SELECT aircraft_id, CAST(scheduled_departure_utc AS DATE) AS flight_date, count(DISTINCT flight_id) AS flights,
       min(scheduled_departure_utc) AS first_departure, max(scheduled_departure_utc) AS last_departure
FROM ({FLIGHTS_CLEAN_SQL}) WHERE aircraft_id IS NOT NULL AND scheduled_departure_utc IS NOT NULL GROUP BY ALL
"""

DELAY_PROPAGATION_BY_ROTATION_SQL = f"""
SELECT flight_id, aircraft_id, scheduled_departure_utc, delay_minutes,
       lag(flight_id) OVER w AS previous_flight_id, lag(delay_minutes) OVER w AS previous_delay_minutes,
       CAST(floor(date_diff('microsecond', lag(scheduled_departure_utc) OVER w, scheduled_departure_utc) / 60000000.0)
            AS BIGINT) AS minutes_since_previous_departure
FROM ({FLIGHT_LATEST_STATUS_SQL})
WHERE aircraft_id IS NOT NULL AND scheduled_departure_utc IS NOT NULL
WINDOW w AS (PARTITION BY aircraft_id ORDER BY scheduled_departure_utc, flight_id)
"""

AIRCRAFT_VERSION_AT_DEPARTURE_SQL = f"""
SELECT f.event_id, f.aircraft_id, f.scheduled_departure_utc, v.cdc_event_id AS version_id, v.tail_number,
       v.model, v.seat_capacity, v.operational_status
FROM ({FLIGHTS_CLEAN_SQL}) f
LEFT JOIN (
  SELECT * FROM (
    SELECT f2.event_id, h.*, row_number() OVER (PARTITION BY f2.event_id
             ORDER BY h.sequence_number DESC, h.cdc_event_id DESC NULLS LAST) AS rn
    FROM ({FLIGHTS_CLEAN_SQL}) f2 JOIN ({AIRCRAFT_HISTORY_SQL}) h
      ON h.aircraft_id = f2.aircraft_id AND h.effective_from <= f2.scheduled_departure_utc
     AND (h.effective_to IS NULL OR f2.scheduled_departure_utc < h.effective_to)
  ) WHERE rn = 1
) v ON v.event_id = f.event_id
"""

POINT_IN_TIME_WEATHER_FEATURES_SQL = f"""
SELECT f.event_id, f.origin_airport, f.scheduled_departure_utc, w.weather_event_id, w.observation_time_utc,
       CAST(floor(date_diff('microsecond', w.observation_time_utc, f.scheduled_departure_utc) / 60000000.0) AS BIGINT)
         AS observation_age_minutes,
       w.temperature_f, w.wind_speed_mph, w.visibility_miles, w.precipitation_inches, w.weather_severity
FROM ({FLIGHTS_CLEAN_SQL}) f
LEFT JOIN (
  SELECT * FROM (
    SELECT f2.event_id AS fid, w.*, row_number() OVER (PARTITION BY f2.event_id
             ORDER BY w.observation_time_utc DESC, w.weather_event_id DESC) AS rn
    FROM ({FLIGHTS_CLEAN_SQL}) f2 JOIN ({WEATHER_CLEAN_SQL}) w
      ON w.airport_code = f2.origin_airport AND w.observation_time_utc <= f2.scheduled_departure_utc
  ) WHERE rn = 1
) w ON w.fid = f.event_id
"""

BAGGAGE_LATEST_STATUS_SQL = f"""
SELECT bag_tag_id, baggage_event_id, flight_id, passenger_id, airport_code, baggage_status, scan_location,
       event_time_utc
FROM (SELECT *, row_number() OVER (PARTITION BY bag_tag_id
        ORDER BY event_time_utc DESC NULLS LAST, baggage_event_id DESC NULLS LAST) AS rn
      FROM ({BAGGAGE_CLEAN_SQL})) WHERE rn = 1
"""

BAGGAGE_MISHANDLING_RATE_SQL = f"""
SELECT airport_code, count(*) AS bags, count(*) FILTER (WHERE baggage_status = 'MISROUTED') AS misrouted_bags,
       {half_up_pct("count(*) FILTER (WHERE baggage_status = 'MISROUTED')", 'count(*)')} AS misrouted_pct
FROM ({BAGGAGE_LATEST_STATUS_SQL}) GROUP BY ALL
"""

BAGGAGE_ORPHAN_SCANS_SQL = f"""
SELECT baggage_event_id, bag_tag_id, flight_id, airport_code, event_time_utc FROM ({BAGGAGE_CLEAN_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM ({FLIGHTS_CLEAN_SQL}) f WHERE f.flight_id = b.flight_id)
"""

BAGS_PER_FLIGHT_SQL = f"""
SELECT f.flight_id, coalesce(b.checked_bags, 0) AS checked_bags,
       coalesce(b.passengers_with_bags, 0) AS passengers_with_bags
FROM (SELECT DISTINCT flight_id FROM ({FLIGHTS_CLEAN_SQL})) f
LEFT JOIN (SELECT flight_id, count(DISTINCT bag_tag_id) AS checked_bags,
                  count(DISTINCT passenger_id) AS passengers_with_bags
           FROM ({BAGGAGE_CLEAN_SQL}) GROUP BY flight_id) b ON b.flight_id = f.flight_id
"""

BAGGAGE_JOURNEY_TIMES_SQL = f"""
SELECT bag_tag_id, scans, checked_in_at, arrived_at,
       CAST(floor(date_diff('microsecond', checked_in_at, arrived_at) / 60000000.0) AS BIGINT) AS journey_minutes,
       misrouted
FROM (SELECT bag_tag_id, count(*) AS scans,
             min(event_time_utc) FILTER (WHERE baggage_status = 'CHECKED_IN') AS checked_in_at,
             min(event_time_utc) FILTER (WHERE baggage_status = 'ARRIVED') AS arrived_at,
             bool_or(baggage_status = 'MISROUTED') AS misrouted
      FROM ({BAGGAGE_CLEAN_SQL}) GROUP BY bag_tag_id)
"""

AIRCRAFT_HISTORY_INTEGRITY_SQL = f"""
SELECT aircraft_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
       count(*) FILTER (WHERE effective_to < effective_from) AS inverted_ranges,
       count(*) FILTER (WHERE effective_to IS NOT NULL AND effective_to IS DISTINCT FROM next_from) AS gaps
FROM (SELECT *, lead(effective_from) OVER (PARTITION BY aircraft_id
        ORDER BY sequence_number ASC NULLS LAST, effective_from ASC NULLS LAST, cdc_event_id ASC NULLS LAST) AS next_from
      FROM ({AIRCRAFT_HISTORY_SQL}))
GROUP BY aircraft_id
"""

_SNAPSHOT_SQL = f"""
SELECT DISTINCT {idt('aircraft_id')} AS aircraft_id, {code('tail_number')} AS tail_number,
       {code('airline_code')} AS airline_code, {idt('manufacturer')} AS manufacturer, {idt('model')} AS model,
       try_cast(seat_capacity AS INTEGER) AS seat_capacity, {code('operational_status')} AS operational_status,
       {date_prefix('in_service_date')} AS in_service_date
FROM aircraft WHERE aircraft_id IS NOT NULL
"""

_FIELDS = ["tail_number", "airline_code", "manufacturer", "model", "seat_capacity", "operational_status",
           "in_service_date"]

AIRCRAFT_SNAPSHOT_DRIFT_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY aircraft_id) AS n,
                  row_number() OVER (PARTITION BY aircraft_id ORDER BY {', '.join(f + ' NULLS LAST' for f in _FIELDS)}) AS rn
           FROM ({_SNAPSHOT_SQL})),
     s1 AS (SELECT * FROM s WHERE rn = 1),
     c AS (SELECT * FROM ({AIRCRAFT_CURRENT_SQL})),
     j AS (SELECT coalesce(s1.aircraft_id, c.aircraft_id) AS aircraft_id, s1.aircraft_id IS NOT NULL AND s1.n IS NOT NULL AS in_snapshot,
                  c.aircraft_id IS NOT NULL AS in_current, s1.n,
                  concat_ws(',', {', '.join(f"CASE WHEN s1.{f} IS DISTINCT FROM c.{f} THEN '{f}' END" for f in _FIELDS)}) AS diff
           FROM s1 FULL OUTER JOIN c ON s1.aircraft_id = c.aircraft_id)
SELECT aircraft_id, in_snapshot, in_current,
       CASE WHEN NOT in_snapshot OR NOT in_current THEN NULL WHEN n > 1 THEN 'DUPLICATE_SNAPSHOT'
            WHEN diff <> '' THEN diff END AS differing_fields
FROM j
WHERE NOT in_snapshot OR NOT in_current OR n > 1 OR diff <> ''
"""

ROUTE_REFERENCE_ISSUES_SQL = f"""
SELECT u.route_id, u.flight_rows, coalesce(e.listed_times, 0) AS listed_times,
       coalesce(p.padded, false) AS padded_listing
FROM (SELECT route_id, count(*) AS flight_rows FROM ({FLIGHTS_CLEAN_SQL}) WHERE route_id IS NOT NULL GROUP BY 1) u
LEFT JOIN (SELECT route_id, count(*) AS listed_times FROM routes GROUP BY 1) e ON e.route_id = u.route_id
LEFT JOIN (SELECT DISTINCT trim(route_id, ' ') AS route_id, true AS padded FROM routes
           WHERE trim(route_id, ' ') <> route_id) p ON p.route_id = u.route_id
WHERE coalesce(e.listed_times, 0) <> 1
"""


def _scorecard(feed: str, raw: str, tagged: str, reason: str, clean: str, rejected: str, key: str) -> str:
    return f"""
SELECT '{feed}' AS feed, r.n AS raw_rows, q.n AS rejected_rows, CAST(d.n AS BIGINT) AS duplicates_removed,
       c.n AS clean_rows, r.n = c.n + q.n + d.n AS balanced, {half_up_pct('q.n', 'r.n')} AS reject_rate_pct
FROM (SELECT count(*) AS n FROM {raw}) r, (SELECT count(*) AS n FROM ({rejected})) q,
     (SELECT coalesce(sum(k - 1), 0) AS n FROM (SELECT count(*) AS k FROM ({tagged}) WHERE {reason} IS NULL
       GROUP BY {key})) d,
     (SELECT count(*) AS n FROM ({clean})) c
"""


DATA_QUALITY_SCORECARD_SQL = " UNION ALL ".join(
    [
        _scorecard("flights", "flight_events", FLIGHTS_TAGGED_SQL, "quarantine_reason", FLIGHTS_CLEAN_SQL,
                   FLIGHTS_QUARANTINE_SQL, "event_id"),
        _scorecard("weather", "weather_events", WEATHER_TAGGED_SQL, "reject_reason", WEATHER_CLEAN_SQL,
                   WEATHER_QUARANTINE_SQL, "weather_event_id"),
        _scorecard("baggage", "baggage_events", BAGGAGE_TAGGED_SQL, "reject_reason", BAGGAGE_CLEAN_SQL,
                   BAGGAGE_QUARANTINE_SQL, "baggage_event_id"),
        _scorecard("aircraft_changes", "aircraft_cdc_events", AIRCRAFT_CHANGES_TAGGED_SQL, "reject_reason",
                   AIRCRAFT_CHANGES_CLEAN_SQL, AIRCRAFT_CHANGES_QUARANTINE_SQL, "cdc_event_id"),
    ]
)


def _duplicates(feed: str, raw: str, key: str) -> str:
    return f"""
SELECT '{feed}' AS feed, (SELECT count(*) FROM {raw}) AS raw_rows,
       (SELECT count(*) FROM {raw} WHERE {key} IS NOT NULL) AS rows_with_id,
       (SELECT count(DISTINCT {key}) FROM {raw}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT {key} FROM {raw} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
         AS repeated_ids,
       (SELECT count(*) FROM {raw}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {raw})) AS exact_copy_rows
"""


DUPLICATE_DELIVERY_REPORT_SQL = " UNION ALL ".join(
    [
        _duplicates("flights", "flight_events", idt("event_id")),
        _duplicates("weather", "weather_events", idt("weather_event_id")),
        _duplicates("baggage", "baggage_events", idt("baggage_event_id")),
        _duplicates("aircraft_changes", "aircraft_cdc_events", "cdc_event_id"),
    ]
)


def _lag_rows(feed: str, raw: str, time_col: str) -> str:
    return f"SELECT '{feed}' AS feed, CAST(_ingested_at AS TIMESTAMP) AS arrived, {ts(time_col)} AS event_time FROM {raw}"


INGESTION_LAG_BY_FEED_SQL = f"""
SELECT feed, CAST(arrived AS DATE) AS arrival_date, count(*) AS records, count(event_time) AS timed_records,
       count(*) FILTER (WHERE arrived > event_time + INTERVAL 24 HOURS) AS late_records,
       max(CAST(floor(date_diff('microsecond', event_time, arrived) / 60000000.0) AS BIGINT)) AS max_lag_minutes
FROM ({' UNION ALL '.join([
    _lag_rows('flights', 'flight_events', 'event_time_utc'),
    _lag_rows('weather', 'weather_events', 'observation_time_utc'),
    _lag_rows('baggage', 'baggage_events', 'event_time_utc'),
    _lag_rows('aircraft_changes', 'aircraft_cdc_events', 'effective_time_utc'),
])})
GROUP BY ALL
"""

QUARANTINE_RATE_BY_BATCH_SQL = f"""
SELECT batch_id, count(*) AS raw_rows, count(quarantine_reason) AS quarantined_rows,
       {half_up_pct('count(quarantine_reason)', 'count(*)')} AS quarantine_rate_pct
FROM ({FLIGHTS_TAGGED_SQL}) GROUP BY batch_id
"""
