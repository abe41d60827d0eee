"""Reference SQL (DuckDB dialect) stating what the gold queries and reports return.

Averages and percentages use integer arithmetic for half-up rounding of the
exact ratio, as the Spark jobs do.
"""

from tarmac.plans.silver_sql import FLIGHTS_CLEAN_SQL, FLIGHTS_QUARANTINE_SQL, FLIGHTS_TAGGED_SQL, WEATHER_CLEAN_SQL


def half_up(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero to two decimals, as DOUBLE."""
    return (
        f"CASE WHEN ({den}) <> 0 THEN sign({num}) * ((200 * abs(CAST({num} AS HUGEINT)) + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT))) / 100.0 END"
    )


def half_up_pct(part: str, whole: str) -> str:
    return half_up(f"100 * CAST({part} AS HUGEINT)", whole)


FLIGHT_OPERATIONS_SUMMARY_SQL = f"""
SELECT CAST(scheduled_departure_utc AS DATE) AS flight_date, airline_code, origin_airport,
       destination_airport, status, count(*) AS flight_count,
       count(*) FILTER (WHERE delay_minutes > 15) AS delayed_flight_count,
       count(*) FILTER (WHERE delay_minutes <= 15) AS on_time_flight_count,
       {half_up('sum(delay_minutes)', 'count(delay_minutes)')} AS average_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes
FROM ({FLIGHTS_CLEAN_SQL})
GROUP BY ALL
"""

LATEST_WEATHER_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY airport_code
            ORDER BY observation_time_utc DESC NULLS LAST, weather_event_id DESC NULLS LAST) AS rn
  FROM ({WEATHER_CLEAN_SQL})
) WHERE rn = 1
"""

FLIGHTS_WITH_ROUTES_SQL = f"""
SELECT f.*, try_cast(trunc(r.distance_miles) AS INTEGER) AS distance_miles,
       try_cast(r.scheduled_duration_minutes AS INTEGER) AS scheduled_duration_minutes
FROM ({FLIGHTS_CLEAN_SQL}) f LEFT JOIN routes r ON f.route_id = r.route_id
"""

FLIGHTS_WITH_WEATHER_SQL = f"""
SELECT f.*, w.temperature_f, w.wind_speed_mph, w.visibility_miles, w.precipitation_inches, w.weather_severity
FROM ({FLIGHTS_WITH_ROUTES_SQL}) f LEFT JOIN ({LATEST_WEATHER_SQL}) w ON f.origin_airport = w.airport_code
"""

DEPARTURE_TIME_FEATURES_SQL = f"""
SELECT event_id, scheduled_departure_utc, CAST(scheduled_departure_utc AS DATE) AS flight_date,
       CAST(hour(scheduled_departure_utc) AS INTEGER) AS departure_hour,
       CAST(dayofweek(scheduled_departure_utc) + 1 AS INTEGER) AS departure_day_of_week
FROM ({FLIGHTS_CLEAN_SQL})
"""

DELAY_LABEL_SQL = f"""
SELECT event_id, delay_minutes, CASE WHEN delay_minutes > 15 THEN 1 ELSE 0 END AS is_delayed
FROM ({FLIGHTS_CLEAN_SQL})
"""

FLIGHT_DELAY_FEATURES_SQL = f"""
SELECT event_id, flight_id, airline_code, origin_airport, destination_airport, aircraft_id, status,
       scheduled_departure_utc, CAST(hour(scheduled_departure_utc) AS INTEGER) AS departure_hour,
       CAST(dayofweek(scheduled_departure_utc) + 1 AS INTEGER) AS departure_day_of_week,
       distance_miles, scheduled_duration_minutes, temperature_f, wind_speed_mph, visibility_miles,
       precipitation_inches, weather_severity, delay_minutes,
       CASE WHEN delay_minutes > 15 THEN 1 ELSE 0 END AS is_delayed
FROM ({FLIGHTS_WITH_WEATHER_SQL})
"""

ROUTE_DELAY_ANALYSIS_SQL = f"""
SELECT origin_airport, destination_airport, count(*) AS flight_count,
       count(*) FILTER (WHERE is_delayed = 1) AS delayed_flight_count,
       {half_up_pct('count(*) FILTER (WHERE is_delayed = 1)', 'count(*)')} AS delay_rate_pct,
       {half_up('sum(delay_minutes)', 'count(delay_minutes)')} AS average_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes
FROM ({FLIGHT_DELAY_FEATURES_SQL})
GROUP BY ALL
"""

DELAY_VALIDATION_SQL = f"""
SELECT count(*) AS total_flights,
       count(*) FILTER (WHERE delay_minutes > 15) AS delayed_flights,
       count(*) FILTER (WHERE delay_minutes <= 15) AS on_time_flights,
       count(*) FILTER (WHERE is_delayed IS DISTINCT FROM (CASE WHEN delay_minutes > 15 THEN 1 ELSE 0 END))
         AS incorrect_delay_flags,
       {half_up_pct('count(*) FILTER (WHERE delay_minutes > 15)', 'count(*)')} AS delay_rate_pct
FROM ({FLIGHT_DELAY_FEATURES_SQL})
"""

FEATURE_QUALITY_CHECKS_SQL = f"""
SELECT count(*) AS feature_rows, count(DISTINCT event_id) AS distinct_event_ids,
       count(DISTINCT flight_id) AS distinct_flight_ids,
       count(*) FILTER (WHERE flight_id IS NULL) AS null_flight_ids,
       count(*) FILTER (WHERE origin_airport IS NULL) AS null_origins,
       count(*) FILTER (WHERE destination_airport IS NULL) AS null_destinations,
       count(*) FILTER (WHERE delay_minutes < 0) AS negative_delays,
       count(*) FILTER (WHERE is_delayed IS NULL OR is_delayed NOT IN (0, 1)) AS invalid_flags
FROM ({FLIGHT_DELAY_FEATURES_SQL})
"""

DELAY_STATISTICS_SQL = f"""
SELECT min(delay_minutes) AS minimum_delay_minutes, max(delay_minutes) AS maximum_delay_minutes,
       {half_up('sum(delay_minutes)', 'count(delay_minutes)')} AS average_delay_minutes
FROM ({FLIGHT_DELAY_FEATURES_SQL})
"""

DELAY_BY_WEATHER_SEVERITY_SQL = f"""
SELECT weather_severity, count(*) AS flight_rows, count(*) FILTER (WHERE is_delayed = 1) AS delayed,
       {half_up_pct('count(*) FILTER (WHERE is_delayed = 1)', 'count(*)')} AS delay_rate_pct,
       {half_up('sum(delay_minutes)', 'count(delay_minutes)')} AS average_delay_minutes
FROM ({FLIGHT_DELAY_FEATURES_SQL})
GROUP BY ALL
"""

LAYER_RECONCILIATION_SQL = f"""
WITH raw AS (SELECT count(*) AS n FROM flight_events),
     cln AS (SELECT count(*) AS n FROM ({FLIGHTS_CLEAN_SQL})),
     qua AS (SELECT count(*) AS n FROM ({FLIGHTS_QUARANTINE_SQL})),
     dup AS (SELECT coalesce(sum(c - 1), 0) AS n FROM (
               SELECT count(*) AS c FROM ({FLIGHTS_TAGGED_SQL}) WHERE quarantine_reason IS NULL GROUP BY event_id)),
     smm AS (SELECT coalesce(sum(flight_count), 0) AS n FROM ({FLIGHT_OPERATIONS_SUMMARY_SQL})),
     fea AS (SELECT count(*) AS n FROM ({FLIGHT_DELAY_FEATURES_SQL}))
SELECT raw.n AS raw_flights, cln.n AS clean_flights, qua.n AS quarantined_flights,
       CAST(dup.n AS BIGINT) AS duplicates_removed, CAST(smm.n AS BIGINT) AS summarized_flights,
       fea.n AS feature_rows,
       raw.n = cln.n + qua.n + dup.n AS raw_balanced, smm.n = cln.n AS summary_balanced,
       fea.n = cln.n AS features_balanced
FROM raw, cln, qua, dup, smm, fea
"""
