"""Delay chains, connections, period figures and overdue flights against plain walks over the same clean flights."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tarmac.plans import analytics, connections, gold, period_figures, rotations, silver
from tarmac.plans.feeds import FLIGHTS, read_raw
from tarmac.session import checkpointed, configure
from tarmac.sources.catalog import Namespaces
from tarmac.streaming import jobs


@pytest.fixture(scope="module")
def folder(spark, tables):
    configure(spark)
    return os.path.join(tables, "odd")


@pytest.fixture(scope="module")
def clean(spark, folder):
    return checkpointed(silver.clean(spark, folder, FLIGHTS))


@pytest.fixture(scope="module")
def flights(clean):
    """The row of each flight's latest event."""
    best = {}
    for r in clean.collect():
        rank = (r.event_time_utc is not None, r.event_time_utc, r.event_id)
        if r.flight_id not in best or rank > best[r.flight_id][0]:
            best[r.flight_id] = rank, r
    return [r for _, r in best.values()]


def _chains(flights):
    rotations_, found = defaultdict(list), {}
    for r in flights:
        if r.aircraft_id is not None and r.scheduled_departure_utc is not None:
            rotations_[r.aircraft_id].append(r)
    for rotation in rotations_.values():
        before = None
        for r in sorted(rotation, key=lambda r: (r.scheduled_departure_utc, r.flight_id)):
            if r.delay_minutes > 15:
                inherits = (
                    before is not None and before.delay_minutes > 15 and before.scheduled_arrival_utc is not None
                    and before.scheduled_arrival_utc + timedelta(minutes=before.delay_minutes) > r.scheduled_departure_utc
                )
                first, position = found[before.flight_id] if inherits else (r.flight_id, 0)
                found[r.flight_id] = first, position + 1
            before = r
    return found


def test_delays_are_traced_to_where_they_began(spark, clean, flights):
    crowded = clean.withColumn("aircraft_id", F.expr("if(hash(flight_id) % 2 = 0, 'AC1', aircraft_id)")).withColumn("delay_minutes", F.lit(900))
    for rows, own in ((clean, flights), (crowded, None)):
        if own is None:
            own = [r for r in analytics.latest(rows, ["flight_id"], ["event_time_utc", "event_id"]).collect()]
        got = {r.flight_id: (r.first_flight_id, r.chain_position) for r in rotations.delay_chains_from(rows).collect()}
        assert got == _chains(own)
    assert max(position for _, position in got.values()) > 20


def test_seat_miles_add_up(spark, folder, flights):
    seats = {r.event_id: r.seat_capacity for r in analytics.aircraft_version_at_departure(spark, folder).collect()}
    miles = defaultdict(list)
    for r in gold.flights_with_routes(spark, folder).select("event_id", "distance_miles").filter("distance_miles IS NOT NULL").collect():
        miles[r.event_id].append(r.distance_miles)
    expected = defaultdict(lambda: [0, 0, 0])
    for r in flights:
        if r.status != "CANCELLED" and r.scheduled_departure_utc is not None:
            group = expected[r.scheduled_departure_utc.date().replace(day=1), r.airline_code]
            group[0] += 1
            if seats[r.event_id] is not None and miles[r.event_id]:
                group[1] += 1
                group[2] += seats[r.event_id] * min(miles[r.event_id])
    got = {(r.flight_month, r.airline_code): [r.flights, r.measured_flights, r.seat_miles] for r in rotations.airline_monthly_seat_miles(spark, folder).collect()}
    assert got == expected and sum(g[2] for g in got.values()) > 0


def test_journeys_arrive_as_early_as_any(clean, flights):
    start = connections.TRAVEL_FROM
    timetable = sorted(
        (r for r in flights if r.status != "CANCELLED" and None not in (r.scheduled_departure_utc, r.scheduled_arrival_utc)
         and r.scheduled_arrival_utc > r.scheduled_departure_utc and r.scheduled_departure_utc >= start),
        key=lambda r: r.scheduled_departure_utc,
    )
    expected = {}
    for origin in {r.origin_airport for r in timetable}:
        arrives = {}
        for r in timetable:
            ready = start if r.origin_airport == origin else arrives.get(r.origin_airport, r.scheduled_departure_utc) + timedelta(minutes=30)
            if ready <= r.scheduled_departure_utc and r.scheduled_arrival_utc < arrives.get(r.destination_airport, r.scheduled_arrival_utc + timedelta(1)):
                arrives[r.destination_airport] = r.scheduled_arrival_utc
        expected |= {(origin, to): at for to, at in arrives.items() if to != origin}
    found = connections.earliest_arrivals(connections.timetable_from(clean), start).collect()
    assert {(r.origin, r.destination): r.arrives for r in found} == expected and len(expected) > 1000
    by_id = {r.flight_id: r for r in timetable}
    for r in found:
        journey = [by_id[f] for f in r.flight_ids]
        assert journey[0].origin_airport == r.origin and journey[-1].destination_airport == r.destination and journey[-1].scheduled_arrival_utc == r.arrives
        for a, b in zip(journey, journey[1:], strict=False):
            assert a.destination_airport == b.origin_airport and a.scheduled_arrival_utc + timedelta(minutes=30) <= b.scheduled_departure_utc


def test_period_figures_from_stored_days_are_close(spark, folder, clean):
    got = period_figures.airline_rolling_28_days(spark, folder, Namespaces.with_prefix("rolling_test")).collect()
    rows = [r for r in clean.collect() if r.airline_code is not None and r.scheduled_departure_utc is not None]
    assert {(r.airline_code, r.flight_date) for r in got} == {(r.airline_code, r.scheduled_departure_utc.date()) for r in rows}
    of_airline = defaultdict(list)
    for r in rows:
        of_airline[r.airline_code].append(r)
    for g in got:
        own = [r for r in of_airline[g.airline_code] if timedelta(0) <= g.flight_date - r.scheduled_departure_utc.date() < timedelta(28)]
        delays = sorted(r.delay_minutes for r in own)
        assert g.flight_events == len(own)
        assert g.distinct_flights == pytest.approx(len({r.flight_id for r in own}), rel=0.05)
        assert g.distinct_aircraft == pytest.approx(len({r.aircraft_id for r in own} - {None}), rel=0.05)
        for share, delay in ((0.5, g.delay_p50), (0.9, g.delay_p90)):
            low, high = delays.index(delay) + 1, len(delays) - delays[::-1].index(delay)
            place, slack = math.ceil(share * len(delays)), max(1, 0.02 * len(delays))
            assert low - slack <= place <= high + slack


def test_overdue_flights_follow_from_what_has_arrived(spark, folder, clean, tmp_path):
    raw = read_raw(spark, folder, FLIGHTS.raw_table)
    store, clock = (jobs.EpochStore(spark, str(tmp_path / name)) for name in ("flights", "clock"))
    source = str(tmp_path / "source")
    for part in (F.month("_ingested_at") > 3, F.month("_ingested_at") <= 3):
        raw.filter(part).write.mode("append").parquet(source)
        for _ in range(2):
            jobs.departures_watch(spark.readStream.schema(raw.schema).parquet(source), store, clock, str(tmp_path / "progress"))
    now, half_hour = max(r._ingested_at for r in raw.collect()), timedelta(minutes=30)
    events = defaultdict(list)
    for r in clean.filter("event_time_utc IS NOT NULL").collect():
        events[r.flight_id].append(r)
    expected = set()
    for flight, own in events.items():
        ahead = [r for r in own if r.status in ("SCHEDULED", "BOARDING", "DELAYED")]
        last = max(ahead, key=lambda r: (r.event_time_utc, r.event_id), default=None)
        if last is not None and last.scheduled_departure_utc is not None:
            due = last.scheduled_departure_utc + timedelta(minutes=last.delay_minutes)
            settled = min((r.event_time_utc for r in own if r not in ahead), default=None)
            if due + half_hour < now and (settled is None or settled > due + half_hour):
                expected.add((flight, due, settled))
    assert {tuple(r) for r in jobs.overdue_alerts(store, clock).collect()} == expected and expected
