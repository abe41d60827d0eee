"""Matching of events that two systems report under different ids; all rows are made up for the tests."""

from tarmac.plans.event_matching import match_events

SCHEMA = (
    "id string, flight_number string, scheduled_departure_utc timestamp, airline_code string, origin_airport string, destination_airport string,"
    " scheduled_arrival_utc timestamp, gate string, status string, delay_minutes int, source_system string, event_time_utc timestamp"
)


def _row(name, number, hour, status, minute, gate="A1", seconds=0, **changed):
    moment = lambda h, m=0, s=0: f"2024-03-01 {h:02}:{m:02}:{s:02}"
    row = dict(
        id=name, flight_number=number, scheduled_departure_utc=moment(hour), airline_code=number and "AA", origin_airport="SEA", destination_airport="SFO",
        scheduled_arrival_utc=moment(hour + 2), gate=gate, status=status, delay_minutes=5, source_system="ops", event_time_utc=moment(hour, minute, seconds),
    )
    return row | changed


def _events(spark, rows, key):
    names = [part.split()[0] for part in SCHEMA.split(",")]
    text = ", ".join(f"{n} string" for n in names)
    events = spark.createDataFrame([tuple(None if r[n] is None else str(r[n]) for n in names) for r in rows], text)
    typed = [f"CAST({part.split()[0]} AS {part.split()[1]}) AS {part.split()[0]}" for part in SCHEMA.split(",")]
    return events.selectExpr(*typed).withColumnRenamed("id", key)


def _matches(spark, ours, theirs):
    found = match_events(_events(spark, ours, "event_id"), _events(spark, theirs, "other_event_id")).collect()
    assert all(0 <= r.match_probability <= 1 for r in found)
    return sorted((r.event_id, r.other_event_id) for r in found)


def test_events_match_by_content_also_where_a_value_is_missing(spark):
    ours = [_row(f"e{h}{s[0]}", f"AA{100 + h}", h, s, m, gate=f"A{h}") for h in range(1, 9) for s, m in (("BOARDING", 0), ("DEPARTED", 20))]
    theirs = [
        _row("x1", "101", 1, "DEPARTED", 22, gate="A1", seconds=59),
        _row("x2", "102", 2, "BOARDING", 3, gate="A2", scheduled_departure_utc=None),
        _row("x3", None, 3, "DEPARTED", 20, gate="A3"),
        _row("x4", "104", 4, "DEPARTED", 20, gate="A4", event_time_utc=None),
        _row("x5", "105", 5, "BOARDING", 10, gate="A5"),  # too late for one event, too early for the other
        _row("x6", "999", 6, "BOARDING", 0, gate="A6"),
        _row("x7", None, 7, "BOARDING", 0, gate="A7", scheduled_departure_utc=None),
    ]
    assert _matches(spark, ours, theirs) == [("e1D", "x1"), ("e2B", "x2"), ("e3D", "x3"), ("e4D", "x4")]


def test_repeated_records_match_once_and_empty_tables_not_at_all(spark):
    event, copies = _row("e", "AA7", 1, "BOARDING", 0), [_row(f"x{i}", "7", 1, "BOARDING", 1) for i in range(3)]
    assert _matches(spark, [event], copies) == [("e", "x0")]
    assert _matches(spark, [], copies) == _matches(spark, [event], []) == []
