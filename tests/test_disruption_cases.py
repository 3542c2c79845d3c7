"""Status sequences that cross midnight, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from farebox.operators import disruptions as D

GOOD, MINOR, SEVERE = "Good Service", "Minor Delays", "Severe Delays"


def _at(day, hour):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def _records(spark, rows):
    """Rows of line, day of January 2024, hour and status."""
    return spark.createDataFrame(
        [(line, _at(day, hour), f"{day:02}-{hour:02}", 0, status) for line, day, hour, status in rows],
        "line_id string, timestamp timestamp, poll_id string, entry_index int, status string")


HISTORY = [
    ("red", 1, 8, GOOD), ("red", 1, 9, MINOR), ("red", 1, 10, SEVERE), ("red", 1, 23, MINOR),
    ("red", 2, 1, MINOR),  # a whole day of one status
    ("red", 4, 0, MINOR), ("red", 4, 5, GOOD), ("red", 4, 6, MINOR),
    ("red", 5, 7, SEVERE), ("red", 5, 8, SEVERE),
    ("blue", 1, 8, SEVERE), ("blue", 2, 8, GOOD), ("blue", 3, 8, GOOD),
    (None, 1, 8, MINOR), ("blue", 2, 9, None),
]


def _hours(value):
    return value and (value.day, value.hour)


def test_intervals_run_on_over_midnight(spark):
    found = {(r.line_id, r.status, _hours(r.start_time), _hours(r.end_time), r.poll_count)
             for r in D.disruption_intervals(_records(spark, HISTORY)).collect()}
    assert found == {
        ("red", MINOR, (1, 9), (1, 10), 1), ("red", SEVERE, (1, 10), (1, 23), 1),
        ("red", MINOR, (1, 23), (4, 5), 3), ("red", MINOR, (4, 6), (5, 7), 1),
        ("red", SEVERE, (5, 7), None, 2), ("blue", SEVERE, (1, 8), (2, 8), 1)}


def test_a_change_overnight_is_a_transition_and_a_new_day_is_not(spark):
    messages = _records(spark, HISTORY + HISTORY[:3]).withColumnRenamed("timestamp", "event_time")
    found = {(r.line_id, _hours(r.event_time), r.previous_status, r.status)
             for r in D.status_transitions(messages).collect()}
    assert found == {
        ("red", (1, 9), GOOD, MINOR), ("red", (1, 10), MINOR, SEVERE), ("red", (1, 23), SEVERE, MINOR),
        ("red", (4, 5), MINOR, GOOD), ("red", (4, 6), GOOD, MINOR), ("red", (5, 7), MINOR, SEVERE),
        ("blue", (2, 8), SEVERE, GOOD)}


def test_journeys_meet_the_number_of_lines_disrupted_at_their_start(spark):
    intervals = spark.createDataFrame(
        [("red", _at(1, 22), _at(3, 0)), ("blue", _at(2, 10), _at(2, 12)), ("bus1", _at(2, 0), _at(2, 1))],
        "line_id string, start_time timestamp, end_time timestamp")
    lines = spark.createDataFrame([("red", "Underground"), ("blue", "Underground"), ("bus1", "Bus")],
                                  "line_id string, transport_mode string")
    journeys = spark.createDataFrame(
        [(f"{day}-{hour}", _at(day, hour), "Underground")
         for day, hour in [(1, 21), (1, 22), (2, 0), (2, 10), (2, 11), (2, 12), (2, 23), (3, 0)]],
        "journey_id string, timestamp timestamp, transport_mode string")
    found = D.journeys_during_disruption(journeys, D.disruption_segments(intervals, lines)).collect()
    assert {r.journey_id: r.disrupted_lines for r in found} == {
        "1-22": 1, "2-0": 1, "2-10": 2, "2-11": 2, "2-12": 1, "2-23": 1}
    assert len(found) == 6


def test_arrival_lag_quantiles_per_line(spark):
    rows = [("red", _at(1, 8), _at(1, 8) + dt.timedelta(seconds=s)) for s in range(1, 101)]
    rows += [("blue", _at(1, 8), _at(1, 8)), (None, _at(1, 8), _at(1, 9))]
    found = D.arrival_lag_quantiles(spark.createDataFrame(
        rows, "line_id string, event_time timestamp, arrival_time timestamp")).collect()
    assert {tuple(r) for r in found} == {("red", 100, 50.0, 95.0, 99.0), ("blue", 1, 0.0, 0.0, 0.0)}
