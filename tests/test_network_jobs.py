"""Shortest ways, station versions, the warehouse, forecasts and disruptions against plain loops."""

from __future__ import annotations

import datetime as dt
import heapq
import random
import uuid
from collections import defaultdict

import pytest

from farebox.functions.columns import utc_timestamp
from farebox.operators import distinct_counts, forecast, impact, name_repair, network, warehouse
from farebox.schemas import JOURNEY_DATA_SCHEMA

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _utc(value: dt.datetime | None) -> dt.datetime | None:
    return value and value.replace(tzinfo=dt.timezone.utc)


def _journeys(spark, rows):
    """Rows of (timestamp, mode, start, end, passengers, minutes)."""
    return spark.createDataFrame([(f"J{i}", at, mode, a, b, people, minutes, None, None, None)
                                  for i, (at, mode, a, b, people, minutes) in enumerate(rows)], JOURNEY_DATA_SCHEMA)


def _stations(spark, names):
    return spark.createDataFrame([(f"S{n}", n, "Bus", i, 0.5, 0.5) for i, n in enumerate(names)],
                                 "station_code string, station_name string, transport_mode string, zone int,"
                                 " latitude double, longitude double")


def test_fastest_ways_match_a_plain_search(spark):
    rng = random.Random(1)
    # A long line, shortcuts, loops, one-way track, a part that nothing leads to, and rows to ignore.
    track = [(i, i + 1, rng.randint(1, 9)) for i in range(70)] + [(i + 1, i, 5) for i in range(0, 70, 3)]
    track += [(rng.randrange(70), rng.randrange(70), rng.randint(20, 90)) for _ in range(30)]
    track += [(80, 81, 4), (81, 80, 4), (80, 3, 1), (5, 6, None), (5, 60, 0), (6, 61, -4), (7, 7, 1)]
    ahead = defaultdict(list)
    for a, b, seconds in track:
        if seconds and seconds > 0:
            ahead[a].append((b, seconds))
    expected = set()
    for origin in (0, 35, 70, 80, 99):
        best, waiting = {}, [(0, origin)]
        while waiting:
            seconds, at = heapq.heappop(waiting)
            if at not in best:
                best[at] = seconds
                for b, more in ahead[at]:
                    heapq.heappush(waiting, (seconds + more, b))
        expected |= {(f"S{origin}", f"S{b}", seconds) for b, seconds in best.items() if b != origin}
    connections = spark.createDataFrame([(f"S{a}", f"S{b}", s) for a, b, s in track],
                                        "from_code string, to_code string, travel_seconds int")
    origins = spark.createDataFrame([(f"S{i}",) for i in (0, 35, 70, 80, 99)], "from_code string")
    assert {tuple(r) for r in network.fastest_ways(connections, origins).collect()} == expected

    rows = [(DAY, "Bus", " 0", "1 ", 1, 3), (DAY, "Bus", "0", "1", 1, 2), (DAY, "Bus", "1", "1", 1, 4),
            (DAY, "Bus", "0", "80", 1, 3), (DAY, "Bus", "0", "?", 1, 3), (DAY, "Bus", "0", "1", 1, 0), (None, "Bus", "1", "1", 1, 2)]
    found = network.excess_journey_time(_journeys(spark, rows), _stations(spark, ["0", "1", "80"]), connections).collect()
    first = track[0][2]
    assert {tuple(r) for r in found} == {("S0", "S1", 2, 2.5, first, 300 - 2 * first), ("S1", "S1", 2, 3.0, 0, 360)}


def _document(name, hour, *elements):
    stations = "".join(f'<station code="{c}" status="{s}"><name> {n} </name><mode>Bus</mode><zone>{z}</zone>'
                       f"<lat>0.5</lat><lon>0.5</lon><updated>2024-01-{day:02}T00:00:00Z</updated></station>"
                       for c, s, n, z, day in elements)
    return name, DAY + dt.timedelta(hours=hour), f"<stations>{stations}</stations>"


def test_forecast_beats_last_week_and_ignores_later_journeys(spark):
    rng, week = random.Random(5), DAY + dt.timedelta(weeks=6)
    rows = []
    for hour in range(7 * 7 * 24):
        at = DAY + dt.timedelta(hours=hour)
        for mode, busy in (("Bus", 6), (" bus", 1), ("DLR", 1 + at.hour % 5)):
            rows += [(at, mode, "A", "B", 1, 1)] * sum(rng.random() < 0.5 for _ in range(2 * busy))
    forecast_of = lambda kept: {(r.transport_mode, _utc(r.hour_start)): r for r in
                                forecast.hourly_demand_forecast(_journeys(spark, kept), week).collect()}
    found, earlier = forecast_of(rows), forecast_of([r for r in rows if r[0] < week])
    assert len(found) == 672 and all(r.forecast_count >= 0 for r in found.values())
    assert {k: r.forecast_count for k, r in found.items()} == {k: r.forecast_count for k, r in earlier.items()}
    counts = defaultdict(int)
    for at, mode, *_ in rows:
        counts[mode.strip().upper(), at] += 1
    assert all(r.actual_count == counts[mode.upper(), at] for (mode, at), r in found.items())
    last_week = sum(abs(counts[m.upper(), at - dt.timedelta(weeks=1)] - r.actual_count) for (m, at), r in found.items())
    assert sum(abs(r.forecast_count - r.actual_count) for r in found.values()) < 0.9 * last_week


def test_disruption_impact_matches_counting(spark):
    rng = random.Random(8)
    moment = lambda: DAY + dt.timedelta(minutes=rng.randrange(0, 3000, 20))
    rows = [(moment(), rng.choice(["Bus", " BUS", "DLR", None]), "A", "B", rng.choice([None, 1, 2]), 1) for _ in range(500)]
    rows += [(None, "Bus", "A", "B", 1, 1)]
    spans = [(rng.choice(["l1", "l2", "d1", "?"]), "Late", *sorted((moment(), moment()))) for _ in range(40)]
    spans += [("l1", "Late", DAY, None), ("l1", "Late", DAY + dt.timedelta(days=50), None)]
    lines = spark.createDataFrame([("l1", "Bus"), ("l2", "bus "), ("d1", "DLR")], "line_id string, transport_mode string")
    modes, as_of = {"l1": "BUS", "l2": "BUS", "d1": "DLR"}, DAY + dt.timedelta(days=1)
    expected = []
    for line, status, start, end in spans:
        met = [r[4] for r in rows if r[0] and r[1] and r[1].strip().upper() == modes.get(line) and start <= r[0] < (end or as_of)]
        known = [x for x in met if x is not None]
        expected.append((line, status, start, end, len(met), sum(known) if known else None))
    intervals = spark.createDataFrame(spans, "line_id string, status string, start_time timestamp, end_time timestamp")
    found = impact.line_disruption_journey_impact(intervals, lines, _journeys(spark, rows), utc_timestamp("2024-01-02 00:00:00"))
    found = [(*r[:2], _utc(r[2]), _utc(r[3]), *r[4:]) for r in found.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_distinct_journeys_of_any_period(spark):
    rng = random.Random(3)
    rows = [(f"J{rng.randrange(20_000)}", DAY + dt.timedelta(days=rng.choice([0, 1, 2, 5, 40]))) for _ in range(60_000)]
    journeys = lambda found: spark.createDataFrame(found + [(None, DAY), ("J1", None)], "journey_id string, timestamp timestamp")
    table = f"summaries_{uuid.uuid4().hex[:12]}"
    distinct_counts.store_daily_summaries(journeys(rows), table)
    again = [(f"K{i}", DAY) for i in range(500)]
    distinct_counts.store_daily_summaries(journeys(again), table)
    rows = [r for r in rows if r[1] != DAY] + again
    spans = [(0, 0), (0, 1), (0, 40), (3, 4), (2, 39), (-9, 5)]
    day = lambda n: (DAY + dt.timedelta(days=n)).date()
    periods = spark.createDataFrame([(day(a), day(b)) for a, b in spans], "first_date date, last_date date")
    found = {(r.first_date, r.last_date): r.distinct_journeys
             for r in distinct_counts.distinct_in_periods(spark.table(table), periods).collect()}
    for a, b in spans:
        exact = len({i for i, at in rows if day(a) <= at.date() <= day(b)})
        assert abs(found[day(a), day(b)] - exact) <= 0.02 * exact


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_likeliest_station_of_a_misspelt_name(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("ABÉ ", k=rng.randint(1, 7))).strip() or "A"
    stations, names = sorted({word() for _ in range(60)}), sorted({word() for _ in range(200)}) + ["", "A" * 5000]
    expected = set()
    for name in names:
        near = min((_edits(name, s), f"S{s}") for s in stations) if len(name) < 99 else (99, "")
        expected.add((name, near[1], near[0]) if near[0] <= 2 else (name, None, None))
    found = name_repair.likeliest_stations(spark.createDataFrame([(n,) for n in names + [None, names[0]]], "name string"),
                                           _stations(spark, stations)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
