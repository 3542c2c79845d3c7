"""Stream jobs on late, repeated, future-dated and split input, with restarts between files."""

from __future__ import annotations

import datetime as dt
import json
import random

from farebox.operators import disruptions as D
from farebox.schemas import CSV_LINES_SCHEMA, STATUS_MESSAGES_SCHEMA, STATUS_POLLS_SCHEMA
from farebox.sources import landed_csv as C
from farebox.sources import status_feed as S
from farebox.streaming import disruptions, jobs

T0 = dt.datetime(2024, 1, 10, 8, tzinfo=dt.timezone.utc)


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _poll(poll_id, days=0, status=200):
    # A made-up response body.
    body = json.dumps([{"id": f"line-{poll_id}", "name": "L", "lineStatuses": []}])
    at = T0 + dt.timedelta(days=days)
    return poll_id, "status", T0, at, status, body


def test_each_poll_is_ingested_once_however_late(spark, scratch):
    landings = [[_poll(1, 5), _poll(1, 5), _poll(2, 5, status=503)],
                [_poll(3, 0), _poll(1, 9)],
                [_poll(2, 20), _poll(4, 20)]]
    for rows in landings:
        _land(spark, f"{scratch}/landing", rows, STATUS_POLLS_SCHEMA)
        jobs.run_status_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    records = jobs.read_status_records(spark, f"{scratch}/out").collect()
    assert sorted(r.poll_id for r in records) == [1, 3, 4]
    log = spark.read.parquet(f"{scratch}/out/run_log").collect()
    assert sorted((r.poll_id, r.succeeded) for r in log) == [(1, True), (2, False), (3, True), (4, True)]


def test_landed_polls_are_read_once(spark, scratch, monkeypatch):
    rows_read, run = [], jobs._run

    def watched(query):
        run(query)
        rows_read.append(sum(progress.numInputRows for progress in query.recentProgress))

    monkeypatch.setattr(jobs, "_run", watched)
    _land(spark, f"{scratch}/landing", [_poll(1), _poll(2), _poll(2), _poll(3, status=503)], STATUS_POLLS_SCHEMA)
    jobs.run_status_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    assert rows_read == [4]
    assert jobs.read_status_records(spark, f"{scratch}/out").count() == 2


def test_polls_without_id_status_or_body_are_ingested(spark, scratch):
    odd = [_poll(None), _poll(1, status=None), (2, "status", T0, T0, 200, None), (3, "status", None, T0, 200, "[{}]")]
    _land(spark, f"{scratch}/landing", odd, STATUS_POLLS_SCHEMA)
    jobs.run_status_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    records = jobs.read_status_records(spark, f"{scratch}/out").collect()
    assert {(r.poll_id, r.line_id, r.timestamp is None) for r in records} == {(None, "line-None", False), (3, None, True)}
    log = spark.read.parquet(f"{scratch}/out/run_log").collect()
    assert {(r.poll_id, r.succeeded, r.records_processed, r.date is None) for r in log} == {
        (1, True, None, False), (2, False, None, False), (3, True, 1, True)}


def _message(sequence, event_minute, arrival_minute, line="a", status="Good Service"):
    event = (T0 + dt.timedelta(minutes=event_minute)).strftime("%Y-%m-%dT%H:%M:%S")
    data = json.dumps({"line_id": line, "line_name": "A", "status": status, "timestamp": event})
    return str(sequence), "s0", line, T0 + dt.timedelta(minutes=arrival_minute), data


def test_future_dated_message_drops_no_window_count(spark, scratch):
    landings = [[_message(1, 1, 1), _message(2, 240, 2)],
                [_message(3, 5, 5), _message(1, 1, 1), _message(4, 6, 37)],
                [_message(5, 100, 100), _message(6, 14, 44)]]
    finals = []
    for rows in landings:
        _land(spark, f"{scratch}/landing", rows, STATUS_MESSAGES_SCHEMA)
        jobs.run_status_window_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
        finals.append({r.window_start.minute: r.message_count
                       for r in jobs.final_windows(spark, f"{scratch}/out").collect()})
    # Messages 1, 3 and 6 are on time; 4 arrives 31 minutes late.
    assert finals == [{}, {}, {0: 3}]
    still_open = jobs.open_windows(spark, f"{scratch}/out").collect()
    assert sorted(r.message_count for r in still_open) == [1, 1]


def test_file_landing_out_of_order_corrects_a_final_window(spark, scratch):
    for rows in [[_message(1, 1, 1), _message(2, 90, 90)], [_message(3, 2, 2)]]:
        _land(spark, f"{scratch}/landing", rows, STATUS_MESSAGES_SCHEMA)
        jobs.run_status_window_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    assert [r.message_count for r in jobs.final_windows(spark, f"{scratch}/out").collect()] == [2]


def test_latest_status_compares_sequence_numbers_of_any_length(spark):
    long = "4" + "9" * 55
    messages = spark.createDataFrame([
        _message(long, 1, 1, status="old"), _message("5" + "0" * 55, 1, 1, status="new"),
        _message("0" * 60 + "7", 1, 1, status="small")], STATUS_MESSAGES_SCHEMA)
    assert D.latest_status(S.decode_messages(messages)).first().status == "new"


HEADER = ("journey_id,timestamp,transport_mode,station_start,station_end,passenger_count,"
          "journey_duration,fare_amount,is_peak,day_of_week")


def _line(name, number, text=None):
    text = text or f"{name}-{number},2024-01-10 08:00:00,Bus,A,B,1,5,2.50,True,3"
    return name, T0, number, text


def test_lines_wait_for_a_header_that_lands_later(spark, scratch):
    landings = [[_line("f", 2), _line("g", 1, HEADER), _line("g", 2)],
                [_line("f", 3), _line("f", 1, HEADER)],
                [_line("f", 4), _line("g", 3)]]
    for rows in landings:
        _land(spark, f"{scratch}/landing", rows, CSV_LINES_SCHEMA)
        jobs.run_incremental_load(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/r",
                                  f"{scratch}/ck", f"{scratch}/held")
        jobs.run_journey_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/counts",
                                       f"{scratch}/ck2", f"{scratch}/held2")
    loaded = jobs.read_incremental_target(spark, f"{scratch}/t").collect()
    assert sorted(r.journey_id for r in loaded) == ["f-2", "f-3", "f-4", "g-2", "g-3"]
    assert [r.journey_count for r in jobs.read_hourly_counts(spark, f"{scratch}/counts").collect()] == [5]


def test_lines_without_file_date_or_text_are_kept_apart(spark, scratch):
    undated = [("u", None, 1, HEADER), ("u", None, 2, _line("u", 2)[3]), ("u", None, 3, None)]
    for rows in [[_line(None, 1, HEADER), _line(None, 2), _line("f", 2), ("f", T0, None, "x")],
                 [_line("f", 1, HEADER), _line("f", 1, HEADER), _line("f", 2), *undated]]:
        _land(spark, f"{scratch}/landing", rows, CSV_LINES_SCHEMA)
        jobs.run_incremental_load(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/r",
                                  f"{scratch}/ck", f"{scratch}/held")
    loaded = jobs.read_incremental_target(spark, f"{scratch}/t").collect()
    assert sorted(r.journey_id for r in loaded) == ["f-2", "f-2", "u-2"]


def test_lines_meet_their_headers_without_a_shuffle(spark, scratch, monkeypatch):
    plans, scan = [], C.scan_lines

    def watched(*lines):
        scanned = scan(*lines)
        plans.append(scanned._jdf.queryExecution().executedPlan().toString())
        return scanned

    monkeypatch.setattr(C, "scan_lines", watched)
    _land(spark, f"{scratch}/landing", [_line("f", 1, HEADER), _line("f", 2)], CSV_LINES_SCHEMA)
    jobs.run_incremental_load(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/r",
                              f"{scratch}/ck", f"{scratch}/held")
    assert [r.journey_id for r in jobs.read_incremental_target(spark, f"{scratch}/t").collect()] == ["f-2"]
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0] and "BroadcastHashJoin" in plans[0]


def test_body_is_an_array_only_as_a_whole(spark):
    # Made-up bodies, some damaged on purpose.
    bodies = {'\n [{"id": 7}] ': 1, "[1,2]": 2, "[]": 0, '[{"id": "x"}] junk': None,
              '[1]] junk': None, '[1],"b":2': None, "[1],[2]": None, '[{"id": "x"': None,
              '{"a": [1]}': None, "": None, "[{'id': 'x'}]": None, '[{"id": NaN}]': None,
              '["{\\"id\\": \\"t\\"}", {"id": "o"}]': 2, '[null, {"id": "y", "lineStatuses": "none"}]': 2}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = {r.body: r.entries for r in rows.select("body", S.decoded_body(rows.body).alias("entries")).collect()}
    assert {b: None if e is None else len(e) for b, e in found.items()} == bodies
    assert found['\n [{"id": 7}] '][0].id == "7"
    assert found['[null, {"id": "y", "lineStatuses": "none"}]'][1].id == "y"
    assert [e and e.id for e in found['["{\\"id\\": \\"t\\"}", {"id": "o"}]']] == [None, "o"]


def _land_in_turn(spark, folder, messages, cuts, run):
    """Land messages in order of arrival, in parts that end at ``cuts``, with a run after each."""
    for start, end in zip([0, *cuts], [*cuts, len(messages)]):
        _land(spark, folder, messages[start:end], STATUS_MESSAGES_SCHEMA)
        run()


def _made_up_messages(delays, seed):
    """Invented status messages of three lines, some late, some repeated, in order of arrival."""
    pick = random.Random(seed)
    rows = []
    for n in range(60):
        event = pick.randrange(0, 3000, 20)
        rows.append(_message(n, event, event + pick.choice(delays), pick.choice("abc"),
                             pick.choice(["Good Service", "Good Service", "Severe Delays", "Part Closure"])))
    return sorted(rows + rows[:5], key=lambda row: row[3])


def _timeline(messages, delay):
    """Per line, its times in order with the disrupted status or None."""
    points = {}
    for _, _, line, arrival, data in messages:
        record = json.loads(data)
        at = dt.datetime.fromisoformat(record["timestamp"]).replace(tzinfo=dt.timezone.utc)
        if arrival - at <= dt.timedelta(minutes=delay):
            points.setdefault(line, {}).setdefault(at, set()).add(record["status"])
    return {line: [(at, min(found - {"Good Service"}, default=None)) for at, found in sorted(times.items())]
            for line, times in points.items()}


def test_each_disruption_event_is_sent_once_across_restarts(spark, scratch):
    messages = _made_up_messages([0, 5, 29, 31, 200], seed=5)
    sent = []

    def run():
        disruptions.run_line_disruption_events(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
        now = {tuple(r) for r in disruptions.sent_events(spark, f"{scratch}/out").collect()}
        assert not sent or sent[-1] <= now
        sent.append(now)

    _land_in_turn(spark, f"{scratch}/landing", messages, [20, 45], run)
    expected = []
    for line, points in _timeline(messages, 30).items():
        for (_, before), (at, status) in zip([(None, None), *points], points):
            if bool(before) != bool(status):
                expected.append((line, at.replace(tzinfo=None), "start" if status else "end", status))
    found = disruptions.sent_events(spark, f"{scratch}/out").unionByName(
        disruptions.expected_events(spark, f"{scratch}/out")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert 0 < len(sent[0]) < len(sent[-1])


def test_live_journeys_meet_disruptions_whichever_stream_is_ahead(spark, scratch):
    messages = _made_up_messages([0, 60, 2879, 2881], seed=8)
    # Invented journeys, one every 37 minutes, beyond the end of the period too.
    until = T0 + dt.timedelta(minutes=3000)
    times = [T0 + dt.timedelta(minutes=m) for m in range(-100, 3300, 37)]
    text = [f"j{n},{at:%Y-%m-%d %H:%M:%S},{'DLR' if n % 3 else 'Bus'},A,B,1,5,2.50,True,3"
            for n, at in enumerate(times)]
    files = [[_line("f", 1, HEADER), *[_line("f", n + 2, line) for n, line in enumerate(text[:60])]],
             [_line("g", 1, HEADER), *[_line("g", n + 2, line) for n, line in enumerate(text[60:])],
              _line("g", 999, text[0])]]
    lines = spark.createDataFrame([("a", "DLR"), ("b", "DLR"), ("c", "Bus")], "line_id string, transport_mode string")
    _land(spark, f"{scratch}/journeys", files[0], CSV_LINES_SCHEMA)

    def run():
        disruptions.run_journeys_during_disruption(
            spark, f"{scratch}/journeys", f"{scratch}/messages", lines, f"{scratch}/out", f"{scratch}/ck", until)

    _land_in_turn(spark, f"{scratch}/messages", messages, [30], run)
    decided = disruptions.decided_journeys(spark, f"{scratch}/out").count()
    _land(spark, f"{scratch}/journeys", files[1], CSV_LINES_SCHEMA)
    run()
    expected = []
    timeline = _timeline(messages, 2880)
    for n, at in [*enumerate(times), (0, times[0])]:
        count = 0
        for line in ("ab" if n % 3 else "c"):
            points = timeline[line]
            ends = [*[p[0] for p in points[1:]], until]
            count += any(status and start <= at < end for (start, status), end in zip(points, ends))
        if count:
            expected.append((f"j{n}", count))
    found = disruptions.decided_journeys(spark, f"{scratch}/out").unionByName(
        disruptions.undecided_journeys(spark, lines, f"{scratch}/out", until)).collect()
    assert sorted((r.journey_id, r.disrupted_lines) for r in found) == sorted(expected)
    assert 0 < decided < len(expected)
