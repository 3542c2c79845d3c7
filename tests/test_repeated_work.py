"""Costly steps are done once per row, so that jobs grow no faster than their input."""

from __future__ import annotations

import datetime as dt
import json

from farebox.functions.columns import utc_timestamp
from farebox.operators import disruptions, impact
from farebox.plans import quality
from farebox.schemas import JOURNEY_SCHEMA
from farebox.sources import landed_csv, status_feed

NOON = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _polls(spark):
    # Made up for the test; the text entry looks like an object but is none.
    line = {"id": "amber", "name": "Amber", "lineStatuses": [{"statusSeverityDescription": "Minor Delays"}]}
    bodies = [json.dumps([line, json.dumps(line), 7, None, line]), "[]", "not JSON"]
    return spark.createDataFrame([(n, NOON + dt.timedelta(minutes=n), 200, body) for n, body in enumerate(bodies)],
                                 "poll_id long, requested_at timestamp, http_status int, body string")


def test_accepted_lines_are_typed_once(spark):
    lines = spark.createDataFrame([("a.csv", NOON, 1, "timestamp,journey_id"), ("a.csv", NOON, 2, "2024-01-05 09:00:00,J1"),
                                   ("a.csv", NOON, 3, "never,J2")],
                                  "file_name string, landed_at timestamp, line_number int, line string")
    accepted = landed_csv.accepted_journeys(landed_csv.typed_lines(landed_csv.scan_lines(lines)))
    assert [row.journey_id for row in accepted.collect()] == ["J1"]
    assert _plan(accepted).count(landed_csv.TIMESTAMP_FORMAT) == 1


def test_poll_entries_are_decoded_once(spark):
    records = status_feed.status_records(_polls(spark))
    assert [(r.poll_id, r.entry_index, r.line_id) for r in records.orderBy("entry_index").collect()] == [
        (0, 0, "amber"), (0, 1, None), (0, 2, None), (0, 3, None), (0, 4, "amber")]
    assert _plan(disruptions.disruption_intervals(records)).count("StructField(lineStatuses") == 1


def test_poll_bodies_are_cut_into_entries_once(spark):
    assert _plan(status_feed.status_records(_polls(spark))).count("from_json(ArrayType(StringType") == 1


def test_run_summary_decodes_each_body_once(spark):
    summary = status_feed.run_summary(_polls(spark))
    assert [(r.succeeded, r.records_processed) for r in summary.orderBy("poll_id").collect()] == [
        (True, 5), (True, 0), (False, None)]
    assert _plan(summary).count("from_json(ArrayType(StringType") == 1


def test_landed_lines_are_shuffled_without_their_fields(spark):
    lines = spark.createDataFrame([("a.csv", NOON, 1, "journey_id,station_start"), ("a.csv", NOON, 2, "J1,Mill Lane"),
                                   ("a.csv", NOON, 3, 'J2,"Mill, ""Old"" Lane"'), ("a.csv", NOON, 4, "J3,")],
                                  "file_name string, landed_at timestamp, line_number int, line string")
    scanned = landed_csv.scan_lines(lines)
    assert {(r.journey_id, r.station_start, r.field_count) for r in scanned.collect()} == {
        ("J1", "Mill Lane", 2), ("J2", 'Mill, "Old" Lane', 2), ("J3", None, 2)}
    after, before = _plan(scanned).split("Join", 1)
    assert "_fields" in after and "_fields" not in before


def test_messages_are_decoded_once(spark):
    data = json.dumps({"line_id": "amber", "status": "Minor Delays", "timestamp": "2024-01-05T11:00:00"})
    messages = spark.createDataFrame([("1", "s", "amber", NOON, data), ("2", "s", "amber", NOON, "{")],
                                     "sequence_number string, shard_id string, partition_key string, "
                                     "arrival_time timestamp, data string")
    on_time = status_feed.decode_messages(messages).where("arrival_time >= event_time")
    assert [(r.line_id, r.event_time.hour) for r in on_time.collect()] == [("amber", 11)]
    assert _plan(on_time).count("from_json(") == 1


def test_impact_reads_disruptions_and_journeys_once_counted(spark, scratch):
    status_feed.status_records(_polls(spark)).write.parquet(f"{scratch}/records")
    intervals = disruptions.disruption_intervals(spark.read.parquet(f"{scratch}/records"))
    spark.createDataFrame([("amber", "Bus")], "line_id string, transport_mode string").write.parquet(f"{scratch}/lines")
    spark.createDataFrame([], JOURNEY_SCHEMA).write.parquet(f"{scratch}/journeys")
    found = impact.line_disruption_journey_impact(
        intervals, spark.read.parquet(f"{scratch}/lines"), spark.read.parquet(f"{scratch}/journeys"),
        utc_timestamp("2024-02-01 00:00:00"))
    assert [row.journey_count for row in found.collect()] == [0]
    assert not [name for name in found.inputFiles() if scratch in name]


def test_each_zone_of_checked_journeys_is_written_by_itself(spark, scratch):
    rows = [("J1", NOON, "Bus", "a", "b", 1, 5), (None, NOON, "Bus", "a", "b", 1, 5)]
    spark.createDataFrame(rows, "journey_id string, timestamp timestamp, transport_mode string, station_start string, "
                                "station_end string, passenger_count int, journey_duration int"
                          ).coalesce(1).write.parquet(f"{scratch}/journeys.parquet")
    checked = quality.quarantine_invalid(spark, scratch)
    assert {(r.journey_id, r.accepted, tuple(r.failed_rules)) for r in checked.collect()} == {
        ("J1", True, ()), (None, False, ("missing_journey_id",))}
    # Files of one write share the middle part of their names.
    writes = {zone: {name.rsplit("/", 1)[1].split("-", 2)[2].split(".")[0] for name in checked.inputFiles() if zone in name}
              for zone in ("accepted=true", "accepted=false")}
    assert all(writes.values()) and not writes["accepted=true"] & writes["accepted=false"]
