"""Status feeds, XML topology, approximate aggregates and lake reloads."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from farebox.operators import changes as CH
from farebox.plans import journeys as journey_jobs
from farebox.plans import lake as lake_jobs
from farebox.plans import status as status_jobs
from farebox.sources import lake as L
from farebox.sources import status_feed as S
from farebox.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)


def _polls(spark, rows):
    return spark.createDataFrame(
        [(i, "status", T0, T0, code, body) for i, (code, body) in enumerate(rows)],
        "poll_id long, endpoint string, requested_at timestamp, received_at timestamp, "
        "http_status int, body string")


def test_flatten_uses_first_status_and_tolerates_empty_lists(spark):
    # Made-up response bodies for the test, including a truncated one.
    polls = _polls(spark, [
        (200, json.dumps([
            {"id": "a", "name": "A", "lineStatuses": [
                {"statusSeverityDescription": "Minor Delays", "reason": "r"},
                {"statusSeverityDescription": "Good Service"}]},
            {"id": None, "name": " B ", "lineStatuses": []},
            {"name": "C"}])),
        (200, '[{"id": "x", "name": "X", "lineSta'),
        (503, '{"httpStatusCode": 503}'),
    ])
    recs = {r["entry_index"]: r for r in S.status_records(polls).collect()}
    assert recs[0]["status"] == "Minor Delays" and recs[0]["reason"] == "r"
    assert recs[1]["line_id"] is None and recs[1]["status"] is None
    assert recs[1]["line_name"] == " B "
    assert recs[2]["status"] is None
    keys = [r["key"] for r in S.keyed_records(S.status_records(polls)).collect()]
    assert sorted(keys) == ["a", "default", "default"]
    value = json.loads(S.keyed_records(S.status_records(polls)).first()["value"])
    assert set(value) == {"line_id", "line_name", "status", "reason", "timestamp"}
    summary = {r["poll_id"]: r for r in S.run_summary(polls).collect()}
    assert summary[0]["succeeded"] and summary[0]["records_processed"] == 3
    assert not summary[1]["succeeded"] and summary[1]["error"]
    assert summary[2]["status_code"] == 500
    kinds = {r["poll_id"]: r["failure"] for r in S.poll_failures(polls).collect()}
    assert kinds == {1: "malformed_body", 2: "http_error"}


def test_run_summary_job_covers_every_poll(spark, sf001):
    out = status_jobs.ingest_run_summary(spark, sf001)
    polls = read_table(spark, sf001, "status_polls")
    assert out.count() == polls.select("poll_id").distinct().count()
    assert out.where(~F.col("succeeded") & F.col("error").isNull()).count() == 0


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_duration_quantiles_within_rank_tolerance(spark, sf001):
    out = {r["transport_mode"]: r for r in journey_jobs.journey_duration_quantiles(spark, sf001)
           .collect()}
    from farebox.functions.columns import clean_mode
    j = read_table(spark, sf001, "journeys")
    rows = (j.where((F.col("journey_duration") > 0) & F.col("transport_mode").isNotNull())
            .select(clean_mode(F.col("transport_mode")).alias("m"), "journey_duration").collect())
    by_mode = {}
    for r in rows:
        by_mode.setdefault(r["m"], []).append(r["journey_duration"])
    assert set(out) == set(by_mode)
    for mode, vals in by_mode.items():
        assert out[mode]["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, out[mode][col]), (mode, col)


def test_approx_distinct_ids_within_five_percent(spark, sf001):
    approx = journey_jobs.approx_distinct_journeys_by_day(spark, sf001)
    exact = (read_table(spark, sf001, "journeys").where(F.col("timestamp").isNotNull())
             .groupBy(F.to_date("timestamp").alias("date"))
             .agg(F.count_distinct("journey_id").alias("exact")))
    joined = approx.join(exact, "date").collect()
    assert len(joined) == approx.count()
    for r in joined:
        assert abs(r["approx_distinct_ids"] - r["exact"]) <= 0.05 * r["exact"]


def test_partition_overwrite_is_idempotent(spark, sf001, scratch):
    lake = f"{scratch}/lake"
    L.write_journey_lake(read_table(spark, sf001, "journeys"), lake, f"{scratch}/rej")
    typed = lake_jobs._typed(spark, sf001)
    lake_jobs.load_csv_to_lake(typed, lake, f"{scratch}/r1")
    once = sorted(map(tuple, L.read_lake(spark, lake).collect()), key=repr)
    lake_jobs.load_csv_to_lake(typed, lake, f"{scratch}/r2")
    twice = sorted(map(tuple, L.read_lake(spark, lake).collect()), key=repr)
    assert once == twice


def test_apply_changes_latest_wins_and_delete_removes(spark):
    schema = ("journey_id string, timestamp timestamp, transport_mode string, "
              "station_start string, station_end string, passenger_count int, "
              "journey_duration int, fare_amount decimal(10,2), is_peak boolean, "
              "day_of_week int")
    base = spark.createDataFrame([("a", T0, "Bus", "x", "y", 1, 5, None, None, 1),
                                  ("b", T0, "Bus", "x", "y", 1, 5, None, None, 1),
                                  (None, T0, "Bus", "x", "y", 9, 5, None, None, 1)], schema)
    changes = spark.createDataFrame([
        (1, "U", T0, "a", T0, "Bus", "x", "y", 2, 5, None, None, 1),
        (2, "D", T0, "a", None, None, None, None, None, None, None, None, None),
        (3, "U", T0, "c", T0, "DLR", "x", "y", 7, 5, None, None, 1),
        (4, "U", T0, "b", T0, "Bus", "x", "y", 3, 5, None, None, 1),
    ], "change_seq long, op string, changed_at timestamp, " + schema)
    out = {(r["journey_id"], r["passenger_count"]) for r in CH.apply_changes(base, changes)
           .collect()}
    assert out == {("b", 3), ("c", 7), (None, 9)}
