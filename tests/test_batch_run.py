"""The batch run and the quality history, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from farebox.plans.batch import run_batch
from farebox.plans.quality import record_table_quality
from farebox.schemas import CSV_LINES_SCHEMA, JOURNEY_DATA_SCHEMA, STATUS_POLLS_SCHEMA

T0 = dt.datetime(2024, 1, 10, 8, tzinfo=dt.timezone.utc)
HEADER = ("journey_id,timestamp,transport_mode,station_start,station_end,passenger_count,"
          "journey_duration,fare_amount,is_peak,day_of_week")


def _poll(number, minute, **status_by_line):
    at = T0 + dt.timedelta(minutes=minute)
    body = [{"id": line, "name": line, "created": at.isoformat(),
             "lineStatuses": [{"statusSeverityDescription": status}]} for line, status in status_by_line.items()]
    return number, "status", at, at, 200, json.dumps(body)


def test_batch_run_counts_copies_once_and_keeps_unmatched_journeys(spark, scratch):
    texts = [HEADER,
             "j1,2024-01-10 08:05:00,DLR, alpha ,Beta,1,5,2.50,True,3",
             "j2,2024-01-10 08:15:00,DLR,Nowhere,ALPHA,1,5,2.50,True,3",
             "j3,2024-01-10 08:05:00,Tram,Beta,Beta,1,5,2.50,True,3",
             "j4,2024-01-10 08:05:00,,Beta,Beta,1,5,2.50,True,3",
             "j5,2024-01-10 08:05:00,DLR,Beta,Beta,0,5,2.50,True,3",
             "j6,not a time,DLR,Beta,Beta,1,5,2.50,True,3"]
    lines = spark.createDataFrame([(name, T0, n + 1, text) for name in ("f", "f_resend")
                                   for n, text in enumerate(texts)], CSV_LINES_SCHEMA)
    polls = spark.createDataFrame([_poll(1, 0, a="Severe Delays", b="Part Closure"),
                                   _poll(2, 10, a="Severe Delays", b="Good Service"),
                                   _poll(3, 20, a="Good Service")], STATUS_POLLS_SCHEMA)
    stations = spark.createDataFrame([("S1", "Alpha", 1), ("S2", "Beta", None)],
                                     "station_code string, station_name string, zone int")
    rail_lines = spark.createDataFrame([("a", "DLR"), ("b", "DLR")], "line_id string, transport_mode string")
    stored = run_batch(lines, polls, stations, rail_lines, f"{scratch}/run").collect()
    found = {r.journey_id: (r.transport_mode, r.start_code, r.end_code, r.origin_zone, r.disrupted_lines)
             for r in stored}
    assert len(stored) == 4
    assert found == {"j1": ("DLR", "S1", "S2", 1, 2), "j2": ("DLR", None, "S1", None, 1),
                     "j3": ("Tram", "S2", "S2", None, 0), "j4": (None, "S2", "S2", None, 0)}
    assert spark.read.parquet(f"{scratch}/run/totals").first().asDict() == {
        "processed_lines": 12, "rejected_lines": 2, "repeated_rows": 5, "quarantined_rows": 1, "stored_rows": 4}
    failed = spark.read.parquet(f"{scratch}/run/checked").where("NOT accepted").collect()
    assert [(r.journey_id, r.failed_rules) for r in failed] == [("j5", ["valid_passenger_count"])]


def test_checking_a_delivery_again_replaces_its_metrics_only(spark):
    table = f"checked_{uuid.uuid4().hex[:12]}"

    def store(ids):
        rows = [(i, T0, "DLR", "A", "B", 1, 5, None, True, 3) for i in ids]
        spark.createDataFrame(rows, JOURNEY_DATA_SCHEMA).createOrReplaceTempView(table)

    def history():
        rows = spark.table(f"{table}_quality").where("metric = 'uniqueness_score'").collect()
        return {str(r.delivery): (r.value, r.alert) for r in rows}

    first, second = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    store(["a", "a"])
    record_table_quality(spark, table, first, "2024-01-10T08:10:00Z", f"{table}_quality")
    store(["a", "b"])
    record_table_quality(spark, table, second, "2024-01-10T08:10:00Z", f"{table}_quality")
    assert history() == {"2024-01-01": (50.0, True), "2024-02-01": (100.0, False)}
    record_table_quality(spark, table, first, "2024-01-10T08:10:00Z", f"{table}_quality")
    assert history() == {"2024-01-01": (100.0, False), "2024-02-01": (100.0, False)}
    assert spark.table(f"{table}_quality").count() == 16
    assert spark.table(f"{table}_quality_alerts").where("payload IS NOT NULL").count() == 0
