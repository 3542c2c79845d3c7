"""Small exact cases for the data-quality metrics."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from farebox.functions.columns import utc_timestamp
from farebox.operators import quality as Q
from farebox.schemas import JOURNEY_SCHEMA

NOW = dt.datetime(2024, 3, 31, 23, 50, tzinfo=dt.timezone.utc)


def _journeys(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(JOURNEY_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in JOURNEY_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, JOURNEY_SCHEMA)


def _clean_night(spark):
    """Four faultless late journeys, two from one station."""
    ends = [("Harbour", "Mill Lane"), ("Harbour", "Old Gate"), ("Old Gate", "Fen Road"), ("Fen Road", "Harbour")]
    return _journeys(spark, [
        {"journey_id": f"night-{i}", "timestamp": NOW - dt.timedelta(minutes=7 * i), "station_start": start,
         "station_end": end, "passenger_count": 1 + i, "journey_duration": 31 - i}
        for i, (start, end) in enumerate(ends)])


def _as_dict(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_clean_rows_are_complete_unique_and_consistent(spark):
    df = _clean_night(spark)
    assert _as_dict(Q.completeness(df, ["journey_id", "timestamp"])) == {
        "journey_id_completeness": 100.0, "timestamp_completeness": 100.0}
    assert _as_dict(Q.uniqueness(df)) == {"uniqueness_score": 100.0}
    assert _as_dict(Q.consistency(df)) == {
        "valid_journey_time_consistency": 100.0, "valid_passenger_count_consistency": 100.0}


def test_distribution_has_every_origin(spark):
    dist = Q.value_distribution(_clean_night(spark), "station_start").collect()
    assert {r["station_start"]: r["row_count"] for r in dist} == {"Harbour": 2, "Old Gate": 1, "Fen Road": 1}


def test_uniqueness_counts_null_as_one_value(spark):
    df = _journeys(spark, [{"journey_id": "a"}, {"journey_id": "a"}, {}, {}])
    assert _as_dict(Q.uniqueness(df)) == {"uniqueness_score": 50.0}


def test_consistency_fails_null_and_non_positive(spark):
    df = _journeys(spark, [{"journey_duration": 5}, {"journey_duration": 0},
                           {"journey_duration": -1}, {}])
    assert _as_dict(Q.consistency(df))["valid_journey_time_consistency"] == 25.0


def test_empty_input_gives_null_metrics_and_alerts(spark):
    df = _journeys(spark, [])
    metrics = Q.suite_metrics(df, utc_timestamp("2024-04-01T00:00:00Z"))
    values = _as_dict(metrics)
    assert len(values) == 8 and all(v is None for v in values.values())
    alerts = Q.threshold_alerts(metrics, Q.thresholds_frame(spark)).collect()
    assert {a["metric"] for a in alerts} == set(Q.DEFAULT_THRESHOLDS)


def test_empty_strings_count_as_present(spark):
    df = _journeys(spark, [{"journey_id": ""}, {"journey_id": "NaN"}, {}])
    value = _as_dict(Q.completeness(df, ["journey_id"]))["journey_id_completeness"]
    assert abs(value - 200.0 / 3) < 1e-9


def test_freshness_is_negative_for_future_rows(spark):
    later = dt.datetime(2024, 4, 1, 0, 30, tzinfo=dt.timezone.utc)
    df = _journeys(spark, [{"timestamp": later}])
    value = _as_dict(Q.freshness(df, utc_timestamp("2024-04-01T00:00:00Z")))
    assert value == {"data_freshness_minutes": -30.0}


def test_bound_value_passes_and_payload_only_when_alerting(spark):
    df = _clean_night(spark)
    wide = Q.suite_metrics_wide(df, F.lit(NOW) + F.expr("INTERVAL 10 MINUTES"))
    metrics = Q.to_metric_rows(wide)
    bounds = Q.thresholds_frame(spark, {"data_freshness_minutes": (0.0, 10.0)})
    assert Q.threshold_alerts(metrics, bounds).count() == 0
    dist = Q.value_distribution(df)
    assert Q.alert_payload(Q.threshold_alerts(metrics, bounds), wide, dist).count() == 0
    tight = Q.thresholds_frame(spark, {"data_freshness_minutes": (0.0, 5.0)})
    payload = Q.alert_payload(Q.threshold_alerts(metrics, tight), wide, dist).collect()
    body = json.loads(payload[0]["payload"])
    assert len(body["alerts"]) == 1
    assert body["metrics"]["transport_mode_distribution"] == {"null": 4}
    assert body["metrics"]["data_freshness_minutes"] == 10.0


def test_metric_units(spark):
    metrics = spark.createDataFrame([("uniqueness_score", 1.0), ("data_freshness_minutes", 2.0),
                                     ("journey_id_completeness", None)],
                                    "metric string, value double")
    units = {r["metric"]: r["unit"] for r in Q.metric_export(metrics).collect()}
    assert units == {"uniqueness_score": "Percent", "data_freshness_minutes": "None",
                     "journey_id_completeness": "Percent"}


def test_deduplicate_keeps_latest_and_passes_null_ids(spark):
    early = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    df = _journeys(spark, [
        {"journey_id": "a", "timestamp": early, "passenger_count": 1},
        {"journey_id": "a", "timestamp": late, "passenger_count": 2},
        {"journey_id": "a", "passenger_count": 3},
        {"passenger_count": 4}, {"passenger_count": 4},
    ])
    out = Q.deduplicate(df).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["journey_id"], []).append(r)
    assert len(by_id["a"]) == 1
    assert by_id["a"][0]["passenger_count"] == 2 and by_id["a"][0]["copy_count"] == 3
    assert [r["copy_count"] for r in by_id[None]] == [1, 1]


def test_quarantine_lists_rules_in_order(spark):
    df = _journeys(spark, [{"journey_id": None, "journey_duration": 0, "passenger_count": 2,
                            "timestamp": NOW, "station_start": "a", "station_end": "b"}])
    row = Q.quarantine_invalid(df).collect()[0]
    assert row["failed_rules"] == ["missing_journey_id", "valid_journey_time"]
    assert row["accepted"] is False


def test_payload_takes_a_mode_spelled_null(spark):
    alerts = spark.createDataFrame([("m", "too low")], "metric string, message string")
    wide = spark.createDataFrame([(1.0,)], "m double")
    modes = spark.createDataFrame([("null", 2), (None, 3), ("Bus", 1)], "transport_mode string, row_count long")
    payload = json.loads(Q.alert_payload(alerts, wide, modes).first()["payload"])
    assert payload["metrics"]["transport_mode_distribution"] == {"null": 5, "Bus": 1}
