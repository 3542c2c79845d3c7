"""Parsing of landed CSV lines, with deliberately malformed lines made up for the test."""

from __future__ import annotations

import datetime as dt

from farebox.sources import landed_csv as C

LANDED = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
HEADER = ("timestamp,journey_id,transport_mode,station_end,station_start,fare_amount,"
          "passenger_count,journey_duration,day_of_week,is_peak,source_system\r")


def _lines(spark, texts, name="f.csv"):
    rows = [(name, LANDED, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, "
                                       "line_number int, line string")


def test_fields_bind_by_header_name_with_quotes(spark):
    lines = _lines(spark, [HEADER,
                           '2024-01-05T09:00:00+01:00,J1,Bus,"The ""Lantern"" Yard","A, B",'
                           '1.75,3.0,12,5,TRUE,x\r',
                           "", "\r"])
    scanned = C.scan_lines(lines).collect()
    assert len(scanned) == 1
    row = scanned[0]
    assert row["station_end"] == 'The "Lantern" Yard' and row["station_start"] == "A, B"
    assert row["field_count"] == 11 and row["header_count"] == 11
    typed = C.typed_lines(C.scan_lines(lines)).collect()[0]
    assert typed["reason"] is None
    assert typed["timestamp"] == dt.datetime(2024, 1, 5, 8, 0)
    assert typed["passenger_count"] == 3 and typed["is_peak"] is True


def test_reject_reasons_in_order(spark):
    lines = _lines(spark, [HEADER,
                           "2024-01-05 08:00:00,J1,Bus,a,b,1.75,1,12",
                           "05/01/2024 08:01,J2,Bus,a,b,1.75,1,12,5,True,x",
                           "2024-01-05 08:00:00,J3,Bus,a,b,1.75,1.5,12,5,True,x",
                           "2024-01-05 08:00:00,J4,Bus,a,b,1.75,1,12,5,yes,x",
                           "2024-01-05 08:00:00,J5,Bus,a,b,NA,NA,,5,,x"])
    reasons = {r["line_number"]: r["reason"]
               for r in C.typed_lines(C.scan_lines(lines)).collect()}
    assert reasons == {2: "field_count", 3: "timestamp", 4: "number", 5: "boolean", 6: None}


def test_timestamp_forms(spark):
    cases = {
        "2024-01-05 08:01:02": dt.datetime(2024, 1, 5, 8, 1, 2),
        "2024-01-05T08:01:02Z": dt.datetime(2024, 1, 5, 8, 1, 2),
        "2024-01-05T08:01:02.5-05:00": dt.datetime(2024, 1, 5, 13, 1, 2, 500000),
        "2024-01-05 08:01:02.123456": dt.datetime(2024, 1, 5, 8, 1, 2, 123456),
        "2024-02-30 01:00:00": None,
        " 2024-01-05 08:01:02": None,
        "2024-01-05T 08:01:02": None,
        "05/01/2024 08:01": None,
        "junk": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", C.parse_timestamp_text(df["t"]).alias("p"))
           .collect()}
    assert got == cases


def test_quotes_inside_fields_and_very_long_fields(spark):
    long = "x" * 300_000
    texts = ["journey_id,station_start,station_end", 'a,Kings "A, B" Road,"Kings" Road', f'b,"{long}, y","say ""so"""',
             'c,"never closed, at all']
    got = [(r["journey_id"], r["station_start"], r["station_end"]) for r in C.scan_lines(_lines(spark, texts)).collect()]
    assert got == [("a", 'Kings "A, B" Road', '"Kings" Road'), ("b", f"{long}, y", 'say "so"'),
                   ("c", '"never closed, at all', None)]


def test_lines_without_a_header_are_rejected_not_lost(spark):
    lines = _lines(spark, [HEADER, "2024-01-05 08:00:00,J5"]).where("line_number = 2")
    assert [(r["line_number"], r["reason"]) for r in C.rejected_lines(C.typed_lines(C.scan_lines(lines))).collect()] == [
        (2, "field_count")]
