"""Jobs that hand results on: exports, published tables and the processed topology feed."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from farebox.sources import lake as L
from farebox.sources.tables import parquet_journey_scan
from tests.helpers import assert_same_rows, spark_rows


def test_an_export_is_readable_as_plain_csv_and_comes_back_equal(spark, scratch):
    rows = [(1, 'said "no", twice', 0.1 + 0.2, None), (2, "", None, "é"), (3, "two words", 1e-300, "x")]
    stored = spark.createDataFrame(rows, "n int, told string, share double, note string")
    for _ in range(2):
        L.export_csv(stored.coalesce(1), f"{scratch}/export")
    assert_same_rows(spark_rows(L.read_csv_export(spark, f"{scratch}/export", stored.schema)), spark_rows(stored))
    path, = glob.glob(f"{scratch}/export/*.csv")
    with open(path, newline="") as file:
        assert next(csv.reader(file)) == stored.columns
