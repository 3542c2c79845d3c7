"""Jobs that add to tables which outlive them: merges, deliveries and corrected reports."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

import pytest

from farebox.operators import performance as P
from farebox.plans import lake
from farebox.schemas import JOURNEY_DATA_COLUMNS, JOURNEY_SCHEMA
from farebox.sources import compaction
from farebox.sources import lake as L
from farebox.sources.landed_csv import read_csv_folder
from farebox.sources.tables import parquet_journey_scan

UTC = dt.timezone.utc


@pytest.fixture()
def table(spark):
    name = f"journeys_{uuid.uuid4().hex[:12]}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_rejects")


def _journey(name, day, passengers=1):
    at = dt.datetime(2024, 1, day, 9, tzinfo=UTC) if day else None
    return name, at, "Bus", "A", "B", passengers, 5, None, True, 1


def _changes(spark, rows):
    schema = ", ".join(["change_seq long, op string"] + [
        f"`{f.name}` {f.dataType.simpleString()}" for f in JOURNEY_SCHEMA if f.name in JOURNEY_DATA_COLUMNS])
    return spark.createDataFrame(rows, schema)


HEADER = ",".join(JOURNEY_DATA_COLUMNS)


def _deliver(folder, delivery, lines):
    os.makedirs(f"{folder}/delivery={delivery}", exist_ok=True)
    with open(f"{folder}/delivery={delivery}/a.csv", "w") as file:
        file.write("\n".join([HEADER, *lines]) + "\n")
    return f"{folder}/delivery={delivery}"


def test_each_delivery_replaces_only_its_days(spark, scratch, table):
    line = "{},2024-01-0{} 08:00:00,Bus,A,B,1,5,2.50,True,3"
    first = _deliver(scratch, "2024-01-01", [line.format("a", 1), line.format("b", 2), "broken"])
    second = _deliver(scratch, "2024-02-01", [line.format("c", 2), line.format("c", 2)])
    for folder in (first, second, second):
        lake.load_csv_folder(spark, folder, table)
    rows = spark.table(table).collect()
    assert sorted((r.journey_id, r.day, str(r.delivery)) for r in rows) == [
        ("a", 1, "2024-01-01"), ("c", 2, "2024-02-01"), ("c", 2, "2024-02-01")]
    lake.load_csv_folder(spark, first, table)
    rejected = spark.table(f"{table}_rejects").collect()
    assert [(r.line_number, r.line, r.reason) for r in rejected] == [(4, "broken", "field_count")]


def test_plain_files_with_a_byte_order_mark_load_from_any_folder(spark, scratch, table):
    line = "{},2024-01-01 08:00:00,Bus,A,B,1,5,2.50,True,3"
    with open(f"{scratch}/plain.csv", "w", encoding="utf-8-sig") as file:
        file.write("\n".join([HEADER, line.format("a"), "broken"]) + "\n")
    lake.load_csv_folder(spark, f"{scratch}/plain.csv", table)
    row, = spark.table(table).collect()
    assert row.journey_id == "a" and row.delivery == dt.datetime.now(UTC).date()


def test_a_corrected_delivery_clears_its_rejects(spark, scratch, table):
    line = "{},2024-01-01 08:00:00,Bus,A,B,1,5,2.50,True,3"
    other = _deliver(scratch, "2024-02-01", ["broken too"])
    folder = _deliver(scratch, "2024-01-01", [line.format("a"), "broken"])
    for path in (other, folder):
        lake.load_csv_folder(spark, path, table)
    assert spark.table(f"{table}_rejects").count() == 2
    for corrected in ([line.format("a")], []):
        lake.load_csv_folder(spark, _deliver(scratch, "2024-01-01", corrected), table)
        assert [r.line for r in spark.table(f"{table}_rejects").collect()] == ["broken too"]


def test_lines_of_a_file_read_in_pieces_keep_their_numbers(spark, scratch):
    with open(f"{scratch}/long.csv", "w") as file:
        file.write("".join(f"{i}\n" for i in range(1, 2001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_csv_folder(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 2000 and all(int(r.line) == r.line_number for r in rows)


def test_lines_are_numbered_without_a_shuffle_of_the_lines(spark, scratch):
    # Made-up text that does not compress, so that the lines are larger than the limit below.
    texts = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(1, 5001)]
    with open(f"{scratch}/wide.csv", "w") as file:
        file.write("\n".join(texts) + "\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        lines = read_csv_folder(spark, scratch)
        plan = lines._jdf.queryExecution().executedPlan().toString()
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r.line for r in sorted(rows, key=lambda r: r.line_number)] == texts


def test_last_published_report_stands_whole(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    later = at + dt.timedelta(hours=1)
    reports = spark.createDataFrame([
        (1, "a", "s", at, 4, 4, 40, at), (1, "a", "s", at, 4, 4, 40, at), (2, "a", "s", at, 4, None, 8, later),
        (3, "a", "s", later, 4, 2, 20, at), (4, "x", "s", at, 1, 1, 1, at), (5, "a", "?", at, 1, 1, 1, at)],
        "report_id long, line_id string, station_code string, interval_start timestamp,"
        " scheduled_services int, actual_services int, delay_seconds int, published_at timestamp")
    lines = spark.createDataFrame([("a", "A", "Bus")], "line_id string, line_name string, transport_mode string")
    stations = spark.createDataFrame([("s",)], "station_code string")
    standing, unknown = P.standing_reports(reports, lines, stations)
    assert sorted((r.report_id, r.actual_services, r.corrections) for r in standing.collect()) == [(2, None, 1), (3, 2, 0)]
    assert sorted((r.report_id, r.reason) for r in unknown.collect()) == [(4, "unknown_line"), (5, "unknown_station")]
    figures = P.line_kpis(standing, lines).first()
    assert (figures.reports, figures.service_pct, figures.mean_delay) == (2, 50.0, 10.0)


def test_files_of_an_older_layout_read_their_missing_columns_as_null(spark, sf0001, scratch):
    journeys = parquet_journey_scan(spark, sf0001)
    journeys.drop("is_peak", "day_of_week").write.parquet(f"{scratch}/lake/layout=old")
    journeys.write.parquet(f"{scratch}/lake/layout=new")
    both = L.read_lake(spark, f"{scratch}/lake")
    assert both.schema.simpleString() == journeys.schema.simpleString()
    assert both.count() == 2 * journeys.count()
    assert both.where("day_of_week IS NOT NULL").count() == journeys.where("day_of_week IS NOT NULL").count()


class _StopsAfter:
    """A session that fails at the given partition switch, as a stopped run would."""

    def __init__(self, spark, switches):
        self._spark, self._left = spark, switches

    def __getattr__(self, name):
        return getattr(self._spark, name)

    def sql(self, text):
        if "SET LOCATION" in text:
            if not self._left:
                raise RuntimeError("stopped")
            self._left -= 1
        return self._spark.sql(text)


def test_compaction_keeps_rows_even_when_stopped_midway(spark, scratch, table):
    schema = _changes(spark, []).drop("change_seq", "op").schema
    rows = [_journey(f"j{i}", 1 + i % 3, i % 2) for i in range(90)] + [_journey("alone", 9)]
    for part in range(3):
        journeys = lake.C.with_date_parts(spark.createDataFrame(rows[part * 31:part * 31 + 31] * 2, schema)).coalesce(1)
        L.write_partitioned(journeys, f"{scratch}/lake", mode="append")
    L.register_partitioned_table(spark, table, f"{scratch}/lake")
    stored = lambda: sorted(spark.table(table).collect(), key=repr)
    files = lambda: {r.day: r.files for r in compaction.day_files(spark, table).collect()}
    before, counts = stored(), files()
    many = [day for day, n in counts.items() if n > 1]
    assert counts[9] == 1
    with pytest.raises(RuntimeError, match="stopped"):
        compaction.compact_days(_StopsAfter(spark, 1), table, f"{scratch}/first")
    spark.catalog.refreshTable(table)
    assert stored() == before
    assert compaction.compact_days(spark, table, f"{scratch}/second") == len(many) - 1
    assert stored() == before and set(files().values()) == {1}
    assert compaction.compact_days(spark, table, f"{scratch}/third") == 0
    # With a smaller target a day keeps as many files as it needs.
    size = max(r.bytes for r in compaction.day_files(spark, table).collect())
    assert compaction.compact_days(spark, table, f"{scratch}/fourth", size // 2) == 0


def test_files_of_a_day_count_once_without_their_paths(spark, table):
    (spark.range(0, 40_000, 1, 2).selectExpr("id AS journey", "2024 AS year", "1 AS month", "nullif(id % 3, 0) AS day")
     .write.option("parquet.block.size", 4096).partitionBy("year", "month", "day").saveAsTable(table))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert spark.table(table).rdd.getNumPartitions() > 6
        days = compaction.day_files(spark, table)
        assert {(r.day, r.row_count, r.files) for r in days.collect()} == {(None, 13334, 2), (1, 13333, 2), (2, 13333, 2)}
        assert sum(r.bytes for r in days.collect()) == sum(
            os.path.getsize(name.removeprefix("file:")) for name in spark.table(table).inputFiles())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert days._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
