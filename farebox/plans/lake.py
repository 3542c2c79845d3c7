"""Batch load jobs: landed CSV to the journey lake, and lake publishing.

The load parses every landed line once and keeps the typed lines in the shared
folder; from there rejected lines go to a rejects location with their reason,
accepted rows to the lake by UTC day. Jobs that write use a fresh run folder of the shared checkpoint
location and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import analytics as A
from farebox.operators import journeys as J
from farebox.schemas import JOURNEY_COLUMNS, JOURNEY_DATA_COLUMNS
from farebox.session import run_folder
from farebox.sources import landed_csv as C
from farebox.sources import lake as L
from farebox.sources.tables import parquet_journey_scan, read_table

LATE_AFTER_HOURS = 48


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "journey_csv_lines")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.typed_lines(C.scan_lines(_lines(spark, tables_dir)))


def load_csv_to_lake(typed: DataFrame, lake_path: str, rejects_path: str | None = None,
                     extra_columns: tuple[str, ...] = ()) -> None:
    """Write accepted lines to the day-partitioned lake; set rejected ones aside.

    Each day present in the load replaces that whole day of the lake. With no
    rejects location, any rejected line fails the load before anything is
    written.
    """
    spark = typed.sparkSession
    parsed = run_folder(spark, "parsed_lines")
    typed.write.parquet(parsed)
    typed = spark.read.parquet(parsed)
    rejects = C.rejected_lines(typed)
    if rejects_path is not None:
        rejects.write.mode("append").parquet(rejects_path)
    elif rejects.limit(1).count() > 0:
        raise ValueError("landed lines were rejected and no rejects location was given")
    accepted = C.accepted_journeys(typed).select(*JOURNEY_COLUMNS, *extra_columns)
    L.write_partitioned(accepted, lake_path)


def csv_journey_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines bound to journey fields by header name, as text."""
    scanned = C.scan_lines(_lines(spark, tables_dir))
    return scanned.select("file_name", "line_number", *JOURNEY_DATA_COLUMNS,
                          "field_count", "header_count")


def timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timestamp text of every landed data line and its UTC instant."""
    scanned = C.scan_lines(_lines(spark, tables_dir))
    return scanned.select("file_name", "line_number",
                          F.col("timestamp").alias("timestamp_text"),
                          C.parse_timestamp_text(F.col("timestamp")).alias("timestamp"))


def csv_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines a load must refuse, with the first reason each fails."""
    return C.rejected_lines(_typed(spark, tables_dir))


def csv_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch load; returns the lake's rows read back."""
    root = run_folder(spark, "csv_to_lake")
    load_csv_to_lake(_typed(spark, tables_dir), f"{root}/lake", f"{root}/rejects")
    return L.read_lake(spark, f"{root}/lake")


def landing_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected data lines per landed file."""
    typed = _typed(spark, tables_dir)
    lines = _lines(spark, tables_dir).select("file_name", "landed_at").distinct()
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"))
    return (lines.join(per_file, "file_name", "left")
            .select("file_name", "landed_at",
                    F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
                    (F.coalesce("data_lines", F.lit(0)) - F.coalesce("rejected_lines", F.lit(0)))
                    .cast("long").alias("accepted_lines"),
                    F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
                    F.try_divide(F.lit(100.0) * (F.col("data_lines") - F.col("rejected_lines")),
                                 F.col("data_lines").cast("double")).alias("validation_rate")))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, accepted rows that landed more than two days after they happened."""
    accepted = C.accepted_journeys(_typed(spark, tables_dir))
    late = (F.unix_micros("landed_at") - F.unix_micros("timestamp")) > \
        F.lit(LATE_AFTER_HOURS * 3_600_000_000)
    return (accepted.groupBy("file_name", "landed_at")
            .agg(F.count(F.lit(1)).alias("accepted_rows"),
                 F.count_if(late).alias("late_rows"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp")))


def schema_validation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of landed data lines whose fields all conform to the schema."""
    return _typed(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("reason").isNull()),
                     F.count(F.lit(1)).cast("double")).alias("validation_rate"))


def row_lineage(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    """Load the lake with source file, line and run stored on every row."""
    root = run_folder(spark, "row_lineage")
    typed = _typed(spark, tables_dir).withColumn("run_id", F.lit(run_id))
    load_csv_to_lake(typed, f"{root}/lake", f"{root}/rejects",
                     extra_columns=("file_name", "line_number", "run_id"))
    return (spark.read.parquet(f"{root}/lake")
            .select("file_name", "line_number", "journey_id", "run_id"))


def partitioned_parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the journeys as a day-partitioned lake and read it back."""
    root = run_folder(spark, "partitioned_parquet_write")
    L.write_journey_lake(parquet_journey_scan(spark, tables_dir), f"{root}/lake",
                         f"{root}/rejects")
    return L.read_lake(spark, f"{root}/lake")


def partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lake from journeys, then reload the days present in the landed CSV."""
    root = run_folder(spark, "partition_overwrite")
    L.write_journey_lake(parquet_journey_scan(spark, tables_dir), f"{root}/lake",
                         f"{root}/journey_rejects")
    load_csv_to_lake(_typed(spark, tables_dir), f"{root}/lake", f"{root}/csv_rejects")
    return L.read_lake(spark, f"{root}/lake")


def journey_table_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lake, declare a partitioned table over it, read through the name."""
    root = run_folder(spark, "journey_table_register")
    L.write_journey_lake(parquet_journey_scan(spark, tables_dir), f"{root}/lake",
                         f"{root}/rejects")
    table = f"journeys_{uuid.uuid4().hex[:12]}"
    L.register_partitioned_table(spark, table, f"{root}/lake")
    L.register_partitioned_table(spark, table, f"{root}/lake")
    return spark.table(table).select(*JOURNEY_COLUMNS)


def multi_key_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write journeys split by mode, UTC year and month, and origin fare zone.

    Folder names cannot tell an empty mode from a missing one, so the mode is
    also stored in the files.
    """
    root = run_folder(spark, "multi_key_partitioned_write")
    journeys = parquet_journey_scan(spark, tables_dir).where(F.col("timestamp").isNotNull())
    journeys = journeys.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp"),
                                     "stored_mode": F.col("transport_mode")})
    zoned = J.with_origin_zone(journeys, read_table(spark, tables_dir, "stations")).select(
        *JOURNEY_COLUMNS, "origin_zone", "stored_mode")
    L.write_partitioned(zoned, f"{root}/lake", ["transport_mode", "year", "month", "origin_zone"])
    return (spark.read.schema(zoned.schema).parquet(f"{root}/lake")
            .withColumn("transport_mode", F.col("stored_mode"))
            .select(*JOURNEY_COLUMNS, "origin_zone"))


def load_csv_folder(spark: SparkSession, csv_folder: str, table: str) -> None:
    """Load the journey CSV files of one delivery into a lasting table.

    The delivery's date is the ``delivery=yyyy-MM-dd`` part of a file's path, or
    else the day the file was last changed. The table is created when absent.
    Each UTC day with accepted rows replaces that day of the table; other days
    stay. Rejected lines go to ``<table>_rejects``, where they replace those of
    the same delivery, also when a corrected delivery has none.
    """
    root = run_folder(spark, "parsed_lines")
    named = F.regexp_extract("file_name", r"/delivery=([^/]+)/", 1).try_cast("date")
    delivery = F.coalesce(named, F.to_date("landed_at")).alias("delivery")
    lines = C.read_csv_folder(spark, csv_folder)
    # Stored apart, the headers have a known size, and few of them need no shuffle of the lines.
    lines.where(F.col("line_number") == 1).write.parquet(f"{root}/headers")
    headers = spark.read.parquet(f"{root}/headers")
    # Only rejected lines need their text again.
    text = F.when(F.col("reason").isNotNull(), F.col("line"))
    (C.typed_lines(C.scan_lines(lines, headers)).withColumn("line", text).select("*", delivery)
     .write.parquet(f"{root}/typed"))
    typed = spark.read.parquet(f"{root}/typed")
    L.replace_partitions(C.accepted_journeys(typed).select("delivery", *JOURNEY_COLUMNS), table,
                         L.PARTITION_COLUMNS)
    rejects = typed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", "line", "reason", "delivery")
    L.replace_partitions(rejects, f"{table}_rejects", ["delivery"])
    # One row per delivery, so this stays small. Every file has a first line.
    clean = headers.select(delivery).distinct().join(rejects, "delivery", "left_anti").collect()
    for row in clean:
        spark.sql(f"INSERT OVERWRITE {table}_rejects PARTITION (delivery = DATE'{row.delivery}') "
                  "SELECT '' AS file_name, 0 AS line_number, '' AS line, '' AS reason WHERE false")


def query_result_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the peak-hour profile as header CSV and read the export back."""
    folder = f"{run_folder(spark, 'query_result_export')}/peak_hours"
    result = A.peak_hours(parquet_journey_scan(spark, tables_dir))
    L.export_csv(result, folder)
    return L.read_csv_export(spark, folder, result.schema)


ANALYTICS_TABLES = {
    "mode_popularity_by_hour": A.mode_popularity_by_hour,
    "mode_usage_by_weekday": A.mode_usage_by_weekday,
    "peak_hours": A.peak_hours,
    "quiet_station_hours": A.quiet_station_hours,
}


def analytics_zone_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the four analytics results as named Parquet tables; report row counts."""
    root = f"{run_folder(spark, 'analytics_zone_publish')}/analytics"
    journeys = parquet_journey_scan(spark, tables_dir)
    counts = []
    for name, query in ANALYTICS_TABLES.items():
        L.publish_table(spark, query(journeys), name, f"{root}/{name}")
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
