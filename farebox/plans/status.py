"""Line-status jobs over a table folder: decoding, flattening, intervals, KPIs.

Jobs that publish (archive, quarantine, run log) write under a fresh run
folder of the shared checkpoint location and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.columns import utc_timestamp
from farebox.operators import disruptions as D
from farebox.session import run_folder
from farebox.sources import status_feed as S
from farebox.sources.tables import parquet_journey_scan, read_table

AS_OF = "2024-04-01T00:00:00Z"
ARCHIVE_DATASET = "line_status"
ARCHIVE_SCHEMA = ("line_id string, line_name string, status string, reason string, "
                  "timestamp string, year int, month int, day int")


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_polls")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every distinct successful poll (a poll id landed twice counts once)."""
    return S.status_records(S.distinct_polls(_polls(spark, tables_dir)))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.decode_messages(S.distinct_messages(read_table(spark, tables_dir, "status_messages")))


def status_payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line entry of every successful poll row."""
    return S.payload_entries(_polls(spark, tables_dir))


def line_status_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat status record per line entry, from its first status."""
    return S.status_records(_polls(spark, tables_dir))


def status_keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status records as JSON messages keyed by line."""
    return S.keyed_records(S.status_records(_polls(spark, tables_dir)))


def write_archive(records: DataFrame, archive_root: str,
                  dataset: str = ARCHIVE_DATASET) -> str:
    """Append records as JSON Lines under ``dataset``, by UTC date of the record."""
    path = f"{archive_root}/{dataset}"
    (S.archive_rows(records).write.mode("append").partitionBy("year", "month", "day")
     .option("ignoreNullFields", "false").json(path))
    return path


def raw_json_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the flattened records as JSON Lines and read the archive back."""
    path = write_archive(S.status_records(_polls(spark, tables_dir)),
                         run_folder(spark, "raw_json_archive"))
    return spark.read.schema(ARCHIVE_SCHEMA).json(path)


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct poll: success and record count, or the failure, written to a run log."""
    log = f"{run_folder(spark, 'ingest_run_summary')}/run_log"
    S.run_summary(S.distinct_polls(_polls(spark, tables_dir))).write.mode("append").parquet(log)
    return spark.read.parquet(log).select(
        "poll_id", "succeeded", "status_code", "records_processed", "error")


def status_poll_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that cannot be decoded; their bodies are kept in a quarantine folder."""
    quarantine = f"{run_folder(spark, 'status_poll_failures')}/quarantine"
    S.poll_failures(S.distinct_polls(_polls(spark, tables_dir))).write.mode("append") \
        .parquet(quarantine)
    return spark.read.parquet(quarantine).select(
        "poll_id", "requested_at", "received_at", "http_status", "failure")


def disruption_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the same non-good status per line, from polled statuses."""
    return D.disruption_intervals(_records(spark, tables_dir))


def line_performance_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of polls reporting good service per line."""
    return D.line_performance_kpis(_records(spark, tables_dir))


def disruption_minutes_by_line_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of disruption per line and UTC day."""
    intervals = D.close_open_intervals(D.disruption_intervals(_records(spark, tables_dir)),
                                       utc_timestamp(AS_OF))
    return D.disruption_minutes_by_line_day(intervals)


def journeys_during_disruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys that started while a line of their mode was disrupted."""
    intervals = D.close_open_intervals(D.disruption_intervals(_records(spark, tables_dir)),
                                       utc_timestamp(AS_OF))
    segments = D.disruption_segments(intervals, read_table(spark, tables_dir, "lines"))
    return D.journeys_during_disruption(parquet_journey_scan(spark, tables_dir), segments)


def status_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles of status messages per line."""
    return D.arrival_lag_quantiles(_messages(spark, tables_dir))


def status_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct status messages with first arrival and number of copies."""
    return D.message_copies(read_table(spark, tables_dir, "status_messages"))


def line_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status change events per line in event-time order."""
    return D.status_transitions(_messages(spark, tables_dir))
