"""Data-quality jobs over a table folder.

The reference time of freshness is fixed per run (``AS_OF``), so a rerun of
the same data gives the same metrics. Jobs that publish (metric store, alert
outbox, processed and quarantine zones) write under a fresh run folder of
the shared checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import utc_timestamp
from farebox.operators import quality as Q
from farebox.session import run_folder
from farebox.sources.lake import replace_partitions
from farebox.sources.tables import parquet_journey_scan, read_table

AS_OF = "2024-04-01T00:00:00Z"


def _journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parquet_journey_scan(spark, tables_dir)


def dq_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of journeys with id, timestamp and both stations present."""
    return Q.completeness(_journeys(spark, tables_dir))


def dq_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct journey ids as a percentage of rows."""
    return Q.uniqueness(_journeys(spark, tables_dir))


def dq_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from the newest journey to the run's reference time."""
    return Q.freshness(_journeys(spark, tables_dir), utc_timestamp(AS_OF))


def dq_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of journeys with positive duration and positive passenger count."""
    return Q.consistency(_journeys(spark, tables_dir))


def dq_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per stored transport mode value."""
    return Q.value_distribution(_journeys(spark, tables_dir))


def dq_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suite metrics outside the bounds stored in the quality_thresholds table."""
    metrics = Q.suite_metrics(_journeys(spark, tables_dir), utc_timestamp(AS_OF))
    return Q.threshold_alerts(metrics, read_table(spark, tables_dir, "quality_thresholds"))


def _store_metrics(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The metric row and the mode histogram, written under ``root`` and read back.

    The journeys are scanned once for each; whatever is made of them reads the
    small stored results.
    """
    journeys = _journeys(spark, tables_dir)
    Q.suite_metrics_wide(journeys, utc_timestamp(AS_OF)).write.parquet(f"{root}/metric_row")
    Q.value_distribution(journeys).write.parquet(f"{root}/distribution")
    return spark.read.parquet(f"{root}/metric_row"), spark.read.parquet(f"{root}/distribution")


def dq_alert_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert message of the quality run, appended to an alert outbox."""
    root = run_folder(spark, "dq_alert_payload")
    wide, distribution = _store_metrics(spark, tables_dir, root)
    alerts = Q.threshold_alerts(Q.to_metric_rows(wide), read_table(spark, tables_dir, "quality_thresholds"))
    Q.alert_payload(alerts, wide, distribution).write.mode("append").json(f"{root}/alert_outbox")
    return spark.read.schema("payload string").json(f"{root}/alert_outbox")


def dq_metric_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric metrics with namespace and unit, appended to a metrics table."""
    table = f"{run_folder(spark, 'dq_metric_export')}/metrics"
    metrics = Q.suite_metrics(_journeys(spark, tables_dir), utc_timestamp(AS_OF))
    Q.metric_export(metrics).write.mode("append").parquet(table)
    return spark.read.parquet(table).select("namespace", "metric", "value", "unit")


def dq_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness, uniqueness and consistency for every stored day."""
    return Q.daily_metrics(_journeys(spark, tables_dir))


def dq_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole quality run: metrics, histogram, alerts, outbox and metric store."""
    root = run_folder(spark, "dq_suite")
    wide, distribution = _store_metrics(spark, tables_dir, root)
    metrics = Q.to_metric_rows(wide)
    Q.metric_export(metrics).write.mode("append").parquet(f"{root}/metric_store")
    alerts = Q.threshold_alerts(metrics, Q.thresholds_frame(spark))
    Q.alert_payload(alerts, wide, distribution).write.mode("append").json(
        f"{root}/alert_outbox")
    return (spark.read.parquet(f"{root}/metric_store")
            .select("metric", F.col("value").cast("double").alias("value")))


def record_table_quality(spark: SparkSession, table: str, delivery: dt.date, as_of: str,
                         history: str) -> None:
    """Check ``table`` as it stands after a delivery and keep the metrics in the table ``history``.

    Checking a delivery again replaces its metrics; those of other deliveries stay. An alert
    message goes to ``<history>_alerts`` when a metric is out of bounds.
    """
    root = run_folder(spark, "record_table_quality")
    journeys = spark.table(table)
    Q.suite_metrics_wide(journeys, utc_timestamp(as_of)).write.parquet(f"{root}/metric_row")
    wide = spark.read.parquet(f"{root}/metric_row")
    metrics = Q.to_metric_rows(wide)
    alerts = Q.threshold_alerts(metrics, Q.thresholds_frame(spark))
    day = F.lit(delivery).alias("delivery")
    raised = alerts.select("metric", F.lit(True).alias("alert"))
    replace_partitions(metrics.join(raised, "metric", "left").select(
        "metric", F.col("value").cast("double").alias("value"),
        F.coalesce("alert", F.lit(False)).alias("alert"), day), history, ["delivery"])
    # A delivery without alerts leaves a NULL message, which replaces that of an earlier check.
    message = Q.alert_payload(alerts, wide, Q.value_distribution(journeys))
    replace_partitions(message.agg(F.max("payload").alias("payload")).select("payload", day),
                       f"{history}_alerts", ["delivery"])


def dq_dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, invalid, duplicate and missing-cell totals of the journeys."""
    return Q.dataset_summary(_journeys(spark, tables_dir))


def domain_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed transport modes against the four expected ones."""
    return Q.domain_coverage(_journeys(spark, tables_dir))


def time_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of hours without journeys, per stored transport mode."""
    return Q.time_series_gaps(_journeys(spark, tables_dir))


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey station names that match no reference station."""
    return Q.referential_integrity(_journeys(spark, tables_dir),
                                   read_table(spark, tables_dir, "stations"))


def journey_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey ids seen more than once, with how many distinct versions."""
    return Q.journey_id_conflicts(_journeys(spark, tables_dir))


def stored_field_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weekday, peak flag and date parts checked against the timestamp."""
    return Q.stored_field_consistency(_journeys(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin spellings that differ only by case or surrounding spaces."""
    return Q.station_name_variants(_journeys(spark, tables_dir))


def deduplicate_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per journey id (latest timestamp wins) with its copy count."""
    return Q.deduplicate(_journeys(spark, tables_dir))


def quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys split into the processed zone (``accepted=true``) and the quarantine.

    Each zone is written in a scan of its own: one write of both would first sort
    the rows of every task by zone, in memory that grows with the input files.
    """
    target = f"{run_folder(spark, 'quarantine_invalid')}/journeys"
    checked = Q.quarantine_invalid(_journeys(spark, tables_dir))
    for accepted in (True, False):
        (checked.where(F.col("accepted") == accepted).drop("accepted")
         .write.parquet(f"{target}/accepted={str(accepted).lower()}"))
    return spark.read.schema(checked.schema).parquet(target).select(*checked.columns)
