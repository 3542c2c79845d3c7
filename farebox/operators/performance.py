"""Service reports per line, station and interval: corrections and line figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_KEYS = ["line_id", "station_code", "interval_start"]


def standing_reports(reports: DataFrame, lines: DataFrame,
                     stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reports that stand, and those of unknown lines or stations with the reason.

    Of several versions of a report the one published last stands, then the one
    with the greater id, whole. ``corrections`` counts the others. Rows equal in
    ``report_id`` are copies.
    """
    known_lines = lines.select("line_id").distinct().withColumn("line_known", F.lit(True))
    known_stations = (stations.select("station_code").distinct()
                      .withColumn("station_known", F.lit(True)))
    checked = (reports.dropDuplicates(["report_id"])
               .join(known_lines, "line_id", "left").join(known_stations, "station_code", "left")
               .withColumn("reason", F.when(F.col("line_known").isNull(), "unknown_line")
                           .when(F.col("station_known").isNull(), "unknown_station")))
    order = ["published_at", "report_id"]
    values = [c for c in reports.columns if c not in REPORT_KEYS + order]
    standing = (checked.where(F.col("reason").isNull()).groupBy(*REPORT_KEYS)
                .agg(F.max(F.struct(*order, *values)).alias("last"),
                     (F.count(F.lit(1)) - 1).alias("corrections"))
                .select(*REPORT_KEYS, "last.*", "corrections")
                .select(*reports.columns, "corrections"))
    return standing, checked.where(F.col("reason").isNotNull()).select(*reports.columns, "reason")


def line_kpis(standing: DataFrame, lines: DataFrame) -> DataFrame:
    """Services and delays per line.

    ``service_pct`` is the share of scheduled services that ran, over reports
    that hold both figures; more can run than were scheduled. ``mean_delay``
    is in seconds for each service that ran, early ones counting as negative.
    """
    both = F.col("scheduled_services").isNotNull() & F.col("actual_services").isNotNull()
    timed = F.col("delay_seconds").isNotNull() & (F.col("actual_services") > 0)

    def total(column: str, where):
        return F.sum(F.when(where, F.col(column)))

    figures = standing.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("reports"),
        total("scheduled_services", both).alias("scheduled_services"),
        total("actual_services", both).alias("actual_services"),
        F.try_divide(F.lit(100.0) * total("actual_services", both),
                     total("scheduled_services", both)).alias("service_pct"),
        F.try_divide(total("delay_seconds", timed),
                     total("actual_services", timed)).alias("mean_delay"),
        F.count_if((F.col("scheduled_services") > 0) & (F.col("actual_services") == 0))
        .alias("intervals_without_service"))
    return lines.select("line_id", "line_name", "transport_mode").join(figures, "line_id")
