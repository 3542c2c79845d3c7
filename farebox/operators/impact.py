"""How many journeys each disruption of a line met.

Journeys are not matched with disruptions one by one. The number of journeys
before the start of a disruption is taken from the number before its end, so
the cost does not depend on how long disruptions last or how many overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import name_key
from farebox.operators.disruptions import close_open_intervals
from farebox.session import run_folder

_TOTALS = ["journeys", "passengers", "with_passengers"]


def _totals(journeys: DataFrame, *keys: str) -> DataFrame:
    return journeys.groupBy(*keys).agg(
        F.count("*").alias("journeys"), F.coalesce(F.sum("passenger_count"), F.lit(0)).alias("passengers"),
        F.count("passenger_count").alias("with_passengers"))


def journeys_before(journeys: DataFrame, moments: DataFrame) -> DataFrame:
    """Journeys and passengers of a mode before each of some moments.

    ``moments`` has distinct ``mode`` and ``at``. Hours are added up for each
    mode, and only journeys in the hour of a moment are looked at one by one.
    """
    journeys = journeys.where("timestamp IS NOT NULL").select(
        name_key(F.col("transport_mode")).alias("mode"), F.date_trunc("hour", "timestamp").alias("hour"),
        F.col("timestamp").alias("at"), "passenger_count")
    moments = moments.withColumn("hour", F.date_trunc("hour", "at"))
    hours = moments.select("mode", "hour").distinct()

    earlier = Window.partitionBy("mode").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = (_totals(journeys, "mode", "hour").join(hours, ["mode", "hour"], "full")
               .select("mode", "hour", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"{t}_before")
                                         for t in _TOTALS]))
    # A moment stands ahead of the journeys of the same instant, which are not before it.
    so_far = (Window.partitionBy("mode", "hour").orderBy("at", F.col("journeys").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_hour = (_totals(journeys.join(hours, ["mode", "hour"], "left_semi"), "mode", "hour", "at")
               .unionByName(moments, allowMissingColumns=True)
               .select("mode", "hour", "at", F.col("journeys").isNull().alias("moment"),
                       *[F.coalesce(F.sum(t).over(so_far), F.lit(0)).alias(t) for t in _TOTALS])
               .where("moment"))
    return in_hour.join(by_hour, ["mode", "hour"]).select(
        "mode", "at", *[(F.col(t) + F.col(f"{t}_before")).alias(t) for t in _TOTALS])


def line_disruption_journey_impact(intervals: DataFrame, lines: DataFrame, journeys: DataFrame,
                                   as_of: Column) -> DataFrame:
    """Every disruption with the journeys and passengers of its line's mode during it.

    A disruption without an end counts journeys up to ``as_of``. One of an
    unknown line, or without journeys, stays with a count of 0.

    Disruptions and counts are both needed several times, so each is worked out
    once and read back from storage.
    """
    spark = journeys.sparkSession
    folder = run_folder(spark, "line_disruption_journey_impact")
    modes = lines.select("line_id", name_key(F.col("transport_mode")).alias("mode"))
    (close_open_intervals(intervals.withColumn("ends", F.col("end_time")), as_of)
     .withColumn("until", F.greatest("start_time", "end_time")).join(modes, "line_id", "left")
     .write.parquet(f"{folder}/disruptions"))
    spans = spark.read.parquet(f"{folder}/disruptions")
    moments = (spans.where("mode IS NOT NULL")
               .select("mode", F.explode(F.array("start_time", "until")).alias("at")).distinct())
    journeys_before(journeys, moments).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    start, end = (counted.select("mode", F.col("at").alias(at), *[F.col(t).alias(f"{t}_{at}") for t in _TOTALS])
                  for at in ("start_time", "until"))
    during = {t: F.coalesce(F.col(f"{t}_until") - F.col(f"{t}_start_time"), F.lit(0)) for t in _TOTALS}
    return (spans.join(start, ["mode", "start_time"], "left").join(end, ["mode", "until"], "left")
            .select("line_id", "status", "start_time", F.col("ends").alias("end_time"),
                    during["journeys"].alias("journey_count"),
                    F.when(during["with_passengers"] > 0, during["passengers"]).alias("total_passengers")))
