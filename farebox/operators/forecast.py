"""Hourly demand for the coming week, from the weeks before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import clean_mode
from farebox.schemas import TRANSPORT_MODES

WEEK_HOURS = 7 * 24


def hourly_demand_forecast(journeys: DataFrame, week_start: dt.datetime, weeks: int = 12) -> DataFrame:
    """Actual and forecast journeys for each mode and hour of the week from ``week_start`` (UTC).

    The forecast is the share that the same hour had of the last ``weeks`` weeks,
    times the mode's journeys in the last week.
    Hours without journeys count as 0. Nothing at or after ``week_start`` has a
    part in it. A mode without earlier journeys has a forecast of 0.
    """
    start = F.lit(int(week_start.timestamp()))
    hour = F.floor((F.unix_seconds("timestamp") - start) / 3600)
    counts = (journeys.where("timestamp IS NOT NULL")
              .groupBy(hour.alias("hour"), "transport_mode").agg(F.count("*").alias("n"))
              .where(F.col("hour").between(-weeks * WEEK_HOURS, WEEK_HOURS - 1))
              .groupBy("hour", clean_mode(F.col("transport_mode")).alias("transport_mode")).agg(F.sum("n").alias("n")))
    week = F.floor(F.col("hour") / WEEK_HOURS)
    per_hour = (counts.groupBy("transport_mode", F.pmod("hour", F.lit(WEEK_HOURS)).alias("hour"))
                .agg(F.coalesce(F.sum(F.when(week == 0, F.col("n"))), F.lit(0)).alias("actual_count"),
                     F.coalesce(F.sum(F.when(week < 0, F.col("n"))), F.lit(0)).alias("past")))
    levels = (counts.where("hour < 0").groupBy("transport_mode")
              .agg((F.coalesce(F.sum(F.when(week == -1, F.col("n"))), F.lit(0)) / F.sum("n")).alias("level")))
    grid = journeys.sparkSession.createDataFrame([(m,) for m in TRANSPORT_MODES], "transport_mode string").select(
        "transport_mode", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
    return (grid.join(per_hour, ["transport_mode", "hour"], "left").join(levels, "transport_mode", "left")
            .select("transport_mode", F.timestamp_seconds(start + F.col("hour") * 3600).alias("hour_start"),
                    F.coalesce("actual_count", F.lit(0)).cast("long").alias("actual_count"),
                    F.coalesce(F.col("past") * F.col("level"), F.lit(0.0)).alias("forecast_count")))
