"""How many distinct journeys any range of dates holds, from one stored summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.lake import replace_partitions

#: A summary has 2^16 registers; estimates are off by 0.4% or less two times out of three.
REGISTER_BITS = 16


def store_daily_summaries(journeys: DataFrame, table: str) -> None:
    """Store a summary of the journey ids of each UTC date in a lasting table.

    A date in ``journeys`` replaces its own summary; others stay. Rows without a
    timestamp or an id do not count.
    """
    summaries = (journeys.where("timestamp IS NOT NULL AND journey_id IS NOT NULL")
                 .groupBy(F.to_date("timestamp").alias("date"))
                 .agg(F.hll_sketch_agg("journey_id", REGISTER_BITS).alias("summary")))
    replace_partitions(summaries.select("summary", "date"), table, ["date"])


def distinct_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` with ``distinct_journeys``, estimated from the summaries of their days alone.

    ``periods`` has distinct ``first_date`` and ``last_date``, both included. A
    journey found on several days counts once; days without a summary add nothing.
    """
    days = periods.select("first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    return (days.join(summaries, "date", "left").groupBy("first_date", "last_date")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("summary")), F.lit(0)).alias("distinct_journeys")))
