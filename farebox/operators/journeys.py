"""Journey-level derivations: station lookups, flows, trends and distributions.

Joins with the station reference go through a matching key (trimmed,
upper-cased name). Where the result is an aggregate, journeys are grouped
by the raw station names first and only the distinct names or pairs meet
the station table, so the join input is bounded by the number of stations
rather than the number of journeys. Row-level lookups leave the join
strategy to the planner, which broadcasts the station table while it is
small and falls back to a shuffle join (with adaptive skew splitting for a
busy station) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import clean_mode, name_key


def station_keys(stations: DataFrame, *value_columns: str) -> DataFrame:
    """Station reference keyed by the matching form of its name."""
    return stations.select(name_key(F.col("station_name")).alias("match_key"), *value_columns)


def _lookup(df: DataFrame, name_col: str, stations: DataFrame, value_col: str,
            alias: str) -> DataFrame:
    keys = station_keys(stations, F.col(value_col).alias(alias))
    return (df.withColumn("_k", name_key(F.col(name_col)))
            .join(keys.withColumnRenamed("match_key", "_k"), "_k", "left")
            .drop("_k"))


def standardize_station_codes(journeys: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach the reference station code to both ends; unmatched names get NULL."""
    out = _lookup(journeys.select("journey_id", "station_start", "station_end"),
                  "station_start", stations, "station_code", "start_code")
    out = _lookup(out, "station_end", stations, "station_code", "end_code")
    return out.select("journey_id", "station_start", "station_end", "start_code", "end_code")


def with_stations(journeys: DataFrame, stations: DataFrame) -> DataFrame:
    """All journeys with the codes of both stations and the zone of the first, NULL when unmatched."""
    return _lookup(with_origin_zone(_lookup(journeys, "station_start", stations, "station_code", "start_code"),
                                    stations),
                   "station_end", stations, "station_code", "end_code")


def with_origin_zone(journeys: DataFrame, stations: DataFrame) -> DataFrame:
    """Journeys with the fare zone of their origin station (NULL when unmatched)."""
    return _lookup(journeys, "station_start", stations, "zone", "origin_zone")


def journey_flow_metrics(journeys: DataFrame) -> DataFrame:
    """Journeys, passengers, mean duration and fare total per origin-destination pair."""
    return (journeys.groupBy("station_start", "station_end")
            .agg(F.count(F.lit(1)).alias("journey_count"),
                 F.sum("passenger_count").alias("total_passengers"),
                 F.avg("journey_duration").alias("avg_duration"),
                 F.sum("fare_amount").alias("total_fare"))
            .select("station_start", "station_end", "journey_count", "total_passengers",
                    "avg_duration", F.col("total_fare").cast("decimal(20,2)").alias("total_fare")))


def zone_flow_matrix(journeys: DataFrame, stations: DataFrame) -> DataFrame:
    """Journeys and passengers between origin and destination fare zones.

    Journeys collapse to station pairs before any join; the pairs then pick
    up both zones and are summed again per zone pair.
    """
    pairs = (journeys.groupBy("station_start", "station_end")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("passenger_count").alias("pax")))
    pairs = _lookup(pairs, "station_start", stations, "zone", "origin_zone")
    pairs = _lookup(pairs, "station_end", stations, "zone", "destination_zone")
    return (pairs.groupBy("origin_zone", "destination_zone")
            .agg(F.sum("n").cast("long").alias("journey_count"),
                 F.sum("pax").cast("long").alias("total_passengers")))


def geographic_coverage(journeys: DataFrame, stations: DataFrame) -> DataFrame:
    """Share of reference stations per fare zone that appear at either journey end."""
    seen = (journeys.select(F.explode(F.array("station_start", "station_end")).alias("name"))
            .where(F.col("name").isNotNull()).distinct()
            .select(name_key(F.col("name")).alias("match_key"))
            .distinct()
            .withColumn("covered", F.lit(True)))
    keyed = stations.select("zone", name_key(F.col("station_name")).alias("match_key"))
    return (keyed.join(seen, "match_key", "left")
            .groupBy("zone")
            .agg(F.count(F.lit(1)).alias("station_count"),
                 F.count_if(F.col("covered").isNotNull()).alias("covered_stations"))
            .withColumn("coverage_pct",
                        F.lit(100.0) * F.col("covered_stations") / F.col("station_count")))


def daily_mode_trend(journeys: DataFrame) -> DataFrame:
    """Daily journeys per cleaned mode with a trailing seven-calendar-day average.

    The average window is a range over day numbers, so days without
    journeys count as zero; each mode's window sees one row per active day.
    """
    stored = (journeys.where(F.col("timestamp").isNotNull())
              .groupBy(F.to_date("timestamp").alias("date"), "transport_mode")
              .agg(F.count(F.lit(1)).alias("n")))
    daily = (stored.groupBy("date", clean_mode(F.col("transport_mode")).alias("transport_mode"))
             .agg(F.sum("n").alias("journey_count")))
    week = (Window.partitionBy("transport_mode")
            .orderBy(F.unix_date("date")).rangeBetween(-6, 0))
    return daily.withColumn("avg_7d", F.sum("journey_count").over(week) / F.lit(7.0))


def top_origin_destination_pairs(journeys: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest origin-destination pairs per month, ties included.

    The rank filter lets Spark insert a per-partition group limit before the
    window's shuffle, so each month ships only its local leaders.
    """
    counts = (journeys.where(F.col("timestamp").isNotNull() & F.col("station_start").isNotNull()
                             & F.col("station_end").isNotNull())
              .groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month"),
                       "station_start", "station_end")
              .agg(F.count(F.lit(1)).alias("journey_count")))
    by_month = Window.partitionBy("year", "month").orderBy(F.desc("journey_count"))
    return (counts.withColumn("pair_rank", F.rank().over(by_month))
            .where(F.col("pair_rank") <= top))


def journey_duration_quantiles(journeys: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per cleaned mode.

    ``percentile_approx`` keeps a mergeable sketch per group, so a mode with
    a large share of journeys is summarised map-side; with the default
    accuracy the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("journey_duration", [0.5, 0.9, 0.99], accuracy)
    return (journeys.where((F.col("journey_duration") > 0) & F.col("transport_mode").isNotNull())
            .groupBy(clean_mode(F.col("transport_mode")).alias("transport_mode"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("transport_mode", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_journeys_by_day(journeys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct journey ids per UTC date (HyperLogLog++)."""
    return (journeys.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("journey_id", rsd).alias("approx_distinct_ids")))


def local_to_utc(ts: Column, zone: str) -> Column:
    """Read a timestamp's UTC wall-clock reading as local time in ``zone``.

    A local time skipped by a clock change moves forward by the gap; a
    repeated local time takes the earlier instant.
    """
    return F.to_utc_timestamp(ts, zone)


def normalize_utc(journeys: DataFrame, zone: str = "Europe/Lisbon") -> DataFrame:
    """Journey times recorded as local wall-clock time, converted to UTC instants."""
    return journeys.select("journey_id", "timestamp",
                           local_to_utc(F.col("timestamp"), zone).alias("timestamp_utc"))


def date_partition_columns(journeys: DataFrame, timestamp_column: str = "timestamp") -> DataFrame:
    """Journey id and timestamp with UTC year, month and day derived from the timestamp."""
    ts = F.col(timestamp_column)
    return journeys.select("journey_id", timestamp_column, F.year(ts).alias("year"),
                           F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))
