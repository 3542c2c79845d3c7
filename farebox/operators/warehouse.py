"""Journey facts with station, date and mode dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.station_history import with_station_version
from farebox.sources.lake import write_partitioned

#: The member of a dimension that rows without a value belong to.
UNKNOWN = "unknown"

FACT_COLUMNS = ["journey_id", "timestamp", "transport_mode", "start_code", "start_valid_from", "start_zone",
                "end_code", "end_valid_from", "end_zone", "passenger_count", "fare_amount"]


def _station_key(code: str, valid_from: str) -> Column:
    """The code and the start of the version, in microseconds."""
    key = F.concat_ws("@", F.col(code), F.unix_micros(valid_from))
    return F.when(F.col(code).isNull(), F.lit(UNKNOWN)).otherwise(key)


def _mode_key() -> Column:
    """The stored mode after a mark, so that no mode can equal the unknown member."""
    return F.coalesce(F.concat(F.lit("="), "transport_mode"), F.lit(UNKNOWN))


def journey_facts(journeys: DataFrame, versions: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per journey with a timestamp, with the keys of its dimensions."""
    facts = journeys.where("timestamp IS NOT NULL")
    facts = with_station_version(facts, "station_start", versions, stations, "start")
    facts = with_station_version(facts, "station_end", versions, stations, "end")
    return facts.select(*FACT_COLUMNS, _station_key("start_code", "start_valid_from").alias("start_key"),
                        _station_key("end_code", "end_valid_from").alias("end_key"), _mode_key().alias("mode_key"),
                        F.to_date("timestamp").alias("date_key"))


def dimensions(journeys: DataFrame, versions: DataFrame) -> dict[str, DataFrame]:
    """Station versions, dates and modes, each with one row per key."""
    def with_unknown(members: DataFrame, key: str) -> DataFrame:
        other = members.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key))
        return members.unionByName(other, allowMissingColumns=True)

    dates = journeys.where("timestamp IS NOT NULL").select(F.to_date("timestamp").alias("date_key")).distinct()
    return {
        "station": with_unknown(versions.withColumn("station_key", _station_key("station_code", "valid_from")),
                                "station_key"),
        "date": dates.select("date_key", F.year("date_key").alias("year"), F.month("date_key").alias("month"),
                             F.dayofmonth("date_key").alias("day"), (F.weekday("date_key") + 1).alias("weekday")),
        "mode": with_unknown(journeys.where("transport_mode IS NOT NULL").select("transport_mode").distinct()
                             .withColumn("mode_key", _mode_key()), "mode_key"),
    }


def check_keys(facts: DataFrame, members: DataFrame, fact_key: str, key: str) -> None:
    """Fail unless every fact row finds exactly one member."""
    used = facts.select(F.col(fact_key).alias("key")).distinct()
    found = members.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("members"))
    wrong = (used.join(found, "key", "left").where("members IS NULL OR members > 1")
             .orderBy("key").limit(5).collect())
    if wrong:
        raise ValueError(f"{fact_key}: not exactly one row of the dimension for {[r.key for r in wrong]}")


def load_warehouse(spark: SparkSession, journeys: DataFrame, versions: DataFrame, stations: DataFrame,
                   location: str) -> None:
    """Write ``dim_station``, ``dim_date``, ``dim_mode`` and ``fact_journeys`` below ``location``, and check their keys."""
    for name, members in dimensions(journeys, versions).items():
        members.write.mode("overwrite").parquet(f"{location}/dim_{name}")
    facts = journey_facts(journeys, versions, stations)
    write_partitioned(facts, f"{location}/fact_journeys", ["date_key"])
    stored = spark.read.schema(facts.schema).parquet(f"{location}/fact_journeys")
    for fact_key, name in (("start_key", "station"), ("end_key", "station"), ("date_key", "date"), ("mode_key", "mode")):
        check_keys(stored, spark.read.parquet(f"{location}/dim_{name}"), fact_key,
                   "date_key" if name == "date" else f"{name}_key")
