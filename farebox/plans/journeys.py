"""Journey flow, station, trend and distribution jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import journeys as J
from farebox.sources import tables
from farebox.sources.tables import read_table


def _journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.parquet_journey_scan(spark, tables_dir)


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def parquet_journey_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored journey row with the fixed journey schema."""
    return _journeys(spark, tables_dir)


def journey_flow_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger flow between each origin and destination."""
    return J.journey_flow_metrics(_journeys(spark, tables_dir))


def zone_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys and passengers between origin and destination fare zones."""
    return J.zone_flow_matrix(_journeys(spark, tables_dir), _stations(spark, tables_dir))


def geographic_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reference stations per zone seen in journeys."""
    return J.geographic_coverage(_journeys(spark, tables_dir), _stations(spark, tables_dir))


def standardize_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference station codes for both journey ends."""
    return J.standardize_station_codes(_journeys(spark, tables_dir), _stations(spark, tables_dir))


def daily_mode_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily journeys per cleaned mode with a seven-day moving average."""
    return J.daily_mode_trend(_journeys(spark, tables_dir))


def top_origin_destination_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest origin-destination pairs per month, ties included."""
    return J.top_origin_destination_pairs(_journeys(spark, tables_dir))


def journey_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per cleaned mode."""
    return J.journey_duration_quantiles(_journeys(spark, tables_dir))


def approx_distinct_journeys_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct journey ids per day."""
    return J.approx_distinct_journeys_by_day(_journeys(spark, tables_dir))


def normalize_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey times read as Lisbon wall-clock time, converted to UTC."""
    return J.normalize_utc(_journeys(spark, tables_dir))


def date_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC year, month and day derived from each journey's timestamp."""
    return J.date_partition_columns(_journeys(spark, tables_dir))
