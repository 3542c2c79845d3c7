"""Reading the stored tables of a data folder.

A data folder holds one Parquet data set per table, named ``<table>.parquet``.
Readers select only what Catalyst asks for, so a two-column query reads two
columns from the files, and filters on stored columns reach the scan.

Hours and dates of the stored timestamps are meant in UTC, so reading a table
sets the session's time zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import JOURNEY_COLUMNS, JOURNEY_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))


def read_journeys(spark: SparkSession, path: str) -> DataFrame:
    """Read processed journey Parquet with the fixed thirteen-column schema.

    The schema is supplied rather than inferred, so files written under an
    older layout read their missing columns as NULL and no footer sampling is
    needed to plan the scan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(JOURNEY_SCHEMA).parquet(path).select(*JOURNEY_COLUMNS)


def parquet_journey_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored journey rows, typed as the journey table declares."""
    return read_journeys(spark, table_path(tables_dir, "journeys"))
