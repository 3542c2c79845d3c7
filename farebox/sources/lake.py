"""The day-partitioned journey lake and other Parquet/CSV sinks.

Writes rebalance rows on the partition keys first (an adaptive hint that
also splits a day holding a large share of the rows across several tasks),
then write Snappy Parquet under unpadded ``year=/month=/day=`` folders.
Reloads use dynamic partition overwrite: only the days present in the
written data are replaced, every other day folder is left untouched.
Write errors propagate to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import JOURNEY_COLUMNS, JOURNEY_SCHEMA, PARTITION_COLUMNS
from farebox.sources.landed_csv import with_date_parts


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str] = PARTITION_COLUMNS,
                      mode: str = "overwrite") -> None:
    """Write Snappy Parquet split into one folder per key combination.

    With ``mode="overwrite"`` only the partitions present in ``df`` are
    replaced (dynamic overwrite).
    """
    (df.hint("rebalance", *keys)
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(*keys)
     .parquet(path))


def write_journey_lake(journeys: DataFrame, lake_path: str, rejects_path: str | None = None,
                       mode: str = "overwrite") -> None:
    """Write journeys by UTC day of their timestamp; NULL timestamps go to rejects.

    Date parts are recomputed from the timestamp so the folders always agree
    with the rows. Without a rejects location, rows without a timestamp fail
    the write.
    """
    placed = with_date_parts(journeys.select(*JOURNEY_COLUMNS))
    unplaced = journeys.where(F.col("timestamp").isNull())
    if rejects_path is not None:
        unplaced.write.mode("append").parquet(rejects_path)
    elif unplaced.limit(1).count() > 0:
        raise ValueError("journey rows without a timestamp cannot be placed in a day")
    write_partitioned(placed.where(F.col("timestamp").isNotNull()), lake_path, mode=mode)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the journey lake with the fixed schema (partition columns typed).

    Columns that files of an older layout lack read as NULL. No footers are
    merged to plan the scan.
    """
    return spark.read.schema(JOURNEY_SCHEMA).parquet(lake_path).select(*JOURNEY_COLUMNS)


def register_partitioned_table(spark: SparkSession, table: str, location: str,
                               schema: T.StructType = JOURNEY_SCHEMA,
                               partition_columns: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Declare a Parquet table over ``location`` if absent and load its partitions.

    A second registration leaves an existing table alone; partitions written
    before (or after) registration become visible through partition recovery.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION '{location}' "
        f"TBLPROPERTIES ('parquet.compression'='SNAPPY')")
    spark.catalog.recoverPartitions(table)


def replace_partitions(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for; create the table if absent.

    ``keys`` are the last columns of ``df``.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(keys)})")
    df.hint("rebalance", *keys).write.insertInto(table, overwrite=True)


def publish_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> None:
    """Replace the Parquet data at ``location`` and (re)register ``table`` over it."""
    df.write.mode("overwrite").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def switch_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> None:
    """Write ``df`` to ``location``, a new folder, and then point ``table`` there.

    Readers see the table as it was or as it is now. A stop before the switch
    leaves it as it was. The old folder stays, for readers that have begun.
    """
    df.write.parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def export_csv(df: DataFrame, folder: str) -> None:
    """Write a result as header CSV, replacing an earlier export in ``folder``.

    NULL is written as an empty field; doubles keep full precision.
    """
    (df.write.mode("overwrite").option("header", "true").option("nullValue", "")
     .option("emptyValue", '""').csv(folder))


def read_csv_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """An export as it was: an empty field is NULL, a quoted empty one the empty text."""
    # Unquoted empty fields take the null value; no text holds this one.
    return (spark.read.option("header", "true").option("nullValue", "\0")
            .schema(schema).csv(folder))
