"""Merging the small files that many loads leave in a day-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import PARTITION_COLUMNS

TARGET_BYTES = 128 << 20


def day_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows, data files and bytes of every day of a table. Only file footers are read.

    A file counts at its first row, so rows are counted per day and not by their file's path.
    """
    first = F.col("row_index") == 0
    return (spark.table(table).select(*PARTITION_COLUMNS, "_metadata.row_index", "_metadata.file_size")
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.count("*").alias("row_count"), F.count_if(first).alias("files"),
                 F.sum(F.when(first, F.col("file_size"))).alias("bytes")))


def compact_days(spark: SparkSession, table: str, work_path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite the days of ``table`` that hold more files than ``target_bytes`` a file needs.

    Returns the number of days rewritten, 0 when run again. New files are
    written below ``work_path``, a new folder that stays part of the table, and
    counted there. Only then is each day's partition pointed to its new files,
    so readers see a day's old files or its new ones. A run stopped midway
    leaves every day whole; the next run goes on with the days left. Nothing
    else may write to the table meanwhile. Old files stay, for readers that
    have begun.
    """
    needed = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
    days = (day_files(spark, table).withColumn("parts", needed).where("files > parts")
            .orderBy(*PARTITION_COLUMNS).collect())
    if not days:
        return 0
    # One row per day, so the plan is small however many rows the days hold.
    starts, plan = 0, []
    for day in days:
        plan.append((day.year, day.month, day.day, starts, day.parts))
        starts += day.parts
    plan = spark.createDataFrame(plan, "year int, month int, day int, first int, parts int")
    columns = spark.table(table).columns
    place = F.col("first") + (F.monotonically_increasing_id() % F.col("parts")).cast("int")
    (spark.table(table).join(F.broadcast(plan), PARTITION_COLUMNS).withColumn("place", place)
     .repartitionById(starts, "place").select(*columns)
     .write.option("compression", "snappy").partitionBy(*PARTITION_COLUMNS).parquet(work_path))

    written = {(r.year, r.month, r.day): r.n for r in spark.read.parquet(work_path)
               .groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("n")).collect()}
    wrong = [d for d in days if written.get((d.year, d.month, d.day)) != d.row_count]
    if wrong:
        raise RuntimeError(f"{len(wrong)} days changed while they were rewritten; the table was left as it is")
    for day in days:
        folder = f"{work_path}/year={day.year}/month={day.month}/day={day.day}"
        spark.sql(f"ALTER TABLE {table} PARTITION (year={day.year}, month={day.month}, day={day.day})"
                  f" SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return len(days)
