"""The nightly batch: landed journeys and status polls made into the tables that reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import utc_timestamp
from farebox.operators import disruptions as D
from farebox.operators import journeys as J
from farebox.operators import quality as Q
from farebox.schemas import JOURNEY_COLUMNS, JOURNEY_DATA_COLUMNS
from farebox.session import run_folder
from farebox.sources import lake as L
from farebox.sources import landed_csv as C
from farebox.sources import status_feed as S
from farebox.sources.tables import read_table

AS_OF = "2024-04-01T00:00:00Z"
ENRICHED = [*JOURNEY_COLUMNS, "start_code", "end_code", "origin_zone", "disrupted_lines"]


def run_batch(lines: DataFrame, polls: DataFrame, stations: DataFrame, rail_lines: DataFrame,
              root: str, as_of: str = AS_OF) -> DataFrame:
    """Clean, enrich and store journeys; returns the stored table. Below ``root`` it writes:

    * ``parsed`` and ``status``: the typed lines and status records everything else reads;
    * ``rejects``: lines that cannot be loaded, with the reason;
    * ``checked``: distinct journeys, split by ``accepted``, with the rules that others fail;
    * ``journeys``: accepted journeys with station codes, origin zone and the number of
      disrupted lines of their mode, by mode, month and origin zone;
    * ``totals``: lines processed, rejected, repeated, quarantined and stored;
    * ``line_kpis``: the daily share of good service of every line.

    Rows equal in all ten journey columns count once. A disruption without an end lasts until
    ``as_of``. Each part is read back from storage, so a lost executor repeats only the part at hand.
    """
    spark = lines.sparkSession
    C.typed_lines(C.scan_lines(lines)).write.parquet(f"{root}/parsed")
    typed = spark.read.parquet(f"{root}/parsed")
    C.rejected_lines(typed).write.parquet(f"{root}/rejects")
    distinct = C.accepted_journeys(typed).select(*JOURNEY_COLUMNS).dropDuplicates(JOURNEY_DATA_COLUMNS)
    checked = Q.quarantine_invalid(distinct)
    checked.write.partitionBy("accepted").parquet(f"{root}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{root}/checked")

    S.status_records(S.distinct_polls(polls)).write.parquet(f"{root}/status")
    status = spark.read.parquet(f"{root}/status")
    D.line_performance_kpis(status).write.parquet(f"{root}/line_kpis")
    intervals = D.close_open_intervals(D.disruption_intervals(status), utc_timestamp(as_of))
    enriched = D.with_disrupted_lines(
        J.with_stations(checked.where("accepted").select(*JOURNEY_COLUMNS), stations),
        D.disruption_segments(intervals, rail_lines)).select(*ENRICHED)
    # Folder names cannot tell an empty mode from a missing one, so the files hold it too.
    stored = enriched.withColumn("mode", F.col("transport_mode"))
    L.write_partitioned(stored, f"{root}/journeys", ["mode", "year", "month", "origin_zone"])

    accepted = checked.agg(F.count(F.lit(1)).alias("distinct_rows"),
                           F.count_if("accepted").alias("stored_rows"))
    (typed.agg(F.count(F.lit(1)).alias("processed_lines"),
               F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"))
     .join(accepted).select(
         "processed_lines", "rejected_lines",
         (F.col("processed_lines") - F.col("rejected_lines") - F.col("distinct_rows")).alias("repeated_rows"),
         (F.col("distinct_rows") - F.col("stored_rows")).alias("quarantined_rows"), "stored_rows")
     .write.parquet(f"{root}/totals"))
    return spark.read.schema(stored.schema).parquet(f"{root}/journeys").select(*ENRICHED)


def batch_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch over a table folder; returns the stored journeys."""
    return run_batch(read_table(spark, tables_dir, "journey_csv_lines"),
                     read_table(spark, tables_dir, "status_polls"),
                     read_table(spark, tables_dir, "stations"), read_table(spark, tables_dir, "lines"),
                     run_folder(spark, "batch_etl_run"))
