"""Structured Streaming jobs over landing folders.

Each job reads a landing folder of Parquet files (rows of one feed, files
added over time) as a file stream, keeps its progress in a checkpoint
folder and can be stopped and restarted at any point: a restart neither
loses nor repeats input.

Jobs with several outputs use ``foreachBatch`` and write each output under
a ``batch_id=<n>`` partition with dynamic overwrite, so a replayed
micro-batch replaces exactly what it wrote before and never duplicates it.
Readers of those outputs see an append-only table. What a batch must know of
earlier ones it reads from those outputs, without its own batch id, so a replay
decides as the first run did. An output folder therefore belongs to one
checkpoint. Such outputs are stored by date, and a batch opens the folders of its
own dates only, so it costs the same however long the job has run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import disruptions as D
from farebox.schemas import (CSV_LINES_SCHEMA, JOURNEY_COLUMNS, JOURNEY_SCHEMA,
                             STATUS_MESSAGES_SCHEMA, STATUS_POLLS_SCHEMA)
from farebox.sources import landed_csv as C
from farebox.sources import status_feed as S


def _write_batch(df: DataFrame, path: str, batch_id: int, keys: tuple[str, ...] = (),
                 fmt: str = "parquet", **options) -> None:
    """Write one micro-batch's output under ``batch_id=<n>``, replacing a replay."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*keys, "batch_id"))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def _stored(spark: SparkSession, path: str, columns: T.StructType | str,
            before: int | None = None, folders: str = "") -> DataFrame:
    """Rows that batches wrote to ``path``, or only those of batches before ``before``.

    ``folders`` is a pattern for the folders below ``path`` to open, all if empty.
    Nothing written yet gives no rows.
    """
    if isinstance(columns, str):
        columns = T.StructType.fromDDL(columns)
    schema = T.StructType([*columns.fields, T.StructField("batch_id", T.LongType())])
    try:
        rows = (spark.read.schema(schema).option("basePath", path)
                .parquet(f"{path}/{folders}" if folders else path).select(*schema.names))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # The limit lets the planner leave out joins with these rows.
        rows = spark.createDataFrame([], schema).limit(0)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _dates_in(df: DataFrame, time: Column | str) -> set[dt.date | None]:
    """The UTC dates of a column, one row each."""
    return {row.date for row in df.select(F.to_date(time).alias("date")).distinct().collect()}


def _date_folders(dates: Iterable[dt.date | None]) -> str:
    """The folders of ``dates`` in an output stored by ``date``."""
    names = sorted("__HIVE_DEFAULT_PARTITION__" if d is None else str(d) for d in dates)
    return f"date={{{','.join(names or ['none'])}}}"


def _dates_between(start: int, end: int) -> set[dt.date]:
    """UTC dates from one time to another, both in microseconds."""
    first, last = (dt.datetime.fromtimestamp(at // 1_000_000, dt.timezone.utc).date()
                   for at in (start, end))
    return {first + dt.timedelta(days=n) for n in range((last - first).days + 1)}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


# Status poll ingest ---------------------------------------------------------

STATUS_RECORDS = ("poll_id long, entry_index int, line_id string, line_name string, "
                  "status string, reason string, timestamp timestamp")


def run_status_ingest(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                      files_per_batch: int | None = 1000) -> None:
    """Ingest landed status polls: flatten, archive, publish keyed messages, log runs.

    A poll id is processed once, however late it lands or lands again: the run
    log names every poll processed before, by the date of its request, which all
    copies of a poll share. Per micro-batch the job writes:

    * ``records``: flat records with poll id and entry position;
    * ``archive/line_status``: JSON Lines by UTC date of the record;
    * ``messages``: key (line id or ``default``) and JSON value;
    * ``run_log``: one row per poll, success with record count or failure.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        requested = F.to_date("requested_at")
        # Each use of a batch reads its files anew, so it is used once: bodies are decoded and let go.
        landed = (S.poll_outcome(S.distinct_polls(batch))
                  .select("poll_id", "requested_at", "http_status", "entries", "failure").persist())
        done = _stored(batch.sparkSession, f"{out_root}/run_log", "poll_id long", batch_id,
                       _date_folders(_dates_in(landed, requested))).drop("batch_id")
        polls = landed.join(done, "poll_id", "left_anti")
        records = S.status_records(polls).persist()
        _write_batch(records, f"{out_root}/records", batch_id)
        _write_batch(S.archive_rows(records), f"{out_root}/archive/line_status", batch_id,
                     keys=("year", "month", "day"), fmt="json", ignoreNullFields="false")
        _write_batch(S.keyed_records(records), f"{out_root}/messages", batch_id)
        # A poll without an id cannot be known again, so the log leaves it out.
        _write_batch(S.run_summary(polls.where("poll_id IS NOT NULL"), requested.alias("date")),
                     f"{out_root}/run_log", batch_id, keys=("date",))
        records.unpersist()
        landed.unpersist()

    _run(_file_stream(spark, landing, STATUS_POLLS_SCHEMA, files_per_batch)
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def read_status_records(spark: SparkSession, out_root: str) -> DataFrame:
    return _stored(spark, f"{out_root}/records", STATUS_RECORDS).drop("batch_id")


# Status message windows -----------------------------------------------------

WINDOW_KEYS = ["window_start", "window_end", "line_id", "status"]
COUNTED_RECORDS = ("shard_id string, sequence_number string, window_start timestamp, "
                   "window_end timestamp, line_id string, status string, final_at long")
WINDOW_COUNTS = ("window_start timestamp, window_end timestamp, line_id string, status string, "
                 "message_count long")


def _count_windows(records: DataFrame) -> DataFrame:
    return records.groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).alias("message_count"))


def run_status_window_counts(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                             duration: str = "15 minutes", delay_minutes: int = 30,
                             files_per_batch: int | None = 1000) -> None:
    """Count status messages per line, status and event-time window.

    Re-read records (same shard and sequence number) count once. A record is
    dropped only when it arrives more than ``delay_minutes`` after its event
    time. A window is final once messages arrive later than that after its end,
    so event times in the future hold nothing up and push nothing out. Per
    micro-batch the job writes:

    * ``counted``: the records that count, by the date on which their window is final;
    * ``clock``: the latest arrival;
    * ``windows``: counts of windows that became final. Should a file land out
      of order and add to such a window, its new counts are written as well.
    """
    delay = delay_minutes * 60_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrival = F.unix_micros("arrival_time")
        fresh = (S.distinct_messages(S.decode_messages(batch)
                                     .where(arrival - F.unix_micros("event_time") <= delay))
                 .withColumn("w", F.window("event_time", duration))
                 .select("shard_id", "sequence_number", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "line_id", "status",
                         (F.unix_micros("w.end") + delay).alias("final_at")))
        final_date = F.to_date(F.timestamp_micros("final_at"))
        # Copies of a record share its window, so no other dates hold any.
        dates = _dates_in(fresh, final_date)
        seen = _stored(session, f"{out_root}/counted", COUNTED_RECORDS, batch_id, _date_folders(dates))
        fresh = fresh.join(seen, ["shard_id", "sequence_number"], "left_anti").persist()
        _write_batch(fresh.withColumn("date", final_date), f"{out_root}/counted", batch_id,
                     keys=("date",))

        before, now = _advance_clock(batch, batch_id, out_root)
        if before:
            dates |= _dates_between(before, now)
        counted = _stored(session, f"{out_root}/counted", COUNTED_RECORDS, batch_id,
                          _date_folders(dates))
        final = counted.drop("batch_id").unionByName(fresh).where(F.col("final_at") < now)
        reopened = fresh.where(F.col("final_at") < before).select("window_start").distinct()
        _write_batch(
            _count_windows(final.where(F.col("final_at") >= before)).unionByName(_count_windows(
                final.where(F.col("final_at") < before)
                .join(reopened, "window_start", "left_semi"))),
            f"{out_root}/windows", batch_id)
        fresh.unpersist()

    _run(_file_stream(spark, landing, STATUS_MESSAGES_SCHEMA, files_per_batch)
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def _latest_arrival(spark: SparkSession, out_root: str, folders: str = "") -> int:
    """The latest arrival so far in microseconds, 0 before the first."""
    clock = _stored(spark, f"{out_root}/clock", "latest_arrival long", folders=folders)
    return clock.agg(F.coalesce(F.max("latest_arrival"), F.lit(0))).first()[0]


def _advance_clock(messages: DataFrame, batch_id: int, out_root: str) -> tuple[int, int]:
    """The latest arrival before this batch and after it, which is written to ``clock``."""
    before = _latest_arrival(messages.sparkSession, out_root, f"batch_id={batch_id - 1}")
    latest = messages.agg(F.greatest(F.lit(before), F.max(F.unix_micros("arrival_time")))
                          .alias("latest_arrival"))
    _write_batch(latest, f"{out_root}/clock", batch_id)
    return before, _latest_arrival(messages.sparkSession, out_root, f"batch_id={batch_id}")


def final_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Counts of the windows that are final."""
    written = _stored(spark, f"{out_root}/windows", WINDOW_COUNTS)
    return written.groupBy(*WINDOW_KEYS).agg(
        F.max_by("message_count", "batch_id").alias("message_count"))


def open_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Counts so far of the windows that more messages may join."""
    counted = _stored(spark, f"{out_root}/counted", COUNTED_RECORDS)
    return _count_windows(counted.where(F.col("final_at") >= _latest_arrival(spark, out_root)))


# Latest status per line ------------------------------------------------------

def run_latest_line_status(spark: SparkSession, landing: str, target: str, checkpoint: str,
                           files_per_batch: int | None = 1000) -> None:
    """Keep the current status of every line as a table rewritten each micro-batch.

    The per-line state (one row per line) lives in the checkpoint, so a
    restart continues from it. Late records are not dropped.
    """
    decoded = S.decode_messages(_file_stream(spark, landing, STATUS_MESSAGES_SCHEMA,
                                             files_per_batch))
    latest = D.latest_status(decoded)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(latest.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Journey CSV files -----------------------------------------------------------

def _lines_with_header(batch: DataFrame, batch_id: int, held: str) -> tuple[DataFrame, DataFrame]:
    """The lines that can be read by now, and the headers they need.

    Headers are kept in ``held``, and so are lines whose header has not landed;
    the batch that brings the header takes them up. Both are stored by the date on
    which their file arrived, which all lines of a file share. Headers are read back
    once stored: their size is known then, and few of them need no shuffle of the lines.
    """
    spark = batch.sparkSession
    arrived = F.to_date("landed_at")
    dates = _date_folders(_dates_in(batch, arrived))
    known = _stored(spark, f"{held}/headers", CSV_LINES_SCHEMA, batch_id, dates).drop("batch_id")
    waiting = _stored(spark, f"{held}/lines", CSV_LINES_SCHEMA, batch_id, dates).drop("batch_id")
    is_header = F.col("line_number") == 1
    new = (batch.where(is_header).dropDuplicates(["file_name"])
           .join(known, "file_name", "left_anti").select(*CSV_LINES_SCHEMA.names))
    data = batch.where(~is_header)
    _write_batch(new.withColumn("date", arrived), f"{held}/headers", batch_id, keys=("date",))
    stored = _stored(spark, f"{held}/headers", CSV_LINES_SCHEMA, batch_id + 1, dates)
    headers, new = stored.drop("batch_id"), stored.where(F.col("batch_id") == batch_id)
    _write_batch(data.join(headers, "file_name", "left_anti").withColumn("date", arrived),
                 f"{held}/lines", batch_id, keys=("date",))
    return (data.join(headers, "file_name", "left_semi")
            .unionByName(waiting.join(new, "file_name", "left_semi"))), headers


def run_incremental_load(spark: SparkSession, landing: str, target: str, rejects: str,
                         checkpoint: str, held: str,
                         files_per_batch: int | None = 1000) -> None:
    """Append each newly landed journey CSV file to ``target`` exactly once.

    The landing folder holds landed line rows. The lines of one CSV file may
    land apart and in any order: those that land before their header wait in
    ``held``. Accepted rows carry their ``file_name``; rejected lines go to
    ``rejects``. The target is only ever added to, one batch partition at a
    time.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed = C.typed_lines(C.scan_lines(*_lines_with_header(batch, batch_id, held))).persist()
        _write_batch(C.rejected_lines(typed), rejects, batch_id)
        _write_batch(C.accepted_journeys(typed).select("file_name", *JOURNEY_COLUMNS),
                     target, batch_id)
        typed.unpersist()
        batch.unpersist()

    _run(_file_stream(spark, landing, CSV_LINES_SCHEMA, files_per_batch)
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def read_incremental_target(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([T.StructField("file_name", T.StringType()), *JOURNEY_SCHEMA.fields])
    return _stored(spark, target, schema).select("file_name", *JOURNEY_COLUMNS)


def run_journey_hourly_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              held: str, delay_hours: int = 48,
                              files_per_batch: int | None = 1000) -> None:
    """Count accepted journey rows per UTC hour and mode from landed CSV files.

    A row is dropped when its file landed more than ``delay_hours`` after
    the end of the row's hour. Lines that land before their header wait in
    ``held``. Each micro-batch writes its partial counts;
    ``read_hourly_counts`` sums them, so a replayed batch is replaced, not
    added twice.
    """
    limit = F.lit((delay_hours + 1) * 3_600_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = C.accepted_journeys(C.typed_lines(C.scan_lines(
            *_lines_with_header(batch, batch_id, held))))
        hour = F.date_trunc("hour", "timestamp")
        kept = rows.where((F.unix_micros("landed_at") - F.unix_micros(hour)) <= limit)
        counts = kept.groupBy(hour.alias("hour_start"), "transport_mode").agg(
            F.count(F.lit(1)).alias("journey_count"))
        _write_batch(counts, out, batch_id)
        batch.unpersist()

    _run(_file_stream(spark, landing, CSV_LINES_SCHEMA, files_per_batch)
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = _stored(spark, out, "hour_start timestamp, transport_mode string, journey_count long")
    return (counts.groupBy("hour_start", "transport_mode")
            .agg(F.sum("journey_count").cast("long").alias("journey_count")))
