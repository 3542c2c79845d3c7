"""Disruptions as they happen: events of lines, and the journeys they affect.

Status messages may arrive late, up to an allowed delay after the time they
report. What they say about a time is settled once messages arrive later than
that. Each batch carries on a small state from the batch before it: the times not
settled yet, and the last settled one of every line. Settling goes by the arrival
of any line's messages, so a line that falls silent holds nothing up.

Files should land in order of arrival. ``slack_minutes`` allows for files that land
later than newer ones; a message beyond it is set aside under ``missed``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import disruptions as D
from farebox.schemas import CSV_LINES_SCHEMA, STATUS_MESSAGES_SCHEMA
from farebox.sources import landed_csv as C
from farebox.sources import status_feed as S
from farebox.streaming.jobs import (_advance_clock, _date_folders, _dates_between, _dates_in,
                                    _file_stream, _latest_arrival, _lines_with_header, _run, _stored,
                                    _write_batch)

POINTS = "line_id string, event_time timestamp, status string"
EVENTS = "line_id string, event_time timestamp, event string, status string"
SPANS = "line_id string, start_time timestamp, end_time timestamp"
JOURNEYS = "journey_id string, timestamp timestamp, transport_mode string"
AFFECTED = f"{JOURNEYS}, disrupted_lines long"
MINUTE = 60_000_000


def _settle(messages: DataFrame, batch_id: int, out_root: str, delay_minutes: int,
            slack_minutes: int, until: int | None = None) -> tuple[DataFrame, int, int]:
    """Take up a batch of messages: the points that matter now, settled from one time to another.

    Both times are in microseconds. Nothing from ``until`` on is ever settled. The points are
    read from storage, where the next batch finds those it needs.
    """
    spark = messages.sparkSession
    held_back = (delay_minutes + slack_minutes) * MINUTE
    before, now = (_settled_until(clock, held_back, until)
                   for clock in _advance_clock(messages, batch_id, out_root))
    event_time = F.unix_micros("event_time")
    on_time = S.decode_messages(messages).where(
        F.unix_micros("arrival_time") - event_time <= delay_minutes * MINUTE)
    _write_batch(on_time.where(event_time < before), f"{out_root}/missed", batch_id)
    carried = _stored(spark, f"{out_root}/points", f"{POINTS}, needed boolean",
                      folders=f"batch_id={batch_id - 1}").where("needed").drop("needed", "batch_id")
    # Copies of a message say the same of the same time.
    fresh = D.status_points(on_time.where(event_time >= before))
    points = (carried.unionByName(fresh).groupBy("line_id", "event_time")
              .agg(F.min("status").alias("status")).persist())
    last = (points.where(event_time < now).groupBy("line_id")
            .agg(F.max("event_time").alias("last_settled")))
    needed = (event_time >= now) | F.col("event_time").eqNullSafe(F.col("last_settled"))
    _write_batch(points.join(last, "line_id", "left").withColumn("needed", needed)
                 .drop("last_settled"), f"{out_root}/points", batch_id)
    points.unpersist()
    stored = _stored(spark, f"{out_root}/points", POINTS, folders=f"batch_id={batch_id}")
    return stored.drop("batch_id"), before, now


def _settled_until(clock: int, held_back: int, until: int | None) -> int:
    settled = max(clock - held_back, 0)
    return settled if until is None else min(settled, until)


def _last_points(spark: SparkSession, out_root: str) -> DataFrame:
    """The points that the latest batch left to the next one."""
    last = _stored(spark, f"{out_root}/clock", "latest_arrival long").agg(F.max("batch_id")).first()[0]
    return (_stored(spark, f"{out_root}/points", f"{POINTS}, needed boolean",
                    folders=f"batch_id={-1 if last is None else last}")
            .where("needed").drop("needed", "batch_id"))


# Events ----------------------------------------------------------------------

def run_line_disruption_events(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                               delay_minutes: int = 30, slack_minutes: int = 0,
                               files_per_batch: int | None = 1000) -> None:
    """Write an event to ``events`` when a line becomes disrupted and when it runs well again.

    Each event is written once, when messages still on time can no longer change it.
    A message is on time up to ``delay_minutes`` after the time it reports.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        points, before, now = _settle(batch, batch_id, out_root, delay_minutes, slack_minutes)
        at = F.unix_micros("event_time")
        _write_batch(D.disruption_events(points).where((at >= before) & (at < now)),
                     f"{out_root}/events", batch_id)

    _run(_file_stream(spark, landing, STATUS_MESSAGES_SCHEMA, files_per_batch)
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def sent_events(spark: SparkSession, out_root: str) -> DataFrame:
    """All events that were sent."""
    return _stored(spark, f"{out_root}/events", EVENTS).drop("batch_id")


def expected_events(spark: SparkSession, out_root: str, delay_minutes: int = 30,
                    slack_minutes: int = 0) -> DataFrame:
    """Events still to be sent if no more messages arrive, for delays as in the run."""
    settled = _settled_until(_latest_arrival(spark, out_root),
                             (delay_minutes + slack_minutes) * MINUTE, None)
    return (D.disruption_events(_last_points(spark, out_root))
            .where(F.unix_micros("event_time") >= settled))


# Journeys --------------------------------------------------------------------

def _micros(time: dt.datetime) -> int:
    return round(time.timestamp() * 1_000_000)


def run_journeys_during_disruption(spark: SparkSession, journey_landing: str, status_landing: str,
                                   lines: DataFrame, out_root: str, checkpoint: str,
                                   until: dt.datetime, delay_minutes: int = 48 * 60,
                                   slack_minutes: int = 0,
                                   files_per_batch: int | None = 1000) -> None:
    """Write journeys made while a line of their mode was disrupted, from two streams.

    One stream brings landed CSV lines, the other status messages; either may be ahead.
    A journey is written to ``journeys`` once, when its time is settled. Until then it waits
    under ``waiting``, by date. Disrupted times are kept by date as well, so a journey that
    lands months late still finds them, and a batch opens no other dates.

    The run covers the time before ``until``. The last status of a line holds until then;
    later journeys wait, and ``undecided_journeys`` tells what is known of them.
    """
    end = _micros(until)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        points, before, now = _settle(batch.where("message IS NOT NULL").select("message.*"),
                                      batch_id, out_root, delay_minutes, slack_minutes, end)
        from_, to = F.timestamp_micros(F.lit(before)), F.timestamp_micros(F.lit(now))
        spans = D.disrupted_spans(points).select(
            "line_id", F.greatest("start_time", from_).alias("start_time"),
            F.least("end_time", to).alias("end_time"))
        _write_batch(D.spans_by_date(spans), f"{out_root}/disrupted", batch_id, keys=("date",))

        landed = batch.where("line IS NOT NULL").select("line.*")
        fresh = (C.accepted_journeys(C.typed_lines(C.scan_lines(
            *_lines_with_header(landed, batch_id, f"{out_root}/held"))))
            .select("journey_id", "timestamp", "transport_mode").persist())
        at = F.unix_micros("timestamp")
        _write_batch(fresh.where(at >= now).withColumn("date", F.to_date("timestamp")),
                     f"{out_root}/waiting", batch_id, keys=("date",))
        # Before the first message nothing is settled, and all journeys wait.
        folders = _date_folders(_dates_between(before, now)) if before else ""
        waited = (_stored(session, f"{out_root}/waiting", JOURNEYS, batch_id, folders)
                  .where((at >= before) & (at < now)).drop("batch_id"))
        due = fresh.where(at < now).unionByName(waited).persist()
        known = _stored(session, f"{out_root}/disrupted", SPANS, batch_id + 1,
                        _date_folders(_dates_in(due, "timestamp")))
        _write_batch(D.journeys_during_disruption(due, D.disruption_segments(known, lines)),
                     f"{out_root}/journeys", batch_id)
        for held in (due, fresh, batch):
            held.unpersist()

    def stream(landing, schema, name, other, other_schema):
        return _file_stream(spark, landing, schema, files_per_batch).select(
            F.struct(*schema.names).alias(name), F.lit(None).cast(other_schema).alias(other))

    messages = stream(status_landing, STATUS_MESSAGES_SCHEMA, "message", "line", CSV_LINES_SCHEMA)
    journeys = stream(journey_landing, CSV_LINES_SCHEMA, "line", "message", STATUS_MESSAGES_SCHEMA)
    _run(messages.unionByName(journeys).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def decided_journeys(spark: SparkSession, out_root: str) -> DataFrame:
    """Journeys written so far."""
    return _stored(spark, f"{out_root}/journeys", AFFECTED).drop("batch_id")


def undecided_journeys(spark: SparkSession, lines: DataFrame, out_root: str, until: dt.datetime,
                       delay_minutes: int = 48 * 60, slack_minutes: int = 0) -> DataFrame:
    """Waiting journeys that the statuses known so far place in a disruption.

    After both streams have ended, these and the decided ones are the whole result.
    """
    settled = _settled_until(_latest_arrival(spark, out_root),
                             (delay_minutes + slack_minutes) * MINUTE, _micros(until))
    spans = D.close_open_intervals(D.disrupted_spans(_last_points(spark, out_root)),
                                   F.timestamp_micros(F.lit(_micros(until))))
    waiting = (_stored(spark, f"{out_root}/waiting", JOURNEYS).drop("batch_id")
               .where(F.unix_micros("timestamp") >= settled))
    return D.journeys_during_disruption(waiting, D.disruption_segments(spans, lines))
