"""Line-status analytics: disruption intervals, service KPIs and status changes.

A line's records are put in sequence day by day; only the edges of the days
are then compared along the whole history of the line. Journeys meet
disruptions through per-mode time segments (see ``disruption_segments``),
joined on mode and day so the join is an equi-join with a range check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import seconds_between
from farebox.sources.status_feed import GOOD_SERVICE

DAY_MICROS = 86_400_000_000


def _status_runs(records: DataFrame, time: str, *ties: str, first: tuple[str, ...] = ()) -> DataFrame:
    """Runs of one status within a UTC day of a line, with the status before and the time after.

    Columns named in ``first`` keep the value of the run's first record.

    Runs are found day by day. Only the first and the last run of a day look
    beyond it: they share the NULL ``chain`` of their line, which so holds at
    most two rows a day. All other runs have their date as ``chain``.
    """
    in_day = Window.partitionBy("line_id", "date").orderBy(time, *ties)
    across = Window.partitionBy("line_id", "chain").orderBy("date", "run")
    order = F.struct(time, *ties)
    return (records.where(F.col("line_id").isNotNull() & F.col("status").isNotNull())
            .withColumn("date", F.to_date(time))
            .withColumn("before", F.lag("status").over(in_day))
            .withColumn("after", F.lead(time).over(in_day))
            .withColumn("run", F.count_if(_changed()).over(
                in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("line_id", "date", "run")
            .agg(F.first("status").alias("status"),
                 F.min_by("before", order).alias("before"),
                 *[F.min_by(name, order).alias(name) for name in first],
                 F.min(time).alias("start_time"),
                 F.max_by("after", order).alias("after"),
                 F.count(F.lit(1)).alias("poll_count"))
            .withColumn("chain", F.when((F.col("run") > 1) & F.col("after").isNotNull(),
                                        F.col("date")))
            .withColumn("before", F.coalesce("before", F.lag("status").over(across)))
            .withColumn("after", F.coalesce("after", F.lead("start_time").over(across))))


def _changed() -> Column:
    return F.col("before").isNull() | (F.col("before") != F.col("status"))


def disruption_intervals(records: DataFrame) -> DataFrame:
    """Merge consecutive identical non-good statuses into intervals per line.

    Records are ordered by time, then poll id (then entry position). A run
    ends at the time of the next record of the line, whatever its status;
    a run with no later record is open (NULL end).
    """
    so_far = (Window.partitionBy("line_id", "chain").orderBy("date", "run")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_status_runs(records, "timestamp", "poll_id", "entry_index")
            .withColumn("interval", F.count_if(_changed()).over(so_far))
            .where(F.col("status") != F.lit(GOOD_SERVICE))
            .groupBy("line_id", "chain", "interval")
            .agg(F.first("status").alias("status"),
                 F.min("start_time").alias("start_time"),
                 F.max_by("after", F.struct("date", "run")).alias("end_time"),
                 F.sum("poll_count").alias("poll_count"))
            .select("line_id", "status", "start_time", "end_time", "poll_count"))


def close_open_intervals(intervals: DataFrame, as_of: Column) -> DataFrame:
    """Give open intervals the end ``as_of``."""
    return intervals.withColumn("end_time", F.coalesce(F.col("end_time"), as_of))


def line_performance_kpis(records: DataFrame) -> DataFrame:
    """Polls and share reporting good service per line and UTC date."""
    recs = records.where(F.col("line_id").isNotNull() & F.col("status").isNotNull())
    good = F.col("status") == F.lit(GOOD_SERVICE)
    return (recs.groupBy("line_id", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("poll_count"),
                 F.count_if(good).alias("good_service_count"))
            .withColumn("good_service_pct",
                        F.lit(100.0) * F.col("good_service_count") / F.col("poll_count")))


def _days_covered(start: Column, end: Column) -> Column:
    """Every UTC date an interval ``[start, end)`` overlaps."""
    last = F.to_date(F.timestamp_micros(F.unix_micros(end) - F.lit(1)))
    return F.sequence(F.to_date(start), last)


def disruption_minutes_by_line_day(intervals: DataFrame) -> DataFrame:
    """Minutes each line spent disrupted per UTC date; intervals split at midnight."""
    spans = intervals.where(F.col("end_time") > F.col("start_time"))
    days = spans.select("line_id", "start_time", "end_time",
                        F.explode(_days_covered(F.col("start_time"), F.col("end_time")))
                        .alias("date"))
    day_start = F.unix_date("date").cast("long") * F.lit(DAY_MICROS)
    lo = F.greatest(F.unix_micros("start_time"), day_start)
    hi = F.least(F.unix_micros("end_time"), day_start + F.lit(DAY_MICROS))
    return (days.withColumn("overlap", hi - lo).where(F.col("overlap") > 0)
            .groupBy("line_id", "date")
            .agg((F.sum("overlap") / F.lit(60_000_000.0)).alias("disrupted_minutes")))


def spans_by_date(spans: DataFrame) -> DataFrame:
    """Spans ``[start_time, end_time)`` cut at midnight, with their ``date``; empty ones go."""
    day = F.explode(_days_covered(F.col("start_time"), F.col("end_time"))).alias("date")
    return (spans.where(F.col("end_time") > F.col("start_time")).select("*", day)
            .withColumn("start_time", F.greatest("start_time", F.col("date").cast("timestamp")))
            .withColumn("end_time", F.least("end_time", F.date_add("date", 1).cast("timestamp"))))


def disruption_segments(intervals: DataFrame, lines: DataFrame) -> DataFrame:
    """Per mode and UTC date, maximal time segments with a constant count of disrupted lines.

    Intervals are cut at midnight first, so each date is worked out on its own.
    Intervals of one line never overlap, so the number of lines disrupted at
    a time is the number of intervals covering it: a running sum of +1 at
    each start and -1 at each end. Segments with a positive count are
    returned, ready for an equi-join on ``(transport_mode, date)``.
    """
    modes = lines.select("line_id", "transport_mode")
    parts = (intervals.where(F.col("end_time") > F.col("start_time"))
             .join(modes, "line_id", "inner")
             .withColumn("date", F.explode(_days_covered(F.col("start_time"), F.col("end_time")))))
    start = F.greatest("start_time", F.col("date").cast("timestamp"))
    end = F.least("end_time", F.date_add("date", 1).cast("timestamp"))
    edges = F.array(F.struct(start.alias("at"), F.lit(1).alias("delta")),
                    F.struct(end.alias("at"), F.lit(-1).alias("delta")))
    events = (parts.select("transport_mode", "date", F.inline(edges))
              .groupBy("transport_mode", "date", "at").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy("transport_mode", "date").orderBy("at")
    return (events
            .withColumn("disrupted_lines", F.sum("delta").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("seg_end", F.lead("at").over(w))
            .where((F.col("disrupted_lines") > 0) & F.col("seg_end").isNotNull())
            .select("transport_mode", "date", F.col("at").alias("seg_start"), "seg_end",
                    F.col("disrupted_lines").cast("long")))


def with_disrupted_lines(journeys: DataFrame, segments: DataFrame) -> DataFrame:
    """All journeys with the number of lines of their mode disrupted at their time, or 0."""
    cond = ((journeys["transport_mode"] == segments["transport_mode"])
            & (F.to_date(journeys["timestamp"]) == segments["date"])
            & (journeys["timestamp"] >= segments["seg_start"])
            & (journeys["timestamp"] < segments["seg_end"]))
    return journeys.join(segments, cond, "left").select(
        *[journeys[name] for name in journeys.columns],
        F.coalesce(segments["disrupted_lines"], F.lit(0)).cast("long").alias("disrupted_lines"))


def journeys_during_disruption(journeys: DataFrame, segments: DataFrame) -> DataFrame:
    """Journeys that started while at least one line of their mode was disrupted.

    Segments are disjoint per mode, so each journey matches at most one and
    repeated journey rows stay repeated.
    """
    j = journeys.where(F.col("timestamp").isNotNull()).select(
        "journey_id", "timestamp", "transport_mode", F.to_date("timestamp").alias("date"))
    cond = ((j["transport_mode"] == segments["transport_mode"]) & (j["date"] == segments["date"])
            & (j["timestamp"] >= segments["seg_start"]) & (j["timestamp"] < segments["seg_end"]))
    return j.join(segments, cond, "inner").select(
        j["journey_id"], j["timestamp"], j["transport_mode"], segments["disrupted_lines"])


def status_transitions(decoded: DataFrame) -> DataFrame:
    """One event each time a line's status differs from its previous record."""
    recs = decoded.select("line_id", "event_time", "status").distinct()
    return (_status_runs(recs, "event_time", "status")
            .where(F.col("before") != F.col("status"))
            .select("line_id", F.col("start_time").alias("event_time"),
                    F.col("before").alias("previous_status"), "status"))


def status_points(decoded: DataFrame) -> DataFrame:
    """One row per line and time reported, with a disrupted ``status`` or NULL for good service.

    Of several disrupted statuses at one time the first in text order counts.
    """
    disrupted = F.when(F.col("status") != F.lit(GOOD_SERVICE), F.col("status"))
    return (decoded.where(F.col("line_id").isNotNull() & F.col("status").isNotNull())
            .groupBy("line_id", "event_time").agg(F.min(disrupted).alias("status")))


def _point_runs(points: DataFrame) -> DataFrame:
    """Runs of points that are all disrupted or all not; ``named`` is the first point's status."""
    return _status_runs(points.select("line_id", "event_time", F.col("status").alias("named"),
                                      F.col("status").isNotNull().alias("status")),
                        "event_time", first=("named",))


def disruption_events(points: DataFrame) -> DataFrame:
    """A ``start`` where a line becomes disrupted and an ``end`` where it runs well again."""
    return (_point_runs(points)
            .where(F.col("status") != F.coalesce("before", F.lit(False)))
            .select("line_id", F.col("start_time").alias("event_time"),
                    F.when(F.col("status"), "start").otherwise("end").alias("event"),
                    F.col("named").alias("status")))


def disrupted_spans(points: DataFrame) -> DataFrame:
    """Times ``[start_time, end_time)`` in which a line is disrupted, open after its last point."""
    return _point_runs(points).where("status").select(
        "line_id", "start_time", F.col("after").alias("end_time"))


def arrival_lag_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile arrival lag (seconds) per line."""
    lag = seconds_between(F.col("arrival_time"), F.col("event_time"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (decoded.where(F.col("line_id").isNotNull())
            .groupBy("line_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("line_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def message_copies(messages: DataFrame) -> DataFrame:
    """Distinct (partition key, data) messages with first arrival and copy count."""
    return (messages.groupBy("partition_key", "data")
            .agg(F.min("arrival_time").alias("first_arrival"),
                 F.count(F.lit(1)).alias("copies")))


def latest_status(decoded: DataFrame) -> DataFrame:
    """Current status per line: greatest event time, then later arrival, then sequence.

    Sequence numbers are compared as numbers of any length: without leading
    zeros, the longer one is greater, and equally long ones sort as text.
    """
    digits = F.ltrim(F.col("sequence_number"), F.lit("0"))
    best = F.max(F.struct(
        F.col("event_time"), F.col("arrival_time"),
        F.length(digits).alias("digits"), digits.alias("sequence"),
        F.col("status"), F.col("reason")))
    return (decoded.where(F.col("line_id").isNotNull())
            .groupBy("line_id").agg(best.alias("b"))
            .select("line_id", F.col("b.status").alias("status"),
                    F.col("b.reason").alias("reason"), F.col("b.event_time").alias("event_time")))
