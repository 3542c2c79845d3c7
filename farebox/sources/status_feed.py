"""Line-status poll responses and line-status stream messages.

A poll is one landed HTTP response: ``(poll_id, endpoint, requested_at,
received_at, http_status, body)``. A successful body is a JSON array with one
object per line (``id``, ``name``, ``lineStatuses``). Decoding uses
``from_json`` with a fixed schema, so it runs in the JVM and a truncated
body simply fails to decode instead of failing the job.

A stream message is ``(sequence_number, shard_id, partition_key,
arrival_time, data)`` where ``data`` is a flat status record as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import read_timestamp

# Fields read from each line entry of a status response.
ENTRY_SCHEMA = (
    "id string, name string, "
    "lineStatuses array<struct<statusSeverityDescription:string, reason:string>>")

# The flat record carried by a stream message; timestamp is ISO text in UTC.
MESSAGE_SCHEMA = "line_id string, line_name string, status string, reason string, timestamp string"

# Event-time text of a message: ISO date and time, optional fraction, no zone.
MESSAGE_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Text form of record timestamps in archives and messages (UTC, no suffix).
RECORD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

GOOD_SERVICE = "Good Service"


# Only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A text that begins with a brace, as an element of some array.
_TEXT_LIKE_OBJECT = r'[\[,]\s*"\s*\{'


def is_json_array(text: Column) -> Column:
    """Whether the whole text is one JSON array, white space around it aside.

    The parser stops at the end of the first value, so the text is tried inside
    an object and inside an array: nothing that follows a value fits both.
    """
    in_object = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return (F.ltrim(text, F.lit(" \t\r\n")).startswith("[")
            & F.coalesce((F.size(in_object) == 1) & (in_array == 1), F.lit(False)))


def decoded_body(body: Column) -> Column:
    """The entries of a body, or NULL when it is not a JSON array.

    Entries are read one by one, so one that is no object has NULL fields and
    leaves the others alone. A text entry is no object, even if it holds JSON;
    kinds of entries are only looked up in bodies that may have one.
    """
    # Few bodies hold a quote before a brace, so the pattern seldom has to search one.
    quoted_brace = F.replace(body, F.lit(" "), F.lit("")).contains('"{')
    kinds = F.when(quoted_brace & body.rlike(_TEXT_LIKE_OBJECT),
                   F.transform(F.try_parse_json(body).cast("array<variant>"), F.schema_of_variant))
    # Entries meet their kinds in pairs, so a body is searched once and not for every entry.
    entries = F.zip_with(F.from_json(body, "array<string>", STRICT_JSON),
                         F.coalesce(kinds, F.array().cast("array<string>")),
                         lambda entry, kind: F.from_json(F.when(~kind.eqNullSafe(F.lit("STRING")), entry),
                                                         ENTRY_SCHEMA, STRICT_JSON))
    return F.when(is_json_array(body), entries)


def poll_outcome(polls: DataFrame) -> DataFrame:
    """Polls with their decoded entries (NULL unless the poll succeeded) and failure kind.

    Polls that have an outcome already stay as they are, so stored outcomes serve
    several results and no body is decoded again.
    """
    if "entries" in polls.columns:
        return polls
    succeeded = F.col("http_status") == 200
    decoded = polls.withColumn("entries", F.when(F.coalesce(succeeded, F.lit(True)), decoded_body(F.col("body"))))
    failure = (F.when(~succeeded, F.lit("http_error"))
               .when(F.col("entries").isNull(), F.lit("malformed_body")))
    return decoded.withColumns({"entries": F.when(succeeded, F.col("entries")), "failure": failure})


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll id; rows sharing a poll id are copies of one poll."""
    return polls.dropDuplicates(["poll_id"])


def payload_entries(polls: DataFrame) -> DataFrame:
    """One row per line entry of every successful poll, with its 0-based position.

    Polls may come with their outcome (see ``poll_outcome``) instead of a body.
    """
    # A body that is no array gives no rows here, so none is decoded a second time to filter it.
    entries = F.col("entries") if "entries" in polls.columns else decoded_body(F.col("body"))
    return polls.where(F.col("http_status") == 200).select(
        "poll_id", "requested_at",
        F.posexplode(entries).alias("entry_index", "entry")).select(
        "poll_id", "requested_at", F.col("entry_index").cast("int"),
        F.col("entry.id").alias("id"), F.col("entry.name").alias("name"),
        F.col("entry.lineStatuses").alias("line_statuses"))


def flatten_entries(entries: DataFrame) -> DataFrame:
    """One flat status record per entry, from its first status only.

    A missing, null or empty status list gives NULL status and reason; the
    record time is the poll's request time.
    """
    first = F.get(F.col("line_statuses"), 0)
    return entries.select(
        "poll_id", "entry_index",
        F.col("id").alias("line_id"), F.col("name").alias("line_name"),
        first.getField("statusSeverityDescription").alias("status"),
        first.getField("reason").alias("reason"),
        F.col("requested_at").alias("timestamp"))


def status_records(polls: DataFrame) -> DataFrame:
    """Flat status records of every successful poll row."""
    return flatten_entries(payload_entries(polls))


def record_json(records: DataFrame) -> Column:
    """The record as a JSON object with exactly its five fields, nulls kept."""
    return F.to_json(F.struct(
        "line_id", "line_name", "status", "reason",
        F.date_format("timestamp", RECORD_TIME_FORMAT).alias("timestamp")),
        {"ignoreNullFields": "false"})


def keyed_records(records: DataFrame) -> DataFrame:
    """Stream messages: key is the line id (``default`` when NULL), value the JSON record."""
    return records.select(F.coalesce(F.col("line_id"), F.lit("default")).alias("key"),
                          record_json(records).alias("value"))


def archive_rows(records: DataFrame) -> DataFrame:
    """Records shaped for the JSON Lines archive, with UTC date partitions."""
    ts = F.col("timestamp")
    return records.select(
        "line_id", "line_name", "status", "reason",
        F.date_format(ts, RECORD_TIME_FORMAT).alias("timestamp"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))


def run_summary(polls: DataFrame, *extra: Column) -> DataFrame:
    """Per poll: success, status code, records produced, or the failure, then ``extra`` columns."""
    outcome = poll_outcome(polls)
    ok = F.col("failure").isNull()
    error = (F.when(F.col("failure") == "http_error",
                    F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
             .when(F.col("failure") == "malformed_body",
                   F.lit("response body is not a JSON array")))
    return outcome.select(
        "poll_id", ok.alias("succeeded"),
        F.when(ok, F.lit(200)).otherwise(F.lit(500)).alias("status_code"),
        F.when(ok, F.size("entries")).alias("records_processed"),
        error.alias("error"), *extra)


def poll_failures(polls: DataFrame) -> DataFrame:
    """Polls that could not be decoded, with the kind of failure and the body."""
    return (poll_outcome(polls).where(F.col("failure").isNotNull())
            .select("poll_id", "requested_at", "received_at", "http_status", "failure", "body"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Stream messages decoded into records with their event time.

    Messages whose data is not a JSON object, or whose timestamp text is not
    ISO date-time without zone, are dropped. Event time is read as UTC.
    """
    is_object = F.ltrim(F.col("data")).startswith("{")
    parsed = F.when(is_object, F.from_json("data", MESSAGE_SCHEMA, {"mode": "PERMISSIVE"}))
    decoded = messages.withColumn("_r", parsed)
    text = F.col("_r.timestamp")
    event_time = F.when(text.rlike(MESSAGE_TIMESTAMP_PATTERN),
                        read_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    # A record leaves as a list of one, so that filters on its time do not decode it once more.
    record = F.struct("sequence_number", "shard_id", "partition_key", "arrival_time",
                      *[F.col(f"_r.{name}").alias(name)
                        for name in ("line_id", "line_name", "status", "reason")],
                      event_time.alias("event_time"))
    return decoded.select(F.inline(F.array(record))).where(F.col("event_time").isNotNull())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (shard, sequence number): a re-read is the same record."""
    return messages.dropDuplicates(["shard_id", "sequence_number"])
