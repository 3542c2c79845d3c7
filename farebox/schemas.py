"""Fixed schemas of the journey data set and its raw feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten data columns of a journey, in table order.
JOURNEY_DATA_COLUMNS = [
    "journey_id", "timestamp", "transport_mode", "station_start", "station_end",
    "passenger_count", "journey_duration", "fare_amount", "is_peak", "day_of_week",
]

# Day partition columns derived from the journey timestamp.
PARTITION_COLUMNS = ["year", "month", "day"]

JOURNEY_COLUMNS = JOURNEY_DATA_COLUMNS + PARTITION_COLUMNS

JOURNEY_DATA_SCHEMA = T.StructType([
    T.StructField("journey_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("transport_mode", T.StringType()),
    T.StructField("station_start", T.StringType()),
    T.StructField("station_end", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("journey_duration", T.IntegerType()),
    T.StructField("fare_amount", T.DecimalType(10, 2)),
    T.StructField("is_peak", T.BooleanType()),
    T.StructField("day_of_week", T.IntegerType()),
])

JOURNEY_SCHEMA = T.StructType(
    JOURNEY_DATA_SCHEMA.fields
    + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)

# Spark type of every journey column, for casting typed text.
JOURNEY_TYPES = {f.name: f.dataType for f in JOURNEY_SCHEMA.fields}

# The four transport modes the network runs, in their canonical spelling.
TRANSPORT_MODES = ["Underground", "Bus", "DLR", "Overground"]

# Landed CSV lines: one row per text line of a landed file.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STATUS_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STATUS_MESSAGES_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

# The flat line-status record published by the ingest.
STATUS_RECORD_COLUMNS = ["line_id", "line_name", "status", "reason", "timestamp"]
