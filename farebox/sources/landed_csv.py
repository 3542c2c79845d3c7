"""Landed journey CSV files, held as one row per text line.

A landed file arrives as rows ``(file_name, landed_at, line_number, line)``.
Line 1 of each file is its header; data fields bind to journey columns by
header name, so files may order their columns freely or add extra ones.

Parsing stays in the JVM: a line is split into fields with one regular
expression (a field is either a double-quoted run where ``""`` stands for a
quote, or text up to the next comma), and each data line meets its file's
header through a join on ``file_name``. The header side has one row per
file; the planner broadcasts it while small and otherwise shuffles both
sides, with adaptive execution splitting a file that holds a large share of
all lines.

Typing rules of a load:

* empty fields and the text ``NA`` are NULL;
* integers accept ``3`` and ``3.0``; ``fare_amount`` is ``decimal(10,2)``;
* ``is_peak`` accepts ``True`` or ``False`` in any letter case;
* timestamps follow ``parse_timestamp_text``.

A data line is rejected, with the first reason that applies, when its field
count differs from the header's (``field_count``), its timestamp is missing
or unparseable (``timestamp``), a non-empty numeric field does not convert
(``number``) or a non-empty ``is_peak`` is not a Boolean (``boolean``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import read_timestamp
from farebox.schemas import JOURNEY_DATA_COLUMNS
from farebox.session import run_folder

# One CSV field after a leading comma: plain and quoted stretches up to the next
# comma outside quotes. No part gives back what it took, so long fields are safe.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

# Accepted timestamp text: date, a space or T, time, up to six fraction
# digits, then optionally Z or a +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z")
TIMESTAMP_FORMAT = "yyyy-MM-dd['T'][' ']HH:mm:ss[.SSSSSS][XXX]"

# Integer text: digits with an optional sign and an optional all-zero fraction.
INTEGER_TEXT_PATTERN = r"^[+-]?\d+(\.0*)?$"

NULL_TOKENS = ["NA"]

INTEGER_COLUMNS = ["passenger_count", "journey_duration", "day_of_week"]


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files below ``folder``, numbered from 1 within their file.

    ``file_name`` is the file's whole path, ``landed_at`` its modification time.
    Large files are read in several pieces. Lines are counted per piece, and
    each piece starts after the lines of those before it. The counts are read back
    once stored: their size is known then, and few of them need no shuffle of the lines.
    """
    root = run_folder(spark, "csv_lines")
    (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
     .select(F.col("_metadata.file_path").alias("file_name"),
             F.col("_metadata.file_modification_time").alias("landed_at"),
             F.col("_metadata.file_block_start").alias("piece"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(f"{root}/lines"))
    lines = spark.read.parquet(f"{root}/lines")
    earlier = Window.partitionBy("file_name").orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1)
    (lines.groupBy("file_name", "piece")
     .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
     .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
     .write.parquet(f"{root}/pieces"))
    pieces = spark.read.parquet(f"{root}/pieces")
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(pieces, ["file_name", "piece"]).select(
        "file_name", "landed_at", number.cast("int").alias("line_number"), "line")


def strip_carriage_return(line: Column) -> Column:
    # Most lines have none, and looking for it costs less than a pattern.
    return F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a CSV line into its raw fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop the double quotes around a field that is quoted end to end; ``""`` inside is ``"``.

    A field that is quoted only in part keeps its text as it stands.
    """
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    whole = (field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
             & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"'))
    return F.when(whole, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _field_values(line: Column) -> Column:
    """The fields of a line without their quotes. Most lines have none and are cut at each comma."""
    return (F.when(line.contains('"'), F.transform(split_fields(line), unquote))
            .otherwise(F.split(line, ",")))


def scan_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Bind every non-blank data line to its file's header.

    ``headers`` holds the first lines of the files, if they are stored apart.

    Output: ``file_name, landed_at, line_number, line`` (carriage return
    removed), the ten journey columns as raw text (empty field or missing
    field is NULL; ``NA`` stays text), ``field_count`` and ``header_count``. Lines
    of a file without a header stay, with no fields bound and a header count of 0,
    so that a load rejects rather than loses them.
    """
    clean, firsts = (part.select("file_name", "landed_at", "line_number",
                                 strip_carriage_return(F.col("line")).alias("line"))
                     for part in (lines, lines if headers is None else headers))
    # Some editors begin a file with a mark of its byte order.
    first = F.regexp_replace("line", "^\ufeff", "")
    headers = (firsts.where(F.col("line_number") == 1)
               .select("file_name", _field_values(first).alias("header")))
    # Columns are looked up once per file; a missing one has place -1, where no field is.
    places = headers.select("file_name", F.size("header").alias("header_count"), *[
        (F.array_position("header", F.lit(name)) - 1).cast("int").alias(f"_{name}")
        for name in JOURNEY_DATA_COLUMNS])
    data = clean.where((F.col("line_number") > 1) & (F.col("line") != ""))
    values = [F.nullif(F.get("_fields", F.col(f"_{name}")), F.lit("")).alias(name)
              for name in JOURNEY_DATA_COLUMNS]
    # Lines are split after the join, so that a shuffle moves each text once and not its fields too.
    return (data.join(places, "file_name", "left")
            .withColumn("_fields", _field_values(F.col("line")))
            .select("file_name", "landed_at", "line_number", "line", *values,
                    F.size("_fields").alias("field_count"),
                    F.coalesce("header_count", F.lit(0)).alias("header_count")))


def parse_timestamp_text(text: Column) -> Column:
    """UTC instant of a supported timestamp text, else NULL.

    Supported: ``yyyy-MM-dd`` then a space or ``T`` then ``HH:mm:ss``, up to
    six fraction digits, and optionally ``Z`` or an offset ``+HH:MM``. Text
    without a zone is UTC. Impossible dates, other layouts and surrounding
    spaces give NULL.
    """
    shaped = text.rlike(TIMESTAMP_TEXT_PATTERN)
    return F.when(shaped, read_timestamp(text, TIMESTAMP_FORMAT))


def _as_null(text: Column) -> Column:
    return F.when(~text.isin(NULL_TOKENS), text)


def _integer(text: Column) -> Column:
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), whole.try_cast("int"))


def typed_lines(scanned: DataFrame) -> DataFrame:
    """Add typed journey columns and the first rejection reason to scanned lines.

    Keeps ``file_name, landed_at, line_number, line``; adds the ten typed
    journey columns and ``reason`` (NULL for an accepted line).
    """
    source = ["file_name", "landed_at", "line_number", "line"]
    texts = scanned.select(*source, "field_count", "header_count",
                           *[_as_null(F.col(c)).alias(c) for c in JOURNEY_DATA_COLUMNS])
    peak_text = F.lower("is_peak")
    types = {
        "timestamp": parse_timestamp_text(F.col("timestamp")),
        **{c: _integer(F.col(c)) for c in INTEGER_COLUMNS},
        "fare_amount": F.col("fare_amount").try_cast("decimal(10,2)"),
        "is_peak": F.when(peak_text == "true", F.lit(True)).when(peak_text == "false", F.lit(False)),
    }
    typed = texts.select("*", *[value.alias(f"_{c}") for c, value in types.items()])

    def unread(name: str) -> Column:
        return F.col(name).isNotNull() & F.col(f"_{name}").isNull()

    bad_number = unread("fare_amount")
    for c in INTEGER_COLUMNS:
        bad_number = bad_number | unread(c)
    reason = (F.when(F.col("field_count") != F.col("header_count"), F.lit("field_count"))
              .when(F.col("_timestamp").isNull(), F.lit("timestamp"))
              .when(bad_number, F.lit("number"))
              .when(unread("is_peak"), F.lit("boolean")))
    # A line leaves as a list of one, so that a filter on its reason works on the
    # typed line instead of typing the line once more.
    line = F.struct(*source, *[F.col(f"_{c}" if c in types else c).alias(c) for c in JOURNEY_DATA_COLUMNS],
                    reason.alias("reason"))
    return typed.select(F.inline(F.array(line)))


def with_date_parts(df: DataFrame, timestamp_column: str = "timestamp") -> DataFrame:
    ts = F.col(timestamp_column)
    return df.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})


def accepted_journeys(typed: DataFrame) -> DataFrame:
    """Accepted lines as journey rows with UTC date parts, source columns kept."""
    return with_date_parts(typed.where(F.col("reason").isNull()))


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Rejected lines with their raw text and first reason."""
    return typed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", "line", "reason")
