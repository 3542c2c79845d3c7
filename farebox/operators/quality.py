"""Data-quality metrics, threshold alerts and integrity checks for journeys.

Metrics are computed as aggregate expressions so that a whole suite is one
``agg`` over the data (one scan; the exact distinct count of the key adds
one shuffle on that key). Results are small DataFrames of
``(metric, value)`` rows; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import iso_weekday, minutes_between, name_key, percent
from farebox.schemas import JOURNEY_COLUMNS, JOURNEY_DATA_COLUMNS, TRANSPORT_MODES

# The journey preset: required columns, the uniqueness key, business rules
# and default alert bounds (inclusive) of the quality run.
REQUIRED_COLUMNS = ["journey_id", "timestamp", "station_start", "station_end"]
UNIQUE_COLUMNS = ["journey_id"]
FRESHNESS_COLUMN = "timestamp"
DISTRIBUTION_COLUMN = "transport_mode"
DEFAULT_THRESHOLDS = {
    "journey_id_completeness": (99.0, 100.0),
    "uniqueness_score": (98.0, 100.0),
    "data_freshness_minutes": (0.0, 15.0),
}
METRIC_NAMESPACE = "Transit/DataQuality"


def journey_rules() -> dict[str, Column]:
    """Business rules of a valid journey; a NULL operand fails the rule."""
    return {
        "valid_journey_time": F.col("journey_duration") > 0,
        "valid_passenger_count": F.col("passenger_count") > 0,
    }


def _total() -> Column:
    return F.count(F.lit(1))


def _present(df: DataFrame, column: str) -> Column:
    """True when a value is present: not NULL, and not NaN for floating columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def completeness_exprs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [percent(F.count_if(_present(df, c)), _total()).alias(f"{c}_completeness")
            for c in columns]


def uniqueness_expr(columns: Sequence[str], name: str = "uniqueness_score") -> Column:
    """Distinct key tuples over rows; a NULL key counts as one value.

    The key is wrapped in a struct, which is never NULL itself, so rows with
    NULL key fields are counted as one distinct value instead of dropped.
    """
    key = F.struct(*[F.col(c) for c in columns])
    return percent(F.count_distinct(key), _total()).alias(name)


def freshness_expr(column: str, as_of: Column) -> Column:
    return minutes_between(as_of, F.max(column)).alias("data_freshness_minutes")


def consistency_exprs(rules: Mapping[str, Column]) -> list[Column]:
    return [percent(F.count_if(F.coalesce(rule, F.lit(False))), _total())
            .alias(f"{name}_consistency") for name, rule in rules.items()]


def to_metric_rows(wide: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Turn one column per metric into ``(metric, value)`` rows."""
    metrics = [c for c in wide.columns if c not in ids]
    cast = wide.select(*ids, *[F.col(c).cast("double").alias(c) for c in metrics])
    return cast.unpivot(list(ids), metrics, "metric", "value")


def completeness(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Percentage of rows with each column present, as ``<column>_completeness``."""
    return to_metric_rows(df.agg(*completeness_exprs(df, columns)))


def uniqueness(df: DataFrame, columns: Sequence[str] = UNIQUE_COLUMNS,
               name: str = "uniqueness_score") -> DataFrame:
    """Distinct key values as a percentage of rows."""
    return to_metric_rows(df.agg(uniqueness_expr(columns, name)))


def freshness(df: DataFrame, as_of: Column, column: str = FRESHNESS_COLUMN) -> DataFrame:
    """Minutes from the newest timestamp to ``as_of``; negative for future data."""
    return to_metric_rows(df.agg(freshness_expr(column, as_of)))


def consistency(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Percentage of rows meeting each rule, as ``<rule>_consistency``."""
    return to_metric_rows(df.agg(*consistency_exprs(rules or journey_rules())))


def value_distribution(df: DataFrame, column: str = DISTRIBUTION_COLUMN) -> DataFrame:
    """Row count per observed value of ``column``, NULL included."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def suite_metrics_wide(df: DataFrame, as_of: Column,
                       required: Sequence[str] = REQUIRED_COLUMNS,
                       unique: Sequence[str] = UNIQUE_COLUMNS,
                       timestamp_column: str = FRESHNESS_COLUMN,
                       rules: Mapping[str, Column] | None = None) -> DataFrame:
    """All numeric metrics of the suite as one row, from a single aggregation."""
    rules = rules or journey_rules()
    return df.agg(
        *completeness_exprs(df, required),
        uniqueness_expr(unique),
        freshness_expr(timestamp_column, as_of),
        *consistency_exprs(rules),
    )


def suite_metrics(df: DataFrame, as_of: Column, **kwargs) -> DataFrame:
    """The suite's numeric metrics as ``(metric, value)`` rows."""
    return to_metric_rows(suite_metrics_wide(df, as_of, **kwargs))


def thresholds_frame(spark, bounds: Mapping[str, tuple[float, float]] = DEFAULT_THRESHOLDS
                     ) -> DataFrame:
    """Alert bounds given in code, as a ``(metric, min_value, max_value)`` table."""
    rows = [(m, float(lo), float(hi)) for m, (lo, hi) in bounds.items()]
    return spark.createDataFrame(rows, "metric string, min_value double, max_value double")


def threshold_alerts(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One alert per metric outside its inclusive bounds, or NULL.

    Metrics and thresholds are matched by exact name; unmatched ones on
    either side raise nothing.
    """
    bounds = thresholds.select("metric", F.col("min_value").cast("double"),
                               F.col("max_value").cast("double"))
    joined = metrics.join(bounds, "metric")
    outside = (F.col("value").isNull() | (F.col("value") < F.col("min_value"))
               | (F.col("value") > F.col("max_value")))
    message = F.concat(
        F.lit("Alert: "), F.col("metric"), F.lit(" value "),
        F.coalesce(F.col("value").cast("string"), F.lit("NULL")),
        F.lit(" outside threshold ["), F.col("min_value").cast("string"), F.lit(", "),
        F.col("max_value").cast("string"), F.lit("]"))
    return (joined.where(outside)
            .select("metric", "value", "min_value", "max_value", message.alias("message"))
            .orderBy("metric"))


def alert_payload(alerts: DataFrame, metrics_wide: DataFrame, distribution: DataFrame,
                  distribution_name: str = "transport_mode_distribution") -> DataFrame:
    """One JSON message with every alert text and every metric, or no row at all.

    ``metrics_wide`` is the one-row metric table; the distribution becomes an
    object from value to count, with a NULL value written under the key
    ``null`` (map keys cannot be NULL), together with the text ``null``. The histogram holds one entry per
    distinct value of one column, which is what the message is meant to carry.
    """
    value_col = distribution.columns[0]
    named = (distribution.groupBy(F.coalesce(F.col(value_col).cast("string"), F.lit("null")).alias("name"))
             .agg(F.sum("row_count").alias("row_count")))
    hist = named.agg(F.map_from_entries(F.collect_list(F.struct("name", "row_count")))).scalar()
    metric_names = list(metrics_wide.columns)
    metric_row = metrics_wide.select(
        F.struct(*[F.col(m).cast("double").alias(m) for m in metric_names])).scalar()
    texts = alerts.agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.transform(F.sort_array(F.collect_list(F.struct("metric", "message"))),
                    lambda s: s["message"]).alias("alerts"))
    metrics = F.struct(*[metric_row.getField(m).alias(m) for m in metric_names],
                       hist.alias(distribution_name))
    payload = F.to_json(F.struct(F.col("alerts"), metrics.alias("metrics")),
                        {"ignoreNullFields": "false"})
    return texts.where(F.col("n_alerts") > 0).select(payload.alias("payload"))


def metric_export(metrics: DataFrame, namespace: str = METRIC_NAMESPACE) -> DataFrame:
    """Numeric metrics with namespace and unit, ready for a metrics store."""
    unit = F.when(F.col("metric").contains("completeness") | F.col("metric").contains("score"),
                  F.lit("Percent")).otherwise(F.lit("None"))
    return metrics.select(F.lit(namespace).alias("namespace"), "metric",
                          F.col("value").cast("double").alias("value"), unit.alias("unit"))


def daily_metrics(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS,
                  unique: Sequence[str] = UNIQUE_COLUMNS,
                  rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Completeness, uniqueness and consistency per stored day partition."""
    rules = rules or journey_rules()
    days = ["year", "month", "day"]
    wide = (df.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                     & F.col("day").isNotNull())
            .groupBy(*days)
            .agg(_total().alias("row_count"),
                 *completeness_exprs(df, required),
                 uniqueness_expr(unique),
                 *consistency_exprs(rules)))
    long = to_metric_rows(wide, ids=days + ["row_count"])
    return long.select(*days, "metric", "value", "row_count")


# Rules a journey must pass to be accepted, in reporting order. Each entry is
# a rule name and the condition under which a row fails it.
def quarantine_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_journey_id", F.col("journey_id").isNull()),
        ("missing_timestamp", F.col("timestamp").isNull()),
        ("missing_station_start", F.col("station_start").isNull()),
        ("missing_station_end", F.col("station_end").isNull()),
        ("valid_journey_time", ~F.coalesce(F.col("journey_duration") > 0, F.lit(False))),
        ("valid_passenger_count", ~F.coalesce(F.col("passenger_count") > 0, F.lit(False))),
    ]


def failed_rules_expr(rules: Sequence[tuple[str, Column]] | None = None) -> Column:
    rules = rules if rules is not None else quarantine_rules()
    return F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in rules]))


def quarantine_invalid(df: DataFrame,
                       rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Every row with the names of the rules it fails and an ``accepted`` flag."""
    return (df.withColumn("failed_rules", failed_rules_expr(rules))
            .withColumn("accepted", F.size("failed_rules") == 0))


def dataset_summary(df: DataFrame, data_columns: Sequence[str] = JOURNEY_DATA_COLUMNS,
                    key: str = "journey_id",
                    rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Row, invalid-row, duplicate-row and missing-cell totals in one aggregation."""
    rules = rules if rules is not None else quarantine_rules()
    any_fail = F.lit(False)
    for _, fails in rules:
        any_fail = any_fail | fails
    null_cells = sum((F.col(c).isNull().cast("long") for c in data_columns), F.lit(0))
    complete = F.lit(True)
    for c in data_columns:
        complete = complete & F.col(c).isNotNull()
    total = _total()
    return df.agg(
        total.alias("total_rows"),
        F.count_if(any_fail).alias("invalid_rows"),
        (F.count(key) - F.count_distinct(key)).alias("duplicate_rows"),
        F.try_divide(F.lit(100.0) * F.sum(null_cells), F.lit(float(len(data_columns))) * total)
        .alias("missing_cells_pct"),
        percent(F.count_if(complete), total).alias("complete_rows_pct"),
    )


def domain_coverage(df: DataFrame, column: str = DISTRIBUTION_COLUMN,
                    expected: Sequence[str] = TRANSPORT_MODES) -> DataFrame:
    """Label each expected or observed value present, missing or unexpected.

    Observed counts are aggregated first; the expected values are appended as
    zero-count rows and folded in with a second, tiny aggregation.
    """
    spark = df.sparkSession
    observed = df.groupBy(F.col(column).alias(column)).agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(False).alias("is_expected"))
    wanted = spark.createDataFrame([(v, 0, True) for v in expected],
                                   f"{column} string, row_count long, is_expected boolean")
    merged = (observed.unionByName(wanted)
              .groupBy(column)
              .agg(F.sum("row_count").alias("row_count"),
                   F.max("is_expected").alias("is_expected")))
    coverage = (F.when(~F.col("is_expected"), "unexpected")
                .when(F.col("row_count") > 0, "present").otherwise("missing"))
    return merged.select(column, F.col("row_count").cast("long"), coverage.alias("coverage"))


def time_series_gaps(df: DataFrame, keys: Sequence[str] = ("transport_mode",),
                     timestamp_column: str = "timestamp", step: str = "hour") -> DataFrame:
    """Runs of empty buckets between observed buckets, per key.

    Buckets are deduplicated first (partial aggregation), so the ordered
    window per key sees at most one row per bucket of the observed span.
    """
    step_micros = {"hour": 3_600_000_000, "day": 86_400_000_000, "minute": 60_000_000}[step]
    cond = F.col(timestamp_column).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    buckets = (df.where(cond)
               .select(*keys, F.date_trunc(step, timestamp_column).alias("bucket"))
               .distinct())
    w = Window.partitionBy(*keys).orderBy("bucket")
    prev = F.lag("bucket").over(w)
    gaps = buckets.withColumn("prev_bucket", prev).where(
        (F.unix_micros("bucket") - F.unix_micros("prev_bucket")) > step_micros)
    missing = ((F.unix_micros("bucket") - F.unix_micros("prev_bucket")) / step_micros - 1)
    return gaps.select(
        *keys,
        F.timestamp_micros(F.unix_micros("prev_bucket") + F.lit(step_micros)).alias("gap_start"),
        F.col("bucket").alias("gap_end"),
        missing.cast("long").alias("missing_hours"))


def referential_integrity(facts: DataFrame, dimension: DataFrame,
                          columns: Sequence[str] = ("station_start", "station_end"),
                          dimension_column: str = "station_name") -> DataFrame:
    """Fact values with no match in the dimension, with row counts per column.

    The columns are read in one scan and counted per value first, so the anti
    join only sees distinct values; the planner broadcasts the dimension keys
    when they are small.
    """
    keys = dimension.select(name_key(F.col(dimension_column)).alias("match_key")).distinct()
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("station_name"))
                       for c in columns])
    return (facts.select(F.inline(values)).where(F.col("station_name").isNotNull())
            .groupBy("column_name", "station_name").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("match_key", name_key(F.col("station_name")))
            .join(keys, "match_key", "left_anti")
            .select("column_name", "station_name", "row_count"))


def journey_id_conflicts(df: DataFrame, key: str = "journey_id",
                         columns: Sequence[str] = JOURNEY_COLUMNS) -> DataFrame:
    """Ids with more than one row, counting distinct versions (NULL equals NULL).

    Two grouping steps: identical rows collapse first (so exact repeats of a
    hot id are combined map-side), then versions are counted per id.
    """
    versions = (df.where(F.col(key).isNotNull())
                .groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy(key)
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
            .where(F.col("row_count") > 1)
            .select(key, F.col("row_count").cast("long"), F.col("version_count").cast("long"),
                    (F.col("version_count") > 1).alias("conflicting")))


PEAK_HOURS_OF_DAY = [7, 8, 9, 16, 17, 18]


def stored_field_consistency(df: DataFrame) -> DataFrame:
    """Mismatch counts of stored weekday, peak flag and date parts against the timestamp."""
    ts = F.col("timestamp")
    weekday = iso_weekday(ts)
    peak = (weekday <= 5) & F.hour(ts).isin(PEAK_HOURS_OF_DAY)
    parts_present = (F.col("year").isNotNull() & F.col("month").isNotNull()
                     & F.col("day").isNotNull())
    parts_differ = ((F.col("year") != F.year(ts)) | (F.col("month") != F.month(ts))
                    | (F.col("day") != F.dayofmonth(ts)))
    checks = {
        "day_of_week": (F.col("day_of_week").isNotNull(), F.col("day_of_week") != weekday),
        "is_peak": (F.col("is_peak").isNotNull(), F.col("is_peak") != peak),
        "date_parts": (parts_present, parts_differ),
    }
    aggs = []
    for name, (present, differs) in checks.items():
        aggs += [F.count_if(present).alias(f"{name}__checked"),
                 F.count_if(present & differs).alias(f"{name}__mismatched"),
                 F.count_if(~present).alias(f"{name}__null")]
    wide = df.where(ts.isNotNull()).agg(*aggs)
    stack = ", ".join(
        f"'{n}', `{n}__checked`, `{n}__mismatched`, `{n}__null`" for n in checks)
    return wide.selectExpr(
        f"stack({len(checks)}, {stack}) as (check_name, checked_rows, mismatched_rows, null_rows)")


def station_name_variants(df: DataFrame, column: str = "station_start") -> DataFrame:
    """Stored spellings whose trimmed, upper-cased form has two or more spellings."""
    values = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
              .withColumn("normal_name", name_key(F.col(column))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal_name"))
    return (values.withColumn("spellings", spellings).where(F.col("spellings") >= 2)
            .select("normal_name", F.col(column).alias("station_start"), "row_count"))


def deduplicate(df: DataFrame, key: str = "journey_id",
                order_column: str = "timestamp") -> DataFrame:
    """One row per non-NULL key with its copy count; NULL-key rows pass through.

    The kept row has the latest ``order_column`` (NULLs last). It is chosen
    with ``max`` over a struct led by the ordering, so the choice combines
    map-side and a key holding a large share of rows never gathers in one
    task. Remaining fields break ties deterministically.
    """
    others = [c for c in df.columns if c not in (key,)]
    best = F.max(F.struct(F.col(order_column).isNotNull().alias("_has_order"),
                          F.col(order_column).alias("_order"),
                          *[F.col(c) for c in others]))
    kept = (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("copy_count"), best.alias("_best")))
    kept = kept.select(key, *[F.col(f"_best.{c}").alias(c) for c in others], "copy_count")
    passthrough = df.where(F.col(key).isNull()).withColumn("copy_count", F.lit(1).cast("long"))
    return kept.select(*df.columns, "copy_count").unionByName(
        passthrough.select(*df.columns, "copy_count"))
