"""Column expressions shared by the jobs.

All helpers return native Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import TRANSPORT_MODES

# Unicode-aware white space at either end of a text.
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove surrounding white space of any Unicode kind (not only ASCII blanks)."""
    return F.regexp_replace(c, _SURROUNDING_SPACE, "")


def name_key(c: Column) -> Column:
    """Matching key for station names: trimmed and upper-cased."""
    return F.upper(strip_spaces(c))


def clean_mode(c: Column) -> Column:
    """Canonical transport mode.

    A value equal to one of the four modes after trimming and ignoring case
    takes the canonical spelling; any other value is only trimmed; NULL stays
    NULL.
    """
    key = F.upper(strip_spaces(c))
    expr = None
    for mode in TRANSPORT_MODES:
        cond = key == F.lit(mode.upper())
        expr = F.when(cond, F.lit(mode)) if expr is None else expr.when(cond, F.lit(mode))
    return expr.otherwise(strip_spaces(c))


def iso_weekday(ts: Column) -> Column:
    """ISO weekday of a timestamp in the session zone, Monday 1 to Sunday 7."""
    return F.weekday(ts) + F.lit(1)


def minutes_between(later: Column, earlier: Column) -> Column:
    """Signed minutes from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed seconds from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def percent(part: Column, total: Column) -> Column:
    """100 x part / total as a double; NULL when total is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))


def read_timestamp(text: Column, fmt: str) -> Column:
    """The instant of ISO text, as ``fmt`` reads it.

    A cast reads the years from 1000 on several times faster. The format decides about
    earlier years and about what the cast refuses. Texts must have the shape of ``fmt``.
    """
    return F.coalesce(F.when(text >= "1000", text.try_cast("timestamp")),
                      F.try_to_timestamp(text, F.lit(fmt)))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal given as ISO text in UTC."""
    return F.to_timestamp(F.lit(text))
