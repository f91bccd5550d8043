"""Time helpers: periods, feed date formats and ISO instants."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_UNITS = ("DAYS", "WEEKS", "MONTHS")


def utc(ts: str | datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of session zone."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts)


def period_start(now: Column, n: Column | int, unit: Column | str) -> Column:
    """``now`` minus ``n`` days, weeks of 7 days, or calendar months.

    Months clamp the day to the end of the month (31 March minus one month is
    29 February in a leap year).  An unknown unit gives NULL.
    """
    n = F.lit(n) if isinstance(n, int) else n
    unit = F.lit(unit) if isinstance(unit, str) else unit
    u = F.upper(unit)
    zero = F.lit(0)
    return (
        F.when(u == "DAYS", now - F.make_dt_interval(n, zero, zero, F.lit(0.0)))
        .when(u == "WEEKS", now - F.make_dt_interval(n * 7, zero, zero, F.lit(0.0)))
        .when(u == "MONTHS", now - F.make_ym_interval(zero, n))
    )


def rfc822_timestamp(col: Column) -> Column:
    """Parse an RSS ``pubDate`` such as ``Sat, 20 Oct 2018 18:29:57 +0300``.

    The weekday is dropped first (Spark refuses ``EEE`` when parsing); a
    numeric offset or a zone name such as ``GMT`` is accepted.  NULL if the
    text does not parse.
    """
    text = F.regexp_replace(F.trim(col), r"^[A-Za-z]{3},\s*", "")
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(text, F.lit("d MMM yyyy HH:mm:ss z")),
        F.try_to_timestamp(text, F.lit("d MMM yyyy HH:mm Z")),
    )


def iso_timestamp(col: Column) -> Column:
    """Parse an ISO-8601 instant (``Z`` or a numeric offset); NULL if unparsable."""
    return F.trim(col).try_cast("timestamp")


def iso_millis(col: Column) -> Column:
    """Render a timestamp as ISO-8601 UTC with milliseconds and ``Z``.

    Assumes the session time zone is UTC (see ``motorlot.session.use_utc``).
    """
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
