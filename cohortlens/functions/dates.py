"""Date arithmetic with the semantics of the marketplace reports.

All source times are zoneless (``timestamp_ntz``). Differences are computed
from the calendar date and time-of-day fields, never through the session time
zone, so a daylight-saving change in the session zone cannot shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def months_back_midnight(ts: Column, months: int | Column) -> Column:
    """Midnight of the date ``months`` before ``ts``, rolling impossible days forward.

    The year and month move back while the day of month is kept; a day that the
    target month lacks spills into the next month, so May 31 minus three months
    is March 3 (not February 28, as ``add_months`` alone would clamp).
    """
    months_col = months if isinstance(months, Column) else F.lit(months)
    first = F.add_months(F.trunc(ts.cast("date"), "MM"), -months_col)
    day = F.date_add(first, F.dayofmonth(ts) - 1)
    return day.cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zoneless timestamp, as an exact decimal."""
    return (
        F.unix_date(ts.cast("date")).cast("decimal(20,6)") * F.lit(SECONDS_PER_DAY)
        + F.hour(ts) * 3600 + F.minute(ts) * 60
        + F.date_part(F.lit("SECOND"), ts)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Exact ``end - start`` in seconds (decimal)."""
    return epoch_seconds(end) - epoch_seconds(start)


def micros_between(start: Column, end: Column) -> Column:
    """Exact ``end - start`` in microseconds (a long), on the zoneless wall-clock times."""
    return _epoch_micros(end) - _epoch_micros(start)


def _epoch_micros(ts: Column) -> Column:
    ntz = ts.cast("timestamp_ntz")
    seconds = F.unix_date(ntz.cast("date")).cast("long") * SECONDS_PER_DAY + F.hour(ntz) * 3600 + F.minute(ntz) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ntz) * 1_000_000).cast("long")


def fractional_days(start: Column, end: Column) -> Column:
    """``end - start`` in days, as a double (seconds / 86400).

    Computed from an exact microsecond count in long arithmetic, which stays in
    generated code and is cheaper per row than decimal seconds.
    """
    return micros_between(start, end).cast("double") / F.lit(float(SECONDS_PER_DAY) * 1e6)


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 86400-second days from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / F.lit(SECONDS_PER_DAY)).cast("long")


def minus_days(ts: Column, days: float) -> Column:
    """``ts`` minus ``days`` exact 86400-second days."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                   F.lit(float(days) * SECONDS_PER_DAY))
