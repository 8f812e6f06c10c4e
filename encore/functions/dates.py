"""Calendar helpers.

Reference points such as ``as_of`` and ``cutoff`` are plain Python
datetimes, so derived boundaries are computed once on the driver and enter
the plan as literals, where Catalyst can fold them and push them into scans.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def months_before(value, months: int) -> dt.datetime:
    """``value`` minus calendar months; a day past a shorter month's end goes to its last day."""
    value = as_datetime(value)
    total = value.year * 12 + (value.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def day_span(later: Column, earlier: Column) -> Column:
    """Calendar days between the dates of two timestamps, time of day ignored."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def days_fraction(later: Column, earlier: Column) -> Column:
    """Elapsed days as a fraction: microseconds between the two divided by 86,400,000,000."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(float(MICROS_PER_DAY))


def month_start(col: Column) -> Column:
    """First day of the timestamp's month, at midnight, as ``timestamp_ntz``."""
    return F.date_trunc("month", col).cast("timestamp_ntz")
