"""Calendar, clock and elapsed-time features as Column functions.

Weekday numbering follows the caller's convention explicitly: ``weekday`` counts
Monday as 0, ``dayofweek`` counts Sunday as 1. Elapsed times are computed from exact
microsecond differences, then floored or rounded half to even as asked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Mean month length in days (365.2425 / 12), used to express spans in months.
DAYS_PER_MONTH = 30.436875


def date_parts(ts: Column) -> dict[str, Column]:
    """Date, year, month, quarter and semester."""
    return {"order_day": F.to_date(ts), "year": F.year(ts), "month": F.month(ts), "quarter": F.quarter(ts),
            "semester": F.when(F.month(ts) <= 6, 1).otherwise(2)}


def week_parts(ts: Column) -> dict[str, Column]:
    """Day of month, weekday (Monday 0), English day name, weekend flag and ISO week."""
    return {"day_of_month": F.dayofmonth(ts), "weekday": F.weekday(ts), "day_name": F.date_format(ts, "EEEE"),
            "is_weekend": F.weekday(ts) >= 5, "iso_week": F.weekofyear(ts)}


def time_parts(ts: Column) -> dict[str, Column]:
    """Clock text, hour, minute, second and a morning flag (6 < hour < 12)."""
    h = F.hour(ts)
    return {"time_text": F.date_format(ts, "HH:mm:ss"), "hour": h, "minute": F.minute(ts),
            "second": F.second(ts), "is_morning": (h > 6) & (h < 12)}


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column, end: Column) -> dict[str, Column]:
    """Floored days, months rounded half to even, whole seconds and minutes from start to end."""
    d = micros_between(start, end)
    seconds = F.floor(d / F.lit(1_000_000)).cast("bigint")
    return {"days": F.floor(d / F.lit(MICROS_PER_DAY)).cast("bigint"),
            "months": F.bround(d / F.lit(MICROS_PER_DAY) / F.lit(DAYS_PER_MONTH), 0).cast("bigint"),
            "seconds": seconds, "minutes": seconds / F.lit(60.0)}


def utc_instant(moment: dt.datetime) -> Column:
    """A wall-clock time as a timestamp of the session's zone (UTC), whatever zone this machine is in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp")


def age_in_days(ts: Column, as_of: dt.datetime) -> Column:
    """Floored days from ``ts`` to the instant ``as_of``."""
    return F.floor(micros_between(ts, utc_instant(as_of)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds with a fraction to a timestamp, rounded to the microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("bigint"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit("UTC"), F.to_timestamp_ntz(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def to_zone(utc_ntz: Column, zone: str) -> Column:
    """A zone-less UTC wall clock converted to the wall clock of ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def parse_date(text: Column, fmt: str = "MMM-yyyy") -> Column:
    """Parse a date label such as 'Jan-2015'; text that does not fit gives null."""
    return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))


def format_date(ts: Column, fmt: str) -> Column:
    """Render a date label (English month and day names)."""
    return F.date_format(ts, fmt)


def shift_date(ts: Column, days: int = 0, months: int = 0) -> Column:
    """Add days and months (month ends stay month ends only when the target month is shorter)."""
    out = F.add_months(F.to_date(ts), months) if months else F.to_date(ts)
    return F.date_add(out, days) if days else out


def period_bounds(ts: Column, unit: str) -> tuple[Column, Column]:
    """First and last day of the ``unit`` ('month', 'quarter' or 'year') holding ``ts``."""
    start = F.trunc(F.to_date(ts), unit)
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    return start, F.date_sub(F.add_months(start, months), 1)


def to_utc(wall_clock: Column, zone: Column) -> Column:
    """A zone-less wall clock recorded in ``zone`` (per row) as a zone-less UTC wall clock."""
    return F.convert_timezone(zone, F.lit("UTC"), wall_clock)
