"""Event time parsing, formatting and period arithmetic."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoneless ISO-8601 local time with an optional 1-6 digit fraction, read as UTC.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# The shop's local time zone.
SHOP_ZONE = "+05:30"

_DURATION = re.compile(r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?$")


def event_time(text: Column | str) -> Column:
    """Zoneless ISO text to a UTC timestamp cut to milliseconds; null otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = text.try_cast("timestamp")
    return F.when(text.rlike(ISO_LOCAL_PATTERN), F.date_trunc("millisecond", parsed))


def to_utc_datetime(value) -> dt.datetime:
    """A parameter given as ISO text or datetime, as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for a parameter such as ``as_of``."""
    return F.lit(to_utc_datetime(value))


def to_timedelta(value) -> dt.timedelta:
    """Seconds, a timedelta or an ISO-8601 duration such as ``PT1M``."""
    if isinstance(value, dt.timedelta):
        return value
    if isinstance(value, (int, float)):
        return dt.timedelta(seconds=value)
    m = _DURATION.match(str(value).strip().upper())
    if not m or not any(m.groups()):
        raise ValueError(f"not a duration: {value!r}")
    days, hours, minutes, seconds = (float(g) if g else 0.0 for g in m.groups())
    return dt.timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def ago(as_of, period) -> Column:
    """``as_of`` minus a period, as a timestamp literal."""
    return F.lit(to_utc_datetime(as_of) - to_timedelta(period))


def in_period(ts: Column, as_of, period, offset=0) -> Column:
    """``as_of - (offset + period) < ts <= as_of - offset``."""
    hi = to_utc_datetime(as_of) - to_timedelta(offset)
    lo = hi - to_timedelta(period)
    return (ts > F.lit(lo)) & (ts <= F.lit(hi))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with millisecond precision."""
    return (F.unix_millis(later) - F.unix_millis(earlier)) / F.lit(1000.0)


def age_seconds(ts: Column, as_of) -> Column:
    return seconds_between(ts_lit(as_of), ts)


def shop_local(ts: Column) -> Column:
    """Wall-clock time at the shop for a UTC timestamp."""
    return F.from_utc_timestamp(ts, SHOP_ZONE)


def format_time(ts: Column, pattern: str) -> Column:
    return F.date_format(ts, pattern)


def millis_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)
