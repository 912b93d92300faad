"""Event-time parsing and time arithmetic as Spark column expressions.

Vehicle report times arrive as text in several shapes. A report time is accepted only when it
is a calendar date ``YYYY-MM-DD``, then ``T`` or one space, then ``hh:mm:ss``, an optional
decimal fraction and an optional ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset. Text without a zone
is UTC. Everything else (bare epoch digits, words, empty text, impossible dates) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted report-time shape: date, 'T' or space, time, optional fraction, optional zone.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def parse_event_time(text: Column | str) -> Column:
    """Text to a UTC timestamp, NULL for anything outside the accepted shape.

    The shape test keeps Spark's lenient cast from accepting a bare date or an hour alone;
    ``try_to_timestamp`` then rejects impossible calendar values without failing the task.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(c))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds, rounded down (times before 1970 round toward minus infinity)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(1_000_000)).cast("long")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in seconds between two timestamps, as a double."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)


def hour_of(ts: Column | str) -> Column:
    """Start of the tumbling UTC hour holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts`` (the session time zone is UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def bucket_start(ts: Column | str, minutes: Column | int) -> Column:
    """Start of the bucket of some minutes' length that holds a time; buckets follow one another
    from 1970-01-01 00:00:00 UTC."""
    length = (F.lit(minutes) if isinstance(minutes, int) else minutes).cast("long") * F.lit(60_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, length))


def interval_seconds(text: str) -> int:
    """Seconds in a simple interval text such as ``'6 hours'`` or ``'20 minutes'``."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(amount) * scale)


def timestamp_literal(value) -> Column:
    """A timestamp literal from text (UTC) or a ``datetime``, folded into the plan."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def seconds_interval(seconds: int) -> Column:
    """A day-time interval literal of whole seconds."""
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")
