"""Time conversions between UTC timestamps, epoch numbers, dates and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def epoch_ms(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)


def epoch_seconds(ts: Column) -> Column:
    """Epoch milliseconds / 1000 as a double."""
    return F.unix_millis(ts).cast("double") / F.lit(1000.0)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def from_epoch_seconds(seconds: Column) -> Column:
    """Float epoch seconds (a wall clock reading) to a microsecond timestamp."""
    return F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("long"))


def from_epoch_nanos(nanos: Column) -> Column:
    """Nanosecond epoch integers (as written by pandas) truncated to microseconds."""
    whole = nanos - F.pmod(nanos, F.lit(1000))            # doubles cannot hold today's nanoseconds
    return F.timestamp_micros(F.call_function("div", whole, F.lit(1000)))


def from_iso(text: Column) -> Column:
    """ISO-8601 text ('2024-01-01T00:00:00.123456', offsets allowed) to a timestamp; null if invalid."""
    return F.try_to_timestamp(text)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def day_key(ts: Column) -> Column:
    """Date as a 'YYYYMMDD' key, the suffix of daily file names."""
    return F.date_format(ts, "yyyyMMdd")


def iso_string(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff' in UTC."""
    return F.date_format(ts, ISO_MICROS)


def day_start(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.to_timestamp(d)
