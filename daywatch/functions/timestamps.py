"""Timestamp and day expressions.

Raw transaction times arrive as text in several ISO-8601 shapes.  Spark's own
cast from string to timestamp understands all of the well-formed ones (optional
``T``, optional fraction, optional ``Z`` or ``+hh:mm`` offset, outer white space),
so parsing is a cast, evaluated in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType


def parse_instant(col: Column | str, lenient: bool = True) -> Column:
    """Cast ``col`` to a timestamp.

    With ``lenient`` (the default) text the cast rejects becomes NULL; otherwise
    the session's ANSI setting decides whether malformed text raises.
    Numeric input is read as seconds since the epoch.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(TimestampType()) if lenient else c.cast(TimestampType())


def epoch_seconds_instant(col: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC as a timestamp; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c)


def day_of(ts: Column | str) -> Column:
    """Calendar date of an instant in the session time zone (UTC for all jobs)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def local_day_of(ts: Column | str, zone: Column) -> Column:
    """Calendar date of an instant in the IANA time zone ``zone``.

    A NULL zone falls back to UTC.  Assumes a UTC session, which every job sets.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(c, F.coalesce(zone, F.lit("UTC"))))


def is_malformed(raw: Column | str) -> Column:
    """True where text is present but does not parse as a timestamp."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return c.isNotNull() & parse_instant(c.cast(StringType())).isNull()


def day_first_instant(raw: Column | str) -> Column:
    """The instant of text that is exactly ``DD/MM/YYYY HH:MM``, outer white space ignored; NULL for any other text and dates that do not exist."""
    text = F.regexp_extract(raw, r"^\s*(\d{2}/\d{2}/\d{4} \d{2}:\d{2})\s*$", 1)
    return F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm"))
