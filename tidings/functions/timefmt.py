"""Time expressions that are exact in UTC whatever the session time zone.

Calendar parts are computed from the epoch, and text is parsed with an
explicit offset, so daylight-saving gaps and overlaps of the session zone
never shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.text import col_of

# How the wire format writes dates: US month abbreviation, 12-hour clock, UTC.
WIRE_DATE_FORMAT = "MMM d, yyyy h:mm:ss a"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _epoch_seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_SECOND)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(_epoch_seconds(col_of(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """The UTC hour of the day (0-23) of a timestamp."""
    return F.pmod(F.floor(_epoch_seconds(col_of(ts)) / 3600), F.lit(24)).cast("int")


def format_wire_date(ts) -> Column:
    """Render a timestamp as the wire format's date text in UTC, such as
    ``Mar 3, 2026 4:05:06 PM``."""
    t = col_of(ts)
    secs = F.pmod(_epoch_seconds(t), F.lit(SECONDS_PER_DAY))
    hour = F.floor(secs / 3600)
    minute = F.floor(F.pmod(secs, F.lit(3600)) / 60)
    second = F.pmod(secs, F.lit(60))
    hour12 = F.pmod(hour + 11, F.lit(12)) + 1
    text = F.concat(
        F.date_format(utc_date(t), "MMM d, yyyy"), F.lit(" "), hour12.cast("string"), F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"), F.lit(":"), F.lpad(second.cast("string"), 2, "0"),
        F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")))
    return F.when(t.isNotNull(), text)


def parse_wire_date(text) -> Column:
    """Parse wire date text as UTC, or null.

    Accepts ``MMM d, yyyy h:mm:ss a`` with an optional comma after the year
    and any no-break space standing for a space, and ISO-8601 with or without
    a zone (UTC when absent).
    """
    t = col_of(text)
    norm = F.regexp_replace(F.regexp_replace(t, "[   ]", " "), r"(\d{4}),", "$1")
    norm = F.trim(norm)
    us = F.try_to_timestamp(F.concat(norm, F.lit(" +0000")), F.lit(WIRE_DATE_FORMAT + " Z"))
    iso_like = norm.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    has_zone = norm.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$")
    iso = F.when(has_zone, norm).otherwise(F.concat(norm, F.lit("Z")))
    return F.coalesce(us, F.when(iso_like, iso.try_cast("timestamp")))
