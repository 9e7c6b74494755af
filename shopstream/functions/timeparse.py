"""Event-time parsing and time bucketing that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as producers write it: date, 'T' or space, hh:mm:ss,
# optional fraction, optional 'Z' or numeric UTC offset.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
_HAS_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_event_time(text: Column) -> Column:
    """Read ISO-8601 text as a UTC instant; junk, impossible dates or null give null.

    A text without zone is taken as UTC (a 'Z' is appended before the cast, so
    the session zone plays no part); an offset or 'Z' is applied.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def floor_micros(ts: Column, unit_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_micros`` holding ``ts`` (exact integer arithmetic)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def bucket_index(ts: Column, unit_micros: int) -> Column:
    """Number of the epoch-aligned bucket of ``unit_micros`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(unit_micros))) / F.lit(unit_micros)).cast("long")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, as a date."""
    return F.date_from_unix_date(bucket_index(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return floor_micros(ts, MICROS_PER_HOUR)


def iso_utc_text(ts: Column) -> Column:
    """Render an instant as ISO text in UTC without zone, with 6 fraction digits."""
    micros = F.unix_micros(ts)
    day = bucket_index(ts, MICROS_PER_DAY)
    rest = F.pmod(micros, F.lit(MICROS_PER_DAY))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    hh = F.floor(rest / F.lit(MICROS_PER_HOUR))
    mm = F.floor(rest / F.lit(MICROS_PER_MINUTE)) % 60
    ss = F.floor(rest / F.lit(MICROS_PER_SECOND)) % 60
    frac = rest % F.lit(MICROS_PER_SECOND)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    return F.concat(
        date_text, F.lit("T"), two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss),
        F.lit("."), F.lpad(frac.cast("string"), 6, "0"),
    )
