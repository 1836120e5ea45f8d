"""UTC date arithmetic and timestamp formatting and parsing.

All calculations are based on the Unix epoch, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    greatest,
    least,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    upper,
    weekday,
    when,
)

from crowdlens.functions.columns import ColumnOrName, integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Years after 9999 or before 0 are signed, as in the ISO 8601 expanded format.
_RFC_3339_PATTERN = (
    r"^(\d{4}|[+-]\d{4,6})-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)\z"
)
# About 146,000 years. Timestamps within this range of the epoch subtract without overflow.
MAX_EPOCH_SECONDS = 2**62 // SECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit_micros: int) -> Column:
    """Return the time from `start` to `end` as a fractional number of the given unit."""
    return micros_between(start, end) / unit_micros


def period_number(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the period that contains the timestamp."""
    micros = unix_micros(timestamp)
    return integer_divide(micros - pmod(micros, lit(period_micros)), lit(period_micros))


def period_start(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Round a timestamp down to the start of its period."""
    return timestamp_micros(period_number(timestamp, period_micros) * period_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole epoch seconds to a timestamp, treating null as 0.

    Values are clamped to +/- `MAX_EPOCH_SECONDS`. The table audit reports posts with a clamped
    timestamp as misdated.
    """
    limit = lit(MAX_EPOCH_SECONDS)
    clamped = least(greatest(coalesce(seconds, lit(0)), -limit), limit)
    return timestamp_seconds(clamped.cast("long"))


def _format_utc(timestamp: ColumnOrName) -> Column:
    """Format as 2025-03-01 08:05:00.25. Avoids `date_format`, which uses the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like 2025-02-03 14:05:09, without fractional seconds."""
    return substring_index(_format_utc(timestamp), ".", 1)


def to_rfc3339(timestamp: ColumnOrName) -> Column:
    """Text like 2025-03-01T08:05:00.25Z, with no more decimals than needed."""
    return concat(replace(_format_utc(timestamp), lit(" "), lit("T")), lit("Z"))


def from_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string into a timestamp truncated to microseconds; null if invalid."""
    return when(text.rlike(_RFC_3339_PATTERN), upper(text).try_cast("timestamp"))
