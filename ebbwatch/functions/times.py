"""Event timestamp parsing and arithmetic on UTC ``timestamp_ntz`` columns."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from ebbwatch.rules import DayRange
from ebbwatch.schemas import TIMESTAMP_NTZ

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Matches a date with optional time, fractional seconds and UTC offset (at most 14 hours). Repeating
# ``\d`` and using possessive quantifiers makes the match about four times faster than with ``{n}``.
_ISO_TIMESTAMP_PATTERN = (
    r"^\d\d\d\d-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?+)?+\z"
)
_MIN_LENGTH_WITH_OFFSET = len("2000-01-01T00:00:00+00:00")


def time_literal(text: str) -> Column:
    """Return a UTC timestamp literal."""
    return F.lit(text).cast(TIMESTAMP_NTZ)


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, or null if it is incomplete or invalid.

    Spark's cast alone is too lenient (it accepts a bare year or time of day) and drops the offset.
    """
    local_time = text.try_cast(TIMESTAMP_NTZ)
    has_offset = (F.octet_length(text) >= _MIN_LENGTH_WITH_OFFSET) & (
        F.substring(text.cast("binary"), -3, 1) == F.lit(b":")
    )
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    utc_time = F.when(has_offset, local_time - offset).otherwise(local_time)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_time)


def to_utc_time(value: Column, data_type: DataType) -> Column:
    """Convert a string, date or either timestamp type to a UTC ``timestamp_ntz``."""
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return value.cast(TIMESTAMP_NTZ)
    if isinstance(data_type, TimestampType):
        return time_literal("1970-01-01") + _microsecond() * F.unix_micros(value)
    return parse_time(value.cast("string"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, _microsecond())


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def day_number(install: Column, time: Column) -> Column:
    """Count 24-hour periods since install, rounded down. A time just before install is day -1."""
    return F.floor(micros_between(install, time) / MICROS_PER_DAY)


def start_of_day(install: Column, day: int) -> Column:
    """Return the start timestamp of the given day since install."""
    return install + F.make_dt_interval(F.lit(day))


def is_on_or_before_day(install: Column, time: Column, day: int) -> Column:
    """Check whether ``time`` is on or before the given day since install, with no lower bound."""
    return time < start_of_day(install, day + 1)


def is_in_day_range(install: Column, time: Column, days: DayRange) -> Column:
    """Check whether ``time`` falls within the given range of days since install, inclusive."""
    return (time >= start_of_day(install, days.first)) & is_on_or_before_day(
        install, time, days.last
    )


def date_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(time)


def start_of_week(time: Column | str) -> Column:
    """Return the Monday on or before the date of a timestamp."""
    return F.trunc(date_of(time), "week")


def dates_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")
