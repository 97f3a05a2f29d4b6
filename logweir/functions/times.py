"""Timestamp parsing, formatting and epoch conversion, independent of the session time zone."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    replace,
    rpad,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)

from logweir.functions.numbers import floor_div

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
SECOND_NS = 1_000 * SECOND_US
DAY_NS = 1_000 * DAY_US

SEOUL_OFFSET_HOURS = 9
SEOUL_ZONE = f"+{SEOUL_OFFSET_HOURS:02}:00"

# Month abbreviations used in web server logs.
_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()

_DAYS_IN_400_YEARS = 146_097

# The RFC 3339 variant the store accepts: single-digit hours and a decimal comma are allowed.
RFC3339_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{1,2}:[0-9]{2}:[0-9]{2}"
    r"(?:[.,][0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def nanos(duration: timedelta) -> int:
    """Convert a duration to nanoseconds."""
    return to_micros(duration) * 1000


def parse_epoch_ns(text: Column) -> Column:
    """Parse RFC 3339 text to epoch nanoseconds; null on invalid input or BIGINT overflow.

    The regex validates the format and the cast validates the date and time. Spark timestamps have
    microsecond precision, so fractional digits seven to nine are added separately.
    """
    epoch_us = unix_micros(replace(text, lit(","), lit(".")).try_cast("timestamp"))
    extra_ns = rpad(regexp_extract(text, r"[.,][0-9]{6}([0-9]+)", 1), 3, "0").cast(
        "int"
    )
    is_short = octet_length(text) < len("1970-01-01T0:00:00.1234567Z")
    epoch_ns = epoch_us.cast("decimal(19,0)") * 1000 + when(is_short, 0).otherwise(
        extra_ns
    )
    return when(text.rlike(RFC3339_PATTERN), epoch_ns.try_cast("bigint"))


def normalize_time_text(text: Column, default_zone: str = SEOUL_ZONE) -> Column:
    """Normalize common timestamp formats for ``parse_epoch_ns``; null for unrecognized input.

    Accepts surrounding whitespace, lowercase, a space instead of T, dates like ``12/Jun/2023:``,
    a space before the zone and offsets without a colon. A missing zone becomes ``default_zone``.
    """
    if not re.fullmatch("Z|[+-][0-9]{2}:[0-9]{2}", default_zone):
        raise ValueError("the zone must be Z or an offset such as +09:00")
    pattern = (
        r"(?i)\A[ \t\r\n]*(?:([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]|([0-9]{2})/([A-Z]{3})/([0-9]{4}):)"
        r"([0-9:.,]+)(?: ?(?:(Z)|([+-][0-9]{2}):?([0-9]{2})))?[ \t\r\n]*\z"
    )
    iso_date, day, month, year, time_part, utc, offset_hours, offset_minutes = (
        nullif(upper(regexp_extract(text, pattern, group)), lit(""))
        for group in range(1, 9)
    )
    month_number = lpad(array_position(lit(_MONTHS), month).cast("string"), 2, "0")
    date_part = coalesce(iso_date, concat_ws("-", year, month_number, day))
    zone_part = coalesce(
        utc, concat(offset_hours, lit(":"), offset_minutes), lit(default_zone)
    )
    return concat(date_part, lit("T"), time_part, zone_part)


def _format_wall_clock(seconds: Column) -> Column:
    """Format seconds since 1970-01-01 local time as ``YYYY-MM-DDTHH:MM:SS``."""
    local_time = (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * seconds
    )
    return replace(local_time.cast("string"), lit(" "), lit("T"))


def seoul_text(epoch: Column, ticks_per_second: int) -> Column:
    """Format an epoch value in Seoul time, such as ``2025-03-18T09:53:28+09:00``."""
    seconds = floor_div(epoch, ticks_per_second) + SEOUL_OFFSET_HOURS * 3600
    return concat(_format_wall_clock(seconds), lit(SEOUL_ZONE))


def format_micros_z(timestamp: Column, zone: str = "UTC") -> Column:
    """Format a timestamp in ``zone`` with six fractional digits and a literal Z, even if not UTC."""
    local_us = unix_micros(from_utc_timestamp(timestamp, zone))
    fraction = lpad(pmod(local_us, lit(SECOND_US)).cast("string"), 6, "0")
    return concat(
        _format_wall_clock(floor_div(local_us, SECOND_US)), lit("."), fraction, lit("Z")
    )


def time_bucket_index(timestamp: Column | str, width_us: int) -> Column:
    """Return the index of the timestamp's fixed-width UTC bucket, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), width_us)


def time_bucket_start(bucket_index: Column, width_us: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_micros(bucket_index * width_us)


def floor_time(timestamp: Column | str, width_us: int) -> Column:
    """Round a timestamp down to the start of its fixed-width UTC bucket."""
    return time_bucket_start(time_bucket_index(timestamp, width_us), width_us)


def epoch_date(epoch: Column, ticks_per_day: int) -> Column:
    """Convert an epoch value with the given resolution to a UTC date."""
    return date_from_unix_date(floor_div(epoch, ticks_per_day).cast("int"))


def date_text(epoch_day: int) -> str:
    """Format an epoch day as a Spark date string, including years outside 1 to 9999."""
    cycles, day_in_cycle = divmod(epoch_day, _DAYS_IN_400_YEARS)
    equivalent_date = date(1970, 1, 1) + timedelta(days=day_in_cycle)
    year = equivalent_date.year + 400 * cycles
    return (
        f"{year:04}" if 0 <= year <= 9999 else f"{year:+05}"
    ) + f"-{equivalent_date:%m-%d}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(unix_micros(timestamp), DAY_US)


def ns_to_timestamp(epoch_ns: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, floored to the microsecond."""
    return timestamp_micros(floor_div(epoch_ns, 1000))
