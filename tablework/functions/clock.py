"""Wall-clock dates and times.

Times are represented as *clock seconds*: wall-clock seconds since 1970-01-01 00:00:00, with no time zone.
Differences are computed by subtraction, and values are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Date and time formats used by the call log and its open-data service, as (pattern, exact width).
DATE_FORMAT = ("MM/dd/yyyy", 10)
TIME_FORMAT = ("MM/dd/yyyy hh:mm:ss a", 22)
ISO_FORMAT = ("yyyy-MM-dd'T'HH:mm:ss.SSS", 23)

# Spark constant-folds this during query planning, using the same time zone that it passes to the parser.
_SESSION_IS_UTC = (
    "date_format(timestamp_seconds(0), 'VV') IN ('UTC', 'Etc/UTC', 'GMT', 'Z')"
)


def _parse_as_utc(text: Column | str, form: tuple[str, int], strict: bool) -> Column:
    """Parse a string as a UTC timestamp. A length check rejects most malformed input before the parser can throw.

    Parsing an offset doubles the cost, so one is appended only when the session time zone is not UTC.
    """
    pattern, width = form
    without_offset = F.try_to_timestamp(text, F.lit(pattern))
    with_offset = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
    parsed = F.when(
        F.octet_length(text) == width,
        F.when(F.expr(_SESSION_IS_UTC), without_offset).otherwise(with_offset),
    )
    if not strict:
        return parsed
    error_message = F.concat(F.lit(f"Not a valid {pattern}: "), text)
    return F.coalesce(parsed, F.when(F.isnotnull(text), F.raise_error(error_message)))


def clock_seconds(
    text: Column | str, form: tuple[str, int] = TIME_FORMAT, *, strict: bool = False
) -> Column:
    """Parse a string as whole clock seconds. Malformed input returns null, or raises an error if ``strict``."""
    return F.unix_seconds(_parse_as_utc(text, form, strict))


def _add_to_epoch(count: Column | str, unit_seconds: str) -> Column:
    count = F.col(count) if isinstance(count, str) else count
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + count * F.expr(
        f"INTERVAL '{unit_seconds}' SECOND"
    )


def to_timestamp(seconds: Column | str) -> Column:
    """Convert clock seconds to a ``timestamp_ntz``."""
    return _add_to_epoch(seconds, "1")


def to_seconds(timestamp: str) -> Column:
    """Convert a ``timestamp_ntz`` column to clock seconds. ``timestampdiff`` would use the session time zone."""
    return (F.col(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )


def utc_timestamp(instant: Column | str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. A cast would use the session time zone."""
    return _add_to_epoch(F.unix_micros(instant), "0.000001")


def to_date(seconds: Column) -> Column:
    """Convert clock seconds to a date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def parse_timestamp(
    text: Column | str, form: tuple[str, int] = TIME_FORMAT, *, strict: bool = False
) -> Column:
    """Parse a string as a ``timestamp_ntz``. A date without a time defaults to midnight."""
    return utc_timestamp(_parse_as_utc(text, form, strict))


def parse_date(text: Column | str, *, strict: bool = False) -> Column:
    """Parse an ``MM/dd/yyyy`` string as a date."""
    return to_date(clock_seconds(text, DATE_FORMAT, strict=strict))


def utc_seconds(seconds: Column | str, zone: str) -> Column:
    """Convert clock seconds from ``zone`` to UTC.

    A time in a DST overlap resolves to its first occurrence; one in a DST gap moves forward by the length of the gap.
    """
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(seconds), zone))


def elapsed_seconds(
    start: Column | str,
    end: Column | str,
    zone: str | None = None,
    *,
    strict: bool = False,
) -> Column:
    """Return ``end`` minus ``start`` for two timestamp strings: wall-clock seconds, or elapsed if ``zone`` is given."""
    start_seconds = clock_seconds(start, strict=strict)
    end_seconds = clock_seconds(end, strict=strict)
    return (
        utc_seconds(end_seconds, zone) - utc_seconds(start_seconds, zone)
        if zone
        else end_seconds - start_seconds
    )
