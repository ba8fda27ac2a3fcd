"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts or drops an
hour around daylight saving time transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    expr,
    floor,
    month,
    regexp_extract,
    unix_micros,
    year,
)

MINUTE = 60
HOUR = 3600

_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    # The cast truncates toward zero, so measure from year 1 to keep the interval non-negative.
    return (time - expr("TIMESTAMP_NTZ '0001-01-01'")).cast(
        "long"
    ) - _SECONDS_FROM_YEAR_ONE_TO_1970


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole ``seconds`` since the Unix epoch to a timestamp."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + seconds.cast("interval second")


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the Unix epoch."""
    return floor(epoch_seconds(time) / bucket_seconds)


def time_bucket_start(time: Column, bucket_seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``bucket_seconds``."""
    return from_epoch_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def whole_second(time: Column) -> Column:
    """Truncate ``time`` to the second."""
    return from_epoch_seconds(epoch_seconds(time))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncated toward zero."""
    return ((end - start).cast("decimal(18,6)") * 1000).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(timestamp) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def leading_date(text: Column) -> Column:
    """Parse the YYYY-MM-DD prefix of ``text`` as a date, or return null if it is missing or invalid."""
    return regexp_extract(text, r"^(?!0000)\d{4}-\d\d-\d\d", 0).try_cast("date")


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age on the date ``as_of``. A 29 February birthday counts as 1 March in non-leap years."""
    before_birthday = month(as_of) * 100 + day(as_of) < month(birth_date) * 100 + day(
        birth_date
    )
    return year(as_of) - year(birth_date) - before_birthday.cast("int")
