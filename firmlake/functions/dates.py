"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def local_minute(timestamp: Column | str, time_zone: str) -> Column:
    """Format a timestamp as local time in ``time_zone``, e.g. ``21.08.2026 14:05``."""
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    utc_time = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time).cast(
        "string"
    )
    # Avoid date_format: it converts via the session time zone and shifts times in its DST gap.
    return F.regexp_replace(
        local_time, r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3.$2.$1 $4"
    )


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""
    days_from_monday = F.datediff(end_date, start_date) + F.weekday(start_date) + 1
    weekdays_from_monday = F.floor(days_from_monday / 7) * 5 + F.least(
        days_from_monday % 7, F.lit(5)
    )
    return (weekdays_from_monday - F.least(F.weekday(start_date), F.lit(5))).cast("int")
