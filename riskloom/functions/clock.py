"""Date and time arithmetic on `timestamp_ntz` values.

`timestampdiff`, `date_trunc` and datetime literals all convert through the session time zone and give wrong results
around daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.domain import InputError

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# A session counts as night play if it starts in one of these hours.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3)


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO date or timestamp from an argument or stored metadata. Return None for null or empty input."""
    try:
        return datetime.fromisoformat(text) if text else None
    except ValueError as error:
        raise InputError(
            f"Not a date or time such as '2026-03-02 08:30:00': {text}"
        ) from error


def parse_date(text: str | None) -> date | None:
    return parse_timestamp(text).date() if text else None


def timestamp_sql(timestamp: datetime | None) -> str:
    """Return a `timestamp_ntz` literal for use in SQL expressions."""
    return (
        "CAST(NULL AS timestamp_ntz)"
        if timestamp is None
        else f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"
    )


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"bigint(({end}) - ({start}))")


def epoch_seconds(timestamp: str) -> Column:
    return seconds_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)


def in_last_days(timestamp: str, end: datetime | None, days: int) -> Column:
    """Return whether the timestamp falls in (end - days, end]."""
    end_literal = timestamp_sql(end)
    return F.expr(
        f"{timestamp} > {end_literal} - INTERVAL {days} DAYS AND {timestamp} <= {end_literal}"
    )


def date_of(timestamp: str) -> Column:
    return F.expr(f"date({timestamp})")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.expr(f"trunc(date({timestamp}), 'week')")


def night_flag(timestamp: str) -> Column:
    return F.expr(f"int(hour({timestamp}) IN {NIGHT_HOURS})")
