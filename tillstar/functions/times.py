"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and shift
times that fall into a daylight-saving gap. These expressions give the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp: str) -> Column:
    """Return the date part of the timestamp."""
    return F.col(timestamp).cast("date")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def days_between(start: str, end: str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is on an earlier day."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start))


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")
