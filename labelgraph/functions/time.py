"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)

from labelgraph.functions import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(timestamp: ColumnOrName, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC interval, such as a minute, hour or day."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, interval_seconds))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as its UTC year and month, such as `2025-03`."""
    utc_date = date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))
    return substring_index(utc_date.cast("string"), "-", 2)
