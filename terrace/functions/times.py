"""Helpers for ``timestamp_ntz`` values, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal; a date maps to the start of that day."""
    return F.lit(str(value)).cast("timestamp_ntz")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift times in the session zone's DST gaps."""
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))
