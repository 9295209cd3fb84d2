"""Time bucketing expressions (the session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_LABEL = "yyyy-MM-dd HH:mm"


def minute_start(ts: Column) -> Column:
    """First instant of the UTC minute holding ts."""
    return F.date_trunc("minute", ts)


def minute_label(ts: Column) -> Column:
    """The minute as 'yyyy-MM-dd HH:mm'."""
    return F.date_format(ts, MINUTE_LABEL)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant (or of a UTC wall time)."""
    return F.to_date(ts)


def utc_wall_time(ts: Column) -> Column:
    """An instant as timestamp_ntz holding its UTC wall time.

    The cast reads the wall time in the session zone, which jobs pin to UTC.
    """
    return ts.cast("timestamp_ntz")
