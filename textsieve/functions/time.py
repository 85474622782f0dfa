"""UTC calendar fields of timestamps, independent of the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
helpers derive the UTC date from epoch microseconds instead, so weeks start on
Monday 00:00 UTC and months on the first day UTC on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_week_start(ts) -> Column:
    """Monday of the UTC week holding ``ts``."""
    return F.trunc(utc_date(ts), "week")


def utc_month_start(ts) -> Column:
    """First day of the UTC month holding ``ts``."""
    return F.trunc(utc_date(ts), "month")


def utc_next_monday(ts) -> Column:
    """The first Monday 00:00 UTC strictly after ``ts``, as a date."""
    return F.date_add(utc_week_start(ts), 7)
