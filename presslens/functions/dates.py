"""Date expressions for the delivered publication dates.

Two formats are accepted, exactly: ``yyyy-MM-dd`` (midnight) and
``yyyy-MM-dd HH:mm:ss``. Anything else, including surrounding spaces and
impossible calendar dates such as 2017-02-30, gives null. Values are built
field by field as wall-clock timestamps of the session time zone (UTC in the
session builder), the same reading Spark gives the ingest timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date string: the date, optionally a space and a 24-hour time.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_published_at(c: str | Column = "date") -> Column:
    """Strict parse of a delivered date string to a timestamp, null when invalid."""
    s = _col(c)
    has_time = F.length(s) == 19

    def part(start: int, n: int) -> Column:
        return F.substring(s, start, n).cast("int")

    built = F.try_make_timestamp(
        part(1, 4),
        part(6, 2),
        part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(18, 2)).otherwise(F.lit(0)).cast("decimal(16,6)"),
    )
    return F.when(s.rlike(DATE_SHAPE), built)


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_end(ts: str | Column) -> Column:
    """Last calendar day of the month of a timestamp, as a date."""
    return F.last_day(F.to_date(_col(ts)))
