"""Calendar expressions: season, month and weekday names.

Weekdays count Monday = 0 to Sunday = 6, as the chain's reports do; that is
Spark's ``weekday``, not ``dayofweek``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season(date_col: Column) -> Column:
    """March-May Spring, June-August Summer, September-November Fall, else Winter."""
    m = F.month(date_col)
    return (F.when(m.between(3, 5), "Spring")
             .when(m.between(6, 8), "Summer")
             .when(m.between(9, 11), "Fall")
             .otherwise("Winter"))


def month_name(date_col: Column) -> Column:
    """English full month name."""
    return F.date_format(date_col, "MMMM")


def weekday(date_col: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(date_col)


def weekday_name(date_col: Column) -> Column:
    """English full weekday name."""
    return F.date_format(date_col, "EEEE")


MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


MICROS_PER_DAY = 86_400_000_000


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of a zone-less timestamp (wall time, no zone applied)."""
    seconds = F.extract(F.lit("SECOND"), ts)
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds for zone-less timestamps, without any time-zone conversion.

    Built from whole days between the dates plus the difference in time of
    day, so the result never depends on the session time zone (a cast to a
    zoned timestamp would shift across daylight-saving changes).
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * MICROS_PER_DAY + time_of_day_micros(end) - time_of_day_micros(start)
