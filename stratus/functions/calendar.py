"""Calendar attributes of dates.

Weeks start on Sunday and are numbered from 0: days before the first Sunday
of a year are week 0, so weeks run 0-53 (``strftime('%U')``), not ISO.
Days of week run Sunday=1 to Saturday=7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of week the warehouse's own weekend rule treats as working days
# (Sunday=1 and Thursday=5); every other day, and a NULL date, counts as
# weekend.  Kept for compatibility with stored date dimensions.
LEGACY_WORKING_DAYS = (1, 5)
# Saturday and Sunday.
CALENDAR_WEEKEND_DAYS = (1, 7)


def day_of_week(d: Column) -> Column:
    return F.dayofweek(d).cast("bigint")


def sunday_week(d: Column) -> Column:
    """Sunday-based week of year, 0-53."""
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("bigint")


def is_weekend_legacy(d: Column) -> Column:
    """The stored rule: false on days 1 and 5, true otherwise (NULL: true)."""
    return F.when(F.dayofweek(d).isin(*LEGACY_WORKING_DAYS), F.lit(False)).otherwise(F.lit(True))


def is_weekend_calendar(d: Column) -> Column:
    """Saturday or Sunday; NULL for a NULL date."""
    return F.dayofweek(d).isin(*CALENDAR_WEEKEND_DAYS)


def calendar_part_columns(d: Column) -> dict[str, Column]:
    """Named calendar parts of a date, as bigint columns."""
    return {
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "day": F.dayofmonth(d).cast("bigint"),
        "week": sunday_week(d),
        "dayofweek": day_of_week(d),
        "dayofyear": F.dayofyear(d).cast("bigint"),
    }


def calendar_parts(d: Column, suffix: str = "") -> list[Column]:
    """year, quarter, month, day, week, dayofweek, dayofyear as bigint."""
    return [c.alias(f"{name}{suffix}") for name, c in calendar_part_columns(d).items()]
