"""Date-window filters used by incremental refreshes and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_date(value) -> F.Column:
    """A date literal from a date, ISO text or an existing column."""
    if isinstance(value, F.Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def lookback(df: DataFrame, col: str, days: int, as_of, inclusive: bool = False) -> DataFrame:
    """Rows whose date lies after ``as_of - days`` with no upper bound.

    ``inclusive=False`` keeps dates strictly after the bound (the fact's
    refresh window); ``inclusive=True`` keeps dates on or after it (the
    mart's).  NULL dates are dropped.  On a table partitioned by ``col``
    the comparison is a partition filter, so old partitions are not read.
    """
    bound = F.date_sub(as_date(as_of), days)
    cond = F.col(col) >= bound if inclusive else F.col(col) > bound
    return df.where(cond)


def since_high_water(df: DataFrame, col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Incoming rows at or after the newest non-NULL ``target_col`` of ``target``.

    The mark is a scalar subquery, planned once.  When the target is empty
    or holds only NULL dates there is no mark and every incoming row is kept
    (a first load); otherwise rows with NULL ``col`` are dropped.
    """
    mark = target.agg(F.max(target_col)).scalar()
    return df.where(mark.isNull() | (F.col(col) >= mark))


def trailing_days(df: DataFrame, col: str, days: int, as_of) -> DataFrame:
    """Rows dated from ``as_of - days`` to ``as_of``, both included."""
    end = as_date(as_of)
    return df.where(F.col(col).between(F.date_sub(end, days), end))
