"""Dashboard extracts built from the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.filters import trailing_days
from stratus.plans.star import MART_COLUMNS

SERIES_COLUMNS = ["reading_date", "min_temperature", "max_temperature", "avg_precipitation_chance"]


def recent_trends(mart: DataFrame, as_of, days: int = 90, limit: int | None = 100,
                  newest_first: bool = False) -> DataFrame:
    """Mart rows from the ``days + 1`` dates ending at ``as_of``.

    The dashboard's extract orders by date ascending then ``trend_id`` and
    keeps the first ``limit`` rows, so with many locations it holds only the
    oldest dates of the window.  ``newest_first=True`` keeps the newest
    dates instead.  Spark runs order-and-limit as a per-partition top-k
    followed by one small merge.
    """
    window = trailing_days(mart, "reading_date", days, as_of)
    date_order = F.col("reading_date").desc() if newest_first else F.col("reading_date").asc()
    ordered = window.orderBy(date_order, F.col("trend_id").asc_nulls_first())
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select(*MART_COLUMNS)


def trend_series(extract: DataFrame) -> DataFrame:
    """Chart series: distinct (date, low, high, precipitation) rows by date."""
    return (extract.select(*SERIES_COLUMNS).distinct()
            .orderBy("reading_date", "min_temperature", "max_temperature",
                     "avg_precipitation_chance"))
