"""Incremental refresh of the dimensions, fact and mart.

Pure DataFrame functions: given the stored target and new input they return
the refreshed table; ``stratus.sources.tables`` stores the result.  A
dimension refresh merges every member seen in its input (no high-water
filter), so late rows always find their keys.  The fact refresh recomputes
readings whose local date falls in the lookback and replaces them whole;
the mart refresh recomputes whole recent days from the refreshed fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.filters import lookback
from stratus.operators.upsert import upsert
from stratus.plans import star
from stratus.plans.staging import parse_payloads, payload_days

# Days the fact and mart refreshes look back from the as-of date.
LOOKBACK_DAYS = 3

DIMENSION_KEYS = {"date": "date_sk", "location": "location_sk", "units": "units_sk"}


def refresh_dimension(target: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Every target member plus every new member; matched ones replaced whole."""
    return upsert(target, members.dropDuplicates([key]), key)


def dimension_changes(targets: dict[str, DataFrame], refreshed: dict[str, DataFrame]) -> DataFrame:
    """(dimension, member_sk, is_new) for every member of the refreshed dimensions."""
    out = None
    for name, key in DIMENSION_KEYS.items():
        old = targets[name].select(F.col(key).alias("member_sk")).distinct().withColumn(
            "_old", F.lit(True))
        rows = (refreshed[name].select(F.col(key).alias("member_sk")).distinct()
                .join(old, "member_sk", "left")
                .select(F.lit(name).alias("dimension"), "member_sk",
                        F.col("_old").isNull().alias("is_new")))
        out = rows if out is None else out.unionByName(rows)
    return out


def staged_days(raw: DataFrame) -> DataFrame:
    """Staged readings of raw payloads, a row per payload and local date."""
    return payload_days(parse_payloads(raw))


def day_fact_updates(days: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """``fact_updates`` from staged readings that are a row per payload and local date."""
    return star.newest_readings(lookback(days, "local_date", lookback_days, as_of, inclusive=False)).select(
        *star.FACT_COLUMNS, "local_date")


def fact_updates(stage: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Fact rows recomputed from staging rows inside the lookback.

    Keeps staging rows with ``local_date`` strictly after ``as_of - days``
    (no upper bound), then picks the newest fetch per reading key.  The
    winner's ``local_date`` is carried for partitioned storage.
    """
    return keyed_fact_updates(star.resolve_keys(stage), as_of, days)


def keyed_fact_updates(keyed: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``fact_updates`` from staging rows that have their keys already."""
    return star.enriched_fact(lookback(keyed, "local_date", days, as_of, inclusive=False)).select(
        *star.FACT_COLUMNS, "local_date")


def recent_fact(fact: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Fact rows that may belong to a mart day on or after ``as_of - days``.

    A reading's day in its zone is its stored local date or, around a clock change,
    the one beside it.  The filter spares reading older partitions.
    """
    return lookback(fact, "local_date", days + 2, as_of, inclusive=True)


def dates_to_merge(fact: DataFrame, updates: DataFrame) -> list:
    """Local dates whose stored fact rows the updates may replace.

    A reading keeps its local date from fetch to fetch, so these are the dates
    of the updates.  Readings in an unknown zone have no UTC hour: one key then
    stands for all dates, and its stored row may lie under any of them.
    """
    no_hour = F.col("hourly_time").isNull()
    keys = updates.where(no_hour).select("weather_reading_sk")
    elsewhere = fact.where(no_hour).join(keys, "weather_reading_sk", "left_semi")
    return [r[0] for r in updates.select("local_date").union(elsewhere.select("local_date"))
            .distinct().collect()]


def refresh_fact(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Target readings not among the updates, plus all updates."""
    return upsert(target, updates, "weather_reading_sk")


def trend_updates(star_rows: DataFrame, as_of, run_ts, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Mart rows recomputed for whole days on or after ``as_of - days``.

    ``star_rows`` is the refreshed fact with coordinates and ``date_actual``
    attached; every fact row of a recent day takes part, so each recent day
    is rebuilt whole.
    """
    recent = lookback(star_rows, "date_actual", days, as_of, inclusive=True)
    return star.daily_trends(recent, run_ts)


def refresh_trends(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Target mart rows not among the updates, plus all updates."""
    return upsert(target, updates, "trend_id")
