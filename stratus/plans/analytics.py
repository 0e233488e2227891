"""Site-level climate analytics built on the hourly fact.

A site is a physical place, a (latitude, longitude) pair; location keys
that differ only by zone abbreviation or elevation belong to one site.
Temperatures are converted to degrees F by their unit label first, so
readings recorded in different units can be combined.

Most analyses start from ``site_days`` (one row per site and day).  A site
has at most one row per calendar day however often it is fetched, so the
per-site windows below are bounded by the calendar, not by fetch volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import utc_to_local
from stratus.functions.units import CELSIUS_LABEL, to_fahrenheit
from stratus.operators.runs import date_gaps, date_runs
from stratus.functions.keys import surrogate_key

SITE = ["latitude", "longitude"]


def readings_f(star: DataFrame) -> DataFrame:
    """Fact rows with the temperature converted to degrees F as ``temp_f``.

    ``star`` holds fact rows with ``latitude``, ``longitude``,
    ``date_actual`` and ``hourly_units_temperature_2m`` attached by key.
    """
    return star.withColumn("temp_f", to_fahrenheit(F.col("temperature_2m_actual"),
                                                   F.col("hourly_units_temperature_2m")))


def site_days(star: DataFrame) -> DataFrame:
    """Daily figures per site in degrees F (``daily_trends_fahrenheit``).

    Rows without a site or a date are dropped.  The aggregate is combined
    map-side, so a busy site costs one partial row per partition and day.
    """
    rows = readings_f(star).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("date_actual").isNotNull())
    return rows.groupBy(*SITE, F.col("date_actual").alias("reading_date")).agg(
        F.avg("temp_f").alias("avg_f"),
        F.max("temp_f").alias("max_f"),
        F.min("temp_f").alias("min_f"),
        F.avg("precipitation_probability_actual").alias("avg_precipitation_chance"),
        F.count("temp_f").alias("readings"),
    )


def moving_average_7d(days: DataFrame) -> DataFrame:
    """Trailing seven-day mean of daily mean temperature; missing days skipped."""
    present = days.where(F.col("avg_f").isNotNull())
    w = (Window.partitionBy(*SITE).orderBy(F.unix_date("reading_date"))
         .rangeBetween(-6, 0))
    return present.select(
        *SITE, "reading_date",
        F.avg("avg_f").over(w).alias("ma7_f"),
        F.count("avg_f").over(w).alias("days_in_window"),
    )


def monthly_climate(days: DataFrame) -> DataFrame:
    """Monthly mean of daily means, extremes and mean precipitation chance."""
    return days.groupBy(*SITE, F.trunc("reading_date", "month").alias("month")).agg(
        F.count("avg_f").alias("days"),
        F.avg("avg_f").alias("mean_f"),
        F.max("max_f").alias("high_f"),
        F.min("min_f").alias("low_f"),
        F.avg("avg_precipitation_chance").alias("avg_precipitation_chance"),
    )


def hottest_days(days: DataFrame, k: int = 3) -> DataFrame:
    """Each site's ``k`` hottest days by daily high (ties: earlier date)."""
    w = Window.partitionBy(*SITE).orderBy(F.col("max_f").desc(), F.col("reading_date").asc())
    ranked = days.where(F.col("max_f").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*SITE, "rank", "reading_date", "max_f")


def coverage_gaps(days: DataFrame) -> DataFrame:
    """Runs of missing days between each site's first and last covered day."""
    return date_gaps(days, SITE, "reading_date")


def degree_days(days: DataFrame, base_f: float = 65.0) -> DataFrame:
    """Monthly heating and cooling degree days from daily highs and lows."""
    counted = days.where(F.col("max_f").isNotNull() & F.col("min_f").isNotNull())
    mean = (F.col("max_f") + F.col("min_f")) / 2
    return counted.groupBy(*SITE, F.trunc("reading_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.greatest(F.lit(0.0), F.lit(base_f) - mean)).alias("hdd"),
        F.sum(F.greatest(F.lit(0.0), mean - F.lit(base_f))).alias("cdd"),
    )


def temperature_anomalies(days: DataFrame, z: float = 3.0, min_days: int = 5) -> DataFrame:
    """Site-days more than ``z`` sample standard deviations from the month's mean."""
    present = days.where(F.col("avg_f").isNotNull()).withColumn(
        "_month", F.trunc("reading_date", "month"))
    stats = present.groupBy(*SITE, "_month").agg(
        F.avg("avg_f").alias("month_mean_f"),
        F.stddev_samp("avg_f").alias("month_sd_f"),
        F.count(F.lit(1)).alias("_n"),
    ).where((F.col("_n") >= min_days) & (F.col("month_sd_f") > 0))
    joined = present.join(stats, SITE + ["_month"])
    score = (F.col("avg_f") - F.col("month_mean_f")) / F.col("month_sd_f")
    return joined.where(F.abs(F.col("avg_f") - F.col("month_mean_f"))
                        > F.lit(z) * F.col("month_sd_f")).select(
        *SITE, "reading_date", "avg_f", "month_mean_f", "month_sd_f", score.alias("score"))


def wet_spells(days: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Maximal runs of consecutive days with mean precipitation chance >= threshold."""
    wet = days.where(F.col("avg_precipitation_chance") >= threshold)
    runs = date_runs(wet, SITE, "reading_date")
    return runs.groupBy(*SITE, "_run").agg(
        F.min("reading_date").alias("spell_start"),
        F.max("reading_date").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("avg_precipitation_chance").alias("peak"),
    ).drop("_run")


def temperature_swings(days: DataFrame, k: int = 5) -> DataFrame:
    """Largest day-to-day changes of daily mean temperature per site."""
    present = days.where(F.col("avg_f").isNotNull())
    w = Window.partitionBy(*SITE).orderBy("reading_date")
    swings = (present.withColumn("_prev_date", F.lag("reading_date").over(w))
              .withColumn("_prev_f", F.lag("avg_f").over(w))
              .where(F.datediff("reading_date", "_prev_date") == 1)
              .withColumn("change_f", F.col("avg_f") - F.col("_prev_f")))
    rank_w = Window.partitionBy(*SITE).orderBy(F.abs("change_f").desc(), F.col("reading_date"))
    ranked = swings.withColumn("rank", F.row_number().over(rank_w))
    return ranked.where(F.col("rank") <= k).select(*SITE, "rank", "reading_date", "change_f")


def diurnal_profile(star: DataFrame) -> DataFrame:
    """Mean temperature by local hour of day, per site and month."""
    rows = readings_f(star).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("date_actual").isNotNull() & F.col("hourly_time").isNotNull()
        & F.col("temp_f").isNotNull())
    local = utc_to_local(F.col("hourly_time"), F.col("timezone"))
    return rows.groupBy(*SITE, F.trunc("date_actual", "month").alias("month"),
                        F.hour(local).alias("local_hour")).agg(
        F.avg("temp_f").alias("mean_f"),
        F.count(F.lit(1)).alias("readings"),
    )


def hourly_gap_fill(star: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Straight-line fill of short gaps in each site's hourly series.

    The series is first reduced to one mean per site and UTC hour (so fetch
    volume does not matter), then each known hour looks ahead to the next
    known hour; gaps of at most ``max_gap_hours`` are expanded hour by hour.
    """
    rows = readings_f(star).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("hourly_time").isNotNull() & F.col("temp_f").isNotNull())
    series = rows.groupBy(*SITE, "hourly_time").agg(F.avg("temp_f").alias("v"))
    w = Window.partitionBy(*SITE).orderBy("hourly_time")
    spans = (series.withColumn("_t1", F.lead("hourly_time").over(w))
             .withColumn("_v1", F.lead("v").over(w))
             .withColumn("_secs", F.timestamp_diff("SECOND", F.col("hourly_time"), F.col("_t1")))
             .where((F.col("_secs") > 3600) & (F.col("_secs") <= max_gap_hours * 3600)))
    steps = F.sequence(F.lit(1), F.ceil(F.col("_secs") / 3600).cast("int") - 1)
    filled = spans.withColumn("_k", F.explode(steps))
    frac = F.col("_k") * 3600 / F.col("_secs")
    return filled.select(
        *SITE,
        F.timestamp_add("HOUR", F.col("_k"), F.col("hourly_time")).alias("hourly_time"),
        (F.col("v") + (F.col("_v1") - F.col("v")) * frac).alias("filled_f"),
    )

def mixed_units_days(star_units: DataFrame) -> DataFrame:
    """Mart groups whose readings carry more than one temperature unit label.

    ``star_units`` holds fact rows with ``hourly_units_temperature_2m``
    attached by ``units_sk``.
    """
    groups = star_units.groupBy("location_sk", "date_sk").agg(
        F.array_sort(F.collect_set("hourly_units_temperature_2m")).alias("units"),
        F.count("temperature_2m_actual").alias("readings"),
    ).where(F.size("units") > 1)
    return groups.select(surrogate_key(groups, ["location_sk", "date_sk"]).alias("trend_id"),
                         "location_sk", "date_sk", "units", "readings")


def unit_switch_impact(star_units: DataFrame) -> DataFrame:
    """Mart rows with Celsius readings, and their mean once all are in degrees F.

    The mart averages values as they were recorded, whatever their unit.
    ``star_units`` is ``star.enriched_fact`` output.
    """
    celsius = F.col("hourly_units_temperature_2m") == CELSIUS_LABEL
    groups = readings_f(star_units).groupBy("location_sk", "date_sk", "date_actual", *SITE).agg(
        F.count("temperature_2m_actual").alias("readings"),
        F.count(F.when(celsius, F.col("temperature_2m_actual"))).alias("celsius_readings"),
        F.avg("temperature_2m_actual").alias("avg_temperature"), F.avg("temp_f").alias("avg_f"),
    ).where("celsius_readings > 0")
    return groups.select(
        surrogate_key(groups, ["location_sk", "date_sk"]).alias("trend_id"), F.col("date_actual").alias("reading_date"),
        F.col("latitude").alias("location_latitude"), F.col("longitude").alias("location_longitude"),
        "readings", "celsius_readings", "avg_temperature", "avg_f",
        (F.col("avg_f") - F.col("avg_temperature")).alias("change_f"))


def split_site_keys(locations: DataFrame) -> DataFrame:
    """Sites (coordinate pairs) carrying more than one location key."""
    sites = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return sites.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.array_sort(F.collect_set("timezone_abbreviation")).alias("abbreviations"),
        (F.count_distinct("elevation")
         + F.max(F.col("elevation").isNull().cast("int"))).cast("bigint").alias("n_elevations"),
    ).where(F.col("n_keys") >= 2)


def location_first_last_seen(looked_up: DataFrame) -> DataFrame:
    """First and last fetch, fetch count and day count of every location key."""
    keyed = looked_up.where(F.col("location_sk").isNotNull())
    return keyed.groupBy("location_sk").agg(
        F.min("fetch_time").alias("first_seen"),
        F.max("fetch_time").alias("last_seen"),
        F.count_distinct("fetch_time").alias("fetches"),
        F.count_distinct("local_date").alias("days"),
    )


def null_key_collisions(looked_up: DataFrame, fact: DataFrame) -> DataFrame:
    """Per local date: staging rows losing their location key, and survivors.

    ``looked_up`` is staging with keys attached (plus latitude/longitude);
    ``fact`` holds fact rows with the winner's ``local_date``.
    """
    lost = looked_up.where(F.col("location_sk").isNull())
    per_date = lost.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("null_key_rows"),
        F.count_distinct(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                                F.struct("latitude", "longitude"))).alias("null_key_sites"),
    )
    surviving = (fact.where(F.col("location_sk").isNull())
                 .groupBy("local_date").agg(F.count(F.lit(1)).alias("surviving")))
    out = per_date.join(surviving, per_date["local_date"].eqNullSafe(surviving["local_date"]),
                        "left").drop(surviving["local_date"])
    return out.select("local_date", "null_key_rows", "null_key_sites",
                      F.coalesce("surviving", F.lit(0)).cast("bigint").alias("surviving"))
