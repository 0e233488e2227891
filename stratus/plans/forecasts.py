"""Forecast skill, revisions, wind and unit history, from staging rows.

These analyses need what the fact drops: the forecast instant of each row,
every fetch of an hour rather than the newest, or the raw payload's extra
series.  They read staging (or parsed payloads) directly.  Where exactly
repeated raw rows would double-count, payloads are de-duplicated by a
128-bit fingerprint of the raw row, so multi-kilobyte payload text never
crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.payload import cast_double
from stratus.functions.times import local_date_of, local_to_utc, parse_label, zone_is_valid
from stratus.functions.units import to_fahrenheit
from stratus.operators.runs import segment_ordered
from stratus.operators.unnest import unnest_paired
from stratus.plans.quality import row_fingerprint
from stratus.plans.staging import RAW_COLUMNS

SITE = ["latitude", "longitude"]


def distinct_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with a ``fetch_fingerprint``; dedupe on it after parsing."""
    return raw.withColumn("fetch_fingerprint", row_fingerprint(*RAW_COLUMNS))


def staged_f(stage: DataFrame) -> DataFrame:
    """Staging rows with actual and forecast temperatures in degrees F."""
    unit = F.col("hourly_units_temperature_2m")
    return stage.withColumns({
        "actual_f": to_fahrenheit(F.col("temperature_2m_actual"), unit),
        "forecast_f": to_fahrenheit(F.col("temperature_2m_forecast"), unit),
    })


def reported_actuals(stage_f: DataFrame) -> DataFrame:
    """Latest reported actual (F) per site and UTC hour.

    Among rows with a value, the latest fetch wins, ties to the greatest
    value.  ``max_by`` is an ordinary aggregate, combined map-side.
    """
    rows = stage_f.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & F.col("time_actual").isNotNull() & F.col("actual_f").isNotNull())
    return rows.groupBy(*SITE, "time_actual").agg(
        F.max_by("actual_f", F.struct("fetch_time", "actual_f")).alias("actual_f"))


def forecast_pairs(stage_f: DataFrame) -> DataFrame:
    """(forecast, later reported actual) pairs per site and hour, in F."""
    forecasts = stage_f.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("time_forecast").isNotNull() & F.col("forecast_f").isNotNull()
    ).select(*SITE, F.col("time_forecast").alias("time_actual"), "forecast_f", "fetch_time")
    return forecasts.join(reported_actuals(stage_f), SITE + ["time_actual"])


def forecast_accuracy(pairs: DataFrame) -> DataFrame:
    """Per site: pair count, bias, mean absolute and root mean squared error."""
    err = F.col("forecast_f") - F.col("actual_f")
    return pairs.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(err).alias("bias_f"),
        F.avg(F.abs(err)).alias("mae_f"),
        F.sqrt(F.avg(err * err)).alias("rmse_f"),
    )


def forecast_skill_by_lead(pairs: DataFrame) -> DataFrame:
    """Per site and hours between fetch and forecast hour: errors of the forecasts.

    Hours count up to the next whole one.  Forecasts of hours that had begun when
    they were fetched, as backfills bring them, are left out.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("fetch_time"), F.col("time_actual"))
    err = F.col("forecast_f") - F.col("actual_f")
    return pairs.where(F.col("time_actual") > F.col("fetch_time")).groupBy(
        *SITE, F.ceil(micros / 3.6e9).cast("int").alias("lead_hour")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(err).alias("bias_f"), F.avg(F.abs(err)).alias("mae_f"),
        F.sqrt(F.avg(err * err)).alias("rmse_f"))


def demand_outlook(stage_f: DataFrame, days: DataFrame, window_days: int = 7) -> DataFrame:
    """Each site's mean forecast of a day against its mean temperature just before.

    ``stage_f`` is ``staged_f`` output without repeated raw rows, ``days`` holds daily
    means per site (``analytics.site_days``).  Of a day's forecasts those of the latest
    fetch count, leaving out fetches made after the day had ended at the site.
    """
    zone, known = F.col("timezone"), zone_is_valid(F.col("timezone"))
    forecasts = stage_f.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("time_forecast").isNotNull() & F.col("forecast_f").isNotNull()).select(
        *SITE, "fetch_time", "forecast_f", local_date_of(F.col("time_forecast"), zone, known).alias("forecast_date"),
        local_date_of(F.col("fetch_time"), zone, known).alias("_fetched"))
    by_fetch = forecasts.where(F.col("_fetched") <= F.col("forecast_date")).groupBy(
        *SITE, "forecast_date", "fetch_time").agg(F.avg("forecast_f").alias("mean_f"))
    latest = by_fetch.groupBy(*SITE, "forecast_date").agg(F.max_by("mean_f", "fetch_time").alias("forecast_avg_f"))
    # Every past day counts towards the days that follow it: an equality join.
    ahead = F.explode(F.sequence(F.lit(1), F.lit(window_days)))
    recent = days.where(F.col("avg_f").isNotNull()).select(*SITE, "reading_date", "avg_f", ahead.alias("_ahead")).groupBy(
        *SITE, F.date_add("reading_date", F.col("_ahead")).alias("forecast_date")).agg(
        F.avg("avg_f").alias("recent_avg_f"), F.count(F.lit(1)).alias("recent_days"))
    return latest.join(recent, [*SITE, "forecast_date"], "left").select(
        *SITE, "forecast_date", "forecast_avg_f", "recent_avg_f",
        F.coalesce("recent_days", F.lit(0)).alias("recent_days"),
        (F.col("forecast_avg_f") - F.col("recent_avg_f")).alias("change_f"))


def forecast_bias_correction(pairs: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Per site, least-squares line actual = intercept + slope * forecast."""
    f, a = F.col("forecast_f"), F.col("actual_f")
    stats = pairs.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(f).alias("_mf"), F.avg(a).alias("_ma"),
        F.var_pop(f).alias("_vf"), F.var_pop(a).alias("_va"),
        F.covar_pop(f, a).alias("_cov"),
    ).where((F.col("pairs") >= min_pairs) & (F.col("_vf") > 0))
    slope = F.col("_cov") / F.col("_vf")
    r2 = F.when(F.col("_va") > 0,
                F.col("_cov") * F.col("_cov") / (F.col("_vf") * F.col("_va")))
    return stats.select(*SITE, (F.col("_ma") - slope * F.col("_mf")).alias("intercept"),
                        slope.alias("slope"), r2.alias("r2"), "pairs")


def forecast_revisions(stage_f: DataFrame) -> DataFrame:
    """Hours whose actual was reported by several fetches: first, last, spread."""
    rows = stage_f.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & F.col("time_actual").isNotNull() & F.col("fetch_time").isNotNull()
                         & F.col("actual_f").isNotNull())
    neg = -F.col("actual_f")
    return rows.groupBy(*SITE, "time_actual").agg(
        F.count_distinct("fetch_time").alias("n_fetches"),
        F.min_by("actual_f", F.struct("fetch_time", neg)).alias("first_f"),
        F.max_by("actual_f", F.struct("fetch_time", "actual_f")).alias("last_f"),
        (F.max("actual_f") - F.min("actual_f")).alias("spread_f"),
    ).where(F.col("n_fetches") >= 2)


# --------------------------------------------------------------------- wind

# Wind-speed unit labels of the service and their factor to miles per hour.
WIND_TO_MPH = {"mp/h": 1.0, "mph": 1.0, "km/h": 0.621371, "m/s": 2.236936, "kn": 1.150779}


def wind_hours(parsed: DataFrame) -> DataFrame:
    """Past-day hours (slots 0-23) of payloads carrying a wind series.

    ``parsed`` is ``parse_payloads``-like output that also holds the wind
    array (``hourly_wind_array``), the wind unit, the zone validity and
    the fingerprint.  Returns fetch, site, local label date, UTC hour, temperature
    in F and wind speed in mph (NULL when the unit is unknown).
    """
    with_wind = parsed.where(F.col("hourly_wind_array").isNotNull())
    hours = unnest_paired(
        with_wind,
        [("hourly_time_array", "label", "_label_next"),
         ("hourly_temperature_array", "temp", "_temp_next"),
         ("hourly_wind_array", "wind", "_wind_next")],
        keep=["fetch_time", "fetch_fingerprint", *SITE, "timezone", "hourly_units_temperature_2m",
              "hourly_units_wind_speed_10m"],
        length=24, shift=24)
    mph = F.lit(None).cast("double")
    for label, factor in WIND_TO_MPH.items():
        mph = F.when(F.col("hourly_units_wind_speed_10m") == label, F.lit(factor)).otherwise(mph)
    local = parse_label(F.col("label"))
    return hours.select(
        "fetch_time", "fetch_fingerprint", *SITE, "timezone",
        F.to_date(local).alias("local_date"),
        local_to_utc(local, F.col("timezone"), zone_is_valid(F.col("timezone"))).alias("utc_time"),
        to_fahrenheit(cast_double(F.col("temp")), F.col("hourly_units_temperature_2m"))
        .alias("temp_f"),
        cast_double(F.col("wind")).alias("wind"),
        (cast_double(F.col("wind")) * mph).alias("wind_mph"),
    )


def temperature_wind_correlation(hours: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per site, Pearson correlation of hourly temperature (F) and wind speed."""
    pairs = hours.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & F.col("temp_f").isNotNull() & F.col("wind").isNotNull())
    t, w = F.col("temp_f"), F.col("wind")
    stats = pairs.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop(t, w).alias("_cov"), F.var_pop(t).alias("_vt"), F.var_pop(w).alias("_vw"))
    corr = F.when((F.col("pairs") >= min_pairs) & (F.col("_vt") > 0) & (F.col("_vw") > 0),
                  F.col("_cov") / F.sqrt(F.col("_vt") * F.col("_vw")))
    return stats.select(*SITE, "pairs", corr.alias("correlation"))


# Risk thresholds, after US National Weather Service practice.  Danger: wind
# chill at or below 0 F, sustained wind of 40 mph or more, or 95 F and more
# in still air (wind under 5 mph).  Caution: wind chill at or below freezing
# with wind of 10 mph or more, or 90 F and more.
WIND_CHILL_DANGER_F = 0.0
HIGH_WIND_MPH = 40.0
HEAT_F = 95.0
STILL_AIR_MPH = 5.0
FREEZING_F = 32.0
BREEZE_MPH = 10.0
WARM_F = 90.0


def wind_chill_f(temp_f, wind_mph):
    """NWS wind chill; defined for temperatures <= 50 F and wind >= 3 mph."""
    v = F.pow(wind_mph, 0.16)
    chill = F.lit(35.74) + 0.6215 * temp_f - 35.75 * v + 0.4275 * temp_f * v
    return F.when((temp_f <= 50) & (wind_mph >= 3), chill).otherwise(temp_f)


def wind_risk_days(hours: DataFrame) -> DataFrame:
    """Site-days of operational risk from combined temperature and wind.

    Hours of one site and local day (temperature and wind of the newest fetch
    that reported the UTC hour) are reduced to the day's lowest wind chill, strongest wind and
    hottest still-air hour; a day is flagged when any threshold is crossed.
    """
    known = hours.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & F.col("local_date").isNotNull() & F.col("utc_time").isNotNull())
    per_hour = known.groupBy(*SITE, "local_date", "utc_time").agg(
        F.max_by(F.struct("temp_f", "wind_mph"), F.struct("fetch_time", "fetch_fingerprint")).alias("newest")
    ).select(*SITE, "local_date", "utc_time", "newest.*")
    chill = wind_chill_f(F.col("temp_f"), F.col("wind_mph"))
    day = per_hour.groupBy(*SITE, F.col("local_date").alias("reading_date")).agg(
        F.min(chill).alias("min_wind_chill_f"),
        F.max("wind_mph").alias("max_wind_mph"),
        F.max("temp_f").alias("max_temp_f"),
        F.max(F.when(F.col("wind_mph") < STILL_AIR_MPH, F.col("temp_f"))).alias("max_still_f"),
        F.min(F.when(F.col("wind_mph") >= BREEZE_MPH, chill)).alias("_breezy_chill"),
        F.count(F.lit(1)).alias("hours"),
    )
    danger = [
        ("wind_chill", F.col("min_wind_chill_f") <= WIND_CHILL_DANGER_F),
        ("high_wind", F.col("max_wind_mph") >= HIGH_WIND_MPH),
        ("still_heat", F.col("max_still_f") >= HEAT_F),
    ]
    caution = [
        ("freezing_wind", F.col("_breezy_chill") <= FREEZING_F),
        ("heat", F.col("max_temp_f") >= WARM_F),
    ]
    flags = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in danger + caution]))
    any_danger = F.lit(False)
    for _, c in danger:
        any_danger = any_danger | F.coalesce(c, F.lit(False))
    level = F.when(any_danger, F.lit("danger")).otherwise(F.lit("caution"))
    return (day.withColumn("risks", flags).where(F.size("risks") > 0)
            .withColumn("risk_level", level)
            .drop("_breezy_chill"))


# ------------------------------------------------------------- unit history

def site_unit_periods(parsed: DataFrame) -> DataFrame:
    """Maximal runs of payloads in one temperature unit, per site.

    ``parsed`` holds distinct payloads with site fields, ``fetch_time`` and
    the hour labels.  A busy site's payloads are split by local day for the
    ordering window; runs crossing days are stitched by ``segment_ordered``.
    """
    rows = parsed.select(
        *SITE, "fetch_time", F.col("hourly_units_temperature_2m").alias("unit"),
        F.to_date(parse_label(F.get(F.col("hourly_time_array"), 0))).alias("local_date"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & F.col("unit").isNotNull() & F.col("local_date").isNotNull()
            & F.col("fetch_time").isNotNull())
    segmented = segment_ordered(
        rows, SITE, F.col("local_date"), ["local_date", "fetch_time", "unit"], ["unit"],
        lambda prev, cur: prev["unit"] != cur["unit"])
    return segmented.groupBy(*SITE, "_segment").agg(
        F.min("local_date").alias("period_start"),
        F.max("local_date").alias("period_end"),
        F.first("unit").alias("unit"),
        F.count(F.lit(1)).alias("payloads"),
    ).drop("_segment")


def late_fetch_report(parsed: DataFrame) -> DataFrame:
    """How many days after its first label's date each payload was fetched."""
    first_day = F.to_date(parse_label(F.get(F.col("hourly_time_array"), 0)))
    rows = parsed.select("insertion_source", F.datediff(F.to_date("fetch_time"), first_day)
                         .alias("lag_days")).where(F.col("lag_days").isNotNull())
    return rows.groupBy("insertion_source", F.col("lag_days").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("payloads"))


def site_month_profiles(days: DataFrame) -> DataFrame:
    """Per site, its twelve calendar-month mean temperatures (F)."""
    monthly = days.where(F.col("avg_f").isNotNull()).groupBy(
        *SITE, F.month("reading_date").alias("m")).agg(F.avg("avg_f").alias("mean_f"))
    return monthly.groupBy(*SITE).pivot("m", list(range(1, 13))).agg(F.first("mean_f"))

