"""Raw payloads to typed hourly staging rows.

Staging is never stored: it is a lazy DataFrame (optionally exposed as a
temporary view) that the dimension and fact builds read.  Nothing here
shuffles; every step is a per-row projection or generator, so staging runs
at scan speed on any number of executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.payload import (
    PAYLOAD_SCHEMA, computed_once, normalized_json, parse_payload, payload_form, site_columns,
)
from stratus.functions.times import (
    local_date_of, local_to_utc, parse_label, zone_is_valid,
)
from stratus.operators.unnest import unnest_paired

RAW_COLUMNS = ["fetch_time", "raw_json_response", "insertion_source"]

SITE_COLUMNS = [
    "latitude", "longitude", "generationtime_ms", "utc_offset_seconds", "timezone",
    "timezone_abbreviation", "elevation", "hourly_units_time",
    "hourly_units_temperature_2m", "hourly_units_precipitation_probability",
]
LOCATION_COLUMNS = ["latitude", "longitude", "elevation", "timezone", "timezone_abbreviation"]
UNIT_COLUMNS = [
    "hourly_units_time", "hourly_units_temperature_2m", "hourly_units_precipitation_probability",
]
STAGE_COLUMNS = (
    ["fetch_time", "insertion_source"] + SITE_COLUMNS
    + ["local_date", "hourly_time", "time_actual", "time_forecast",
       "temperature_2m_actual", "temperature_2m_forecast",
       "precipitation_probability_actual", "precipitation_probability_forecast"]
)

# Past-day slots 0-23 pair with the same hour of the forecast day, 24 later.
SLOTS_PER_DAY = 24


def parse_payloads(raw: DataFrame, carry=(), extra_series: bool = False) -> DataFrame:
    """One row per raw row: typed site fields and the three hourly arrays as text.

    Repeated rows are kept.  NULL, empty, unparseable or non-object payloads
    give NULL in every parsed column.  ``carry`` names raw columns to pass
    through; ``extra_series`` adds the optional wind series and its unit.

    Payloads come out of a generator, as Spark would otherwise parse each one anew
    for every filter on a parsed column.
    """
    p = {field: F.col(f"_{field}") for field in PAYLOAD_SCHEMA.names}
    extra = []
    if extra_series:
        extra = [p["hourly"]["wind_speed_10m"].alias("hourly_wind_array"),
                 p["hourly_units"]["wind_speed_10m"].alias("hourly_units_wind_speed_10m")]
    return (
        raw.select("fetch_time", "insertion_source", *carry,
                   F.inline(F.array(parse_payload(F.col("raw_json_response")))).alias(*[f"_{field}" for field in PAYLOAD_SCHEMA.names]))
        .select(
            "fetch_time", "insertion_source", *site_columns(p),
            p["hourly"]["time"].alias("hourly_time_array"),
            p["hourly"]["temperature_2m"].alias("hourly_temperature_array"),
            p["hourly"]["precipitation_probability"].alias("hourly_precipitation_array"),
            *extra, *carry,
        )
    )

def normalize_payload_text(raw: DataFrame) -> DataFrame:
    """Rewrite Python-literal payloads as JSON; JSON and junk pass unchanged."""
    text = F.col("raw_json_response")
    return raw.withColumn("form", payload_form(text)).select(
        "fetch_time",
        normalized_json(text, F.col("form")).alias("raw_json_response"),
        "insertion_source",
        "form",
    )


def unnest_payload_hours(parsed: DataFrame, length: int = SLOTS_PER_DAY,
                         shift: int = SLOTS_PER_DAY, keep=None) -> DataFrame:
    """Paired hourly slots of parsed payloads, as text (``idx`` 0..length-1)."""
    keep = list(keep) if keep is not None else ["fetch_time", "insertion_source"]
    return unnest_paired(
        parsed,
        [("hourly_time_array", "time_actual", "time_forecast"),
         ("hourly_temperature_array", "temperature_actual", "temperature_forecast"),
         ("hourly_precipitation_array", "precipitation_actual", "precipitation_forecast")],
        keep=keep, length=length, shift=shift,
    )


def stage_parsed(parsed: DataFrame, carry=()) -> DataFrame:
    """Typed staging rows from ``parse_payloads`` output.

    Each parsed row gives exactly 24 rows.  ``local_date`` is the date of the
    actual label; ``time_actual`` (= ``hourly_time``) and ``time_forecast``
    are the labels' UTC instants in the payload's zone.  An unknown zone or a
    bad label gives NULL.  ``utc_offset_seconds`` is carried, not used.

    ``_zone_ok`` is computed once per payload rather than once per hour;
    ``carry`` names parsed columns to keep on every hour row.
    """
    with_zone = parsed.withColumn("_zone_ok", zone_is_valid(F.col("timezone")))
    hours = unnest_payload_hours(
        with_zone, keep=["fetch_time", "insertion_source", *SITE_COLUMNS, "_zone_ok", *carry])
    zone, ok = F.col("timezone"), F.col("_zone_ok")
    local_actual = parse_label(F.col("time_actual"))
    local_forecast = parse_label(F.col("time_forecast"))
    return hours.select(
        "fetch_time", "insertion_source", *SITE_COLUMNS,
        F.to_date(local_actual).alias("local_date"),
        local_to_utc(local_actual, zone, ok).alias("hourly_time"),
        local_to_utc(local_actual, zone, ok).alias("time_actual"),
        local_to_utc(local_forecast, zone, ok).alias("time_forecast"),
        F.col("temperature_actual").try_cast("double").alias("temperature_2m_actual"),
        F.col("temperature_forecast").try_cast("double").alias("temperature_2m_forecast"),
        F.col("precipitation_actual").try_cast("bigint").alias("precipitation_probability_actual"),
        F.col("precipitation_forecast").try_cast("bigint").alias(
            "precipitation_probability_forecast"),
        ok.alias("_zone_ok"),
        *carry,
    )


def typed_hours(parsed: DataFrame) -> DataFrame:
    """Parsed payloads with their staging rows as one array, ``hours``.

    Each payload stays one row.  The structs in the array are ordered by hour, then as
    fetches of that hour are ranked.
    """
    zone, ok = F.col("timezone"), F.col("_zone_ok")

    def labels(i: Column) -> Column:
        return F.struct(i.alias("i"), parse_label(F.get("hourly_time_array", i)).alias("actual"),
                        parse_label(F.get("hourly_time_array", i + SLOTS_PER_DAY)).alias("forecast"))

    def typed(slot: Column) -> Column:
        def cell(name: str, shift: int, kind: str) -> Column:
            return F.get(f"hourly_{name}_array", slot["i"] + shift).try_cast(kind)
        return F.struct(
            local_to_utc(slot["actual"], zone, ok).alias("hourly_time"), F.col("fetch_time"),
            local_to_utc(slot["forecast"], zone, ok).alias("time_forecast"),
            cell("temperature", 0, "double").alias("temperature_2m_actual"),
            cell("temperature", SLOTS_PER_DAY, "double").alias("temperature_2m_forecast"),
            cell("precipitation", 0, "bigint").alias("precipitation_probability_actual"),
            cell("precipitation", SLOTS_PER_DAY, "bigint").alias("precipitation_probability_forecast"),
            F.to_date(slot["actual"]).alias("local_date"))

    slots = F.transform(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)), labels)
    return parsed.withColumn("_zone_ok", zone_is_valid(zone)).select(
        "fetch_time", "insertion_source", *SITE_COLUMNS, F.transform(slots, typed).alias("hours"))


def labelled_since(parsed: DataFrame, first: dt.date) -> DataFrame:
    """Parsed payloads that may hold readings of local dates from ``first`` on.

    Labels sort as text like their times, so none is converted here.  An hour that a
    clock change leaves out is read as a later one, at most a day after its label.
    """
    earliest = F.lit((first - dt.timedelta(days=1)).isoformat())
    return parsed.where(F.exists(F.slice("hourly_time_array", 1, SLOTS_PER_DAY), lambda label: label >= earliest))


def payload_days(parsed: DataFrame) -> DataFrame:
    """``typed_hours`` with a row for each local date of a payload, most often one."""
    return typed_hours(parsed).select("*", F.explode(F.array_distinct("hours.local_date")).alias("local_date")).withColumn(
        "hours", F.filter("hours", lambda h: h["local_date"].eqNullSafe(F.col("local_date"))))


def hour_rows(days: DataFrame) -> DataFrame:
    """Staging rows of ``payload_days``."""
    hours = F.inline("hours").alias(
        "hourly_time", "_fetch_time", "time_forecast", "temperature_2m_actual", "temperature_2m_forecast",
        "precipitation_probability_actual", "precipitation_probability_forecast", "_local_date")
    return days.select("fetch_time", "insertion_source", *SITE_COLUMNS, "local_date", hours).withColumn(
        "time_actual", F.col("hourly_time")).select(*STAGE_COLUMNS)


def stage_hourly(raw: DataFrame) -> DataFrame:
    """Flatten every raw payload into 24 typed hourly rows (no deduplication)."""
    return stage_parsed(parse_payloads(raw)).select(*STAGE_COLUMNS)


def publish_staging(raw: DataFrame, view_name: str = "stg_forecast_hourly") -> DataFrame:
    """Expose staging as a temporary view without storing it."""
    staged = stage_hourly(raw)
    staged.createOrReplaceTempView(view_name)
    return staged


def distinct_hours(parsed: DataFrame) -> DataFrame:
    """Zones and UTC instants of all staging rows, for the date dimension.

    They follow from a payload's zone and labels, which sites of a zone share, so each
    such list of labels is converted once rather than for every payload.
    """
    labels = parsed.select("timezone", "hourly_time_array").distinct().withColumn("_zone_ok", zone_is_valid(F.col("timezone")))
    hours = unnest_paired(labels, [("hourly_time_array", "time_actual", "time_forecast")], keep=["timezone", "_zone_ok"],
                          length=SLOTS_PER_DAY, shift=SLOTS_PER_DAY)
    return hours.select("timezone", "_zone_ok", *[
        local_to_utc(parse_label(F.col(c)), F.col("timezone"), F.col("_zone_ok")).alias(c) for c in ("time_actual", "time_forecast")])


def localize_times(parsed: DataFrame) -> DataFrame:
    """Distinct (timezone, label) pairs of payload hour labels, localized.

    ``local_date`` is the label's date in any zone, known or not;
    ``utc_time`` is the label's wall time in the zone as a UTC instant and
    ``roundtrip_date`` its date back in the zone.  The distinct is taken
    before converting, so each pair is converted once.
    """
    labels = (
        parsed.select("timezone", F.explode("hourly_time_array").alias("label"))
        .distinct()
    )
    zone, ok = F.col("timezone"), zone_is_valid(F.col("timezone"))
    local = parse_label(F.col("label"))
    utc = local_to_utc(local, zone, ok)
    return labels.select(
        "timezone", "label",
        F.to_date(local).alias("local_date"),
        utc.alias("utc_time"),
        local_date_of(utc, zone, ok).alias("roundtrip_date"),
    )


def date_pair(actual: Column, forecast: Column, zone: Column, zone_ok: Column) -> Column:
    """Local dates of two UTC instants as one value, NULL if one of them has none."""
    def complete(pair: Column) -> Column:
        return F.when(pair["date_actual"].isNotNull() & pair["date_forecast"].isNotNull(), pair)
    return computed_once(F.struct(local_date_of(actual, zone, zone_ok).alias("date_actual"),
                                  local_date_of(forecast, zone, zone_ok).alias("date_forecast")), complete)


def with_local_dates(stage: DataFrame) -> DataFrame:
    """Add ``date_actual``/``date_forecast``: local dates of the UTC instants."""
    zone = F.col("timezone")
    ok = F.col("_zone_ok") if "_zone_ok" in stage.columns else zone_is_valid(zone)
    return stage.withColumns({
        "date_actual": local_date_of(F.col("time_actual"), zone, ok),
        "date_forecast": local_date_of(F.col("time_forecast"), zone, ok),
    })
