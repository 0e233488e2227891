"""Site-level analyses against pandas versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratus.plans import analytics, forecasts, models, staging
from stratus.sources.raw import read_raw

SITE = ["latitude", "longitude"]


def _to_f(v, unit):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v if unit == "°F" else (v * 9.0 / 5.0 + 32.0 if unit == "°C" else None)


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and \
            (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _records(df, cols):
    return sorted((tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in row)
                   for row in df[cols].itertuples(index=False)), key=repr)


def _assert_same(got_rows, want_rows):
    assert len(got_rows) == len(want_rows)
    bad = [(g, w) for g, w in zip(got_rows, want_rows)
           if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad[:3]


def test_forecast_pairs_and_accuracy(spark, odd_tables):
    raw = forecasts.distinct_raw(read_raw(spark, odd_tables))
    parsed = staging.parse_payloads(raw, carry=("fetch_fingerprint",)).dropDuplicates(
        ["fetch_fingerprint"])
    stage_f = forecasts.staged_f(staging.stage_parsed(parsed))
    rows = stage_f.select("latitude", "longitude", "time_actual", "time_forecast", "fetch_time",
                          "actual_f", "forecast_f").toPandas()
    actual = {}
    for r in rows.itertuples():
        if pd.isna(r.actual_f) or pd.isna(r.latitude) or pd.isna(r.longitude) \
                or r.time_actual is None or pd.isna(r.time_actual):
            continue
        k = (r.latitude, r.longitude, r.time_actual)
        cand = (r.fetch_time, r.actual_f)
        if k not in actual or cand > actual[k]:
            actual[k] = cand
    per_site = {}
    for r in rows.itertuples():
        if pd.isna(r.forecast_f) or pd.isna(r.latitude) or pd.isna(r.longitude) \
                or r.time_forecast is None or pd.isna(r.time_forecast):
            continue
        a = actual.get((r.latitude, r.longitude, r.time_forecast))
        if a is not None:
            per_site.setdefault((r.latitude, r.longitude), []).append(r.forecast_f - a[1])
    want = [(lat, lon, len(e), sum(e) / len(e), sum(map(abs, e)) / len(e),
             math.sqrt(sum(x * x for x in e) / len(e))) for (lat, lon), e in per_site.items()]
    got = forecasts.forecast_accuracy(forecasts.forecast_pairs(stage_f)).toPandas()
    _assert_same(_records(got, ["latitude", "longitude", "pairs", "bias_f", "mae_f", "rmse_f"]),
                 sorted(want, key=repr))


def test_wind_risk_flags(spark):
    # Made-up hours: one cold windy day, one hot still day, one mild day.
    t = dt.datetime(2024, 1, 5, 12)
    rows = [("f", 1.0, 2.0, "UTC", dt.date(2024, 1, 5), t + dt.timedelta(hours=h), -10.0, 5.0,
             15.0) for h in range(3)]
    rows += [("f", 1.0, 2.0, "UTC", dt.date(2024, 7, 5), dt.datetime(2024, 7, 5, 12), 97.0, 1.0,
              2.0)]
    rows += [("f", 1.0, 2.0, "UTC", dt.date(2024, 5, 5), dt.datetime(2024, 5, 5, 12), 60.0, 3.0,
              3.0)]
    hours = spark.createDataFrame(rows, "fetch_fingerprint string, latitude double, "
                                        "longitude double, timezone string, local_date date, "
                                        "utc_time timestamp_ntz, temp_f double, wind double, "
                                        "wind_mph double").withColumn("fetch_time", F.col("utc_time"))
    got = {r.reading_date: (r.risk_level, r.risks)
           for r in forecasts.wind_risk_days(hours).collect()}
    assert got[dt.date(2024, 1, 5)] == ("danger", ["wind_chill", "freezing_wind"])
    assert got[dt.date(2024, 7, 5)] == ("danger", ["still_heat", "heat"])
    assert dt.date(2024, 5, 5) not in got


def test_wind_risk_takes_both_values_from_the_newest_fetch(spark):
    # Made-up fetches of one hour that disagree: cold and calm, then mild and windy.
    hour = dt.datetime(2024, 1, 5, 12)
    rows = [(hour + dt.timedelta(hours=1), "b", 1.0, 2.0, hour.date(), hour, 5.0, 2.0),
            (hour + dt.timedelta(hours=2), "a", 1.0, 2.0, hour.date(), hour, 30.0, 20.0)]
    hours = spark.createDataFrame(rows, "fetch_time timestamp_ntz, fetch_fingerprint string, latitude double, "
                                        "longitude double, local_date date, utc_time timestamp_ntz, "
                                        "temp_f double, wind_mph double")
    (day,) = forecasts.wind_risk_days(hours).collect()
    chill = 35.74 + 0.6215 * 30 - 35.75 * 20 ** 0.16 + 0.4275 * 30 * 20 ** 0.16
    assert (day.risk_level, day.risks, day.max_temp_f, day.hours) == ("caution", ["freezing_wind"], 30.0, 1)
    assert math.isclose(day.min_wind_chill_f, chill)


def test_forecast_highs_use_no_fetch_made_after_the_day(spark):
    # Made-up fetches for 6 January: in time, in time only at the site, and two too late.
    day = dt.date(2024, 1, 5)
    rows = [(dt.datetime(2024, 1, 6, 3), 1.0, "UTC", day, 50.0), (dt.datetime(2024, 1, 7, 0), 1.0, "UTC", day, 60.0),
            (dt.datetime(2024, 1, 7, 4), 2.0, "America/New_York", day, 70.0),
            (dt.datetime(2024, 1, 7, 5), 2.0, "America/New_York", day, 80.0)]
    stage = spark.createDataFrame(rows, "fetch_time timestamp_ntz, latitude double, timezone string, "
                                        "local_date date, forecast_f double").withColumn("longitude", F.lit(0.0))
    got = {r.latitude: (r.target_date, r.forecast_max_f) for r in models.forecast_daily_highs(stage).collect()}
    assert got == {1.0: (dt.date(2024, 1, 6), 50.0), 2.0: (dt.date(2024, 1, 6), 70.0)}


def test_mixed_units_and_anomalies_on_built_rows(spark):
    # Made-up fact rows: one location-day mixing units, one in a single unit.
    t = dt.datetime(2024, 2, 1, 10)
    rows = [("a", "d1", "u1", 10.0, "°C"), ("a", "d1", "u2", 50.0, "°F"),
            ("a", "d1", "u2", None, "°F"), ("b", "d1", "u2", 40.0, "°F"),
            (None, "d1", "u1", 3.0, "°C"), (None, "d1", "u2", 4.0, "°F")]
    fact = spark.createDataFrame([(loc, date, u, t, v, lab) for loc, date, u, v, lab in rows],
                                 "location_sk string, date_sk string, units_sk string, "
                                 "hourly_time timestamp_ntz, temperature_2m_actual double, "
                                 "hourly_units_temperature_2m string")
    got = {(r.location_sk, r.date_sk): (r.units, r.readings)
           for r in analytics.mixed_units_days(fact).collect()}
    assert got == {("a", "d1"): (["°C", "°F"], 2), (None, "d1"): (["°C", "°F"], 2)}

    # A month of calm days and one extreme day at a site.
    days_rows = [(1.0, 2.0, dt.date(2024, 3, d), 50.0 + (d % 3), None, None, None, 24)
                 for d in range(1, 31)]
    days_rows.append((1.0, 2.0, dt.date(2024, 3, 31), 120.0, None, None, None, 24))
    days = spark.createDataFrame(days_rows, "latitude double, longitude double, "
                                            "reading_date date, avg_f double, max_f double, "
                                            "min_f double, avg_precipitation_chance double, "
                                            "readings bigint")
    found = analytics.temperature_anomalies(days).collect()
    assert [r.reading_date for r in found] == [dt.date(2024, 3, 31)]
    vals = [r[3] for r in days_rows]
    mean = sum(vals) / len(vals)
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
    assert math.isclose(found[0].score, (120.0 - mean) / sd)


@pytest.mark.parametrize("sites", [1, 3, 8])
def test_every_site_gets_a_climate_cluster(spark, sites):
    rows = [(float(site), 1.0, dt.date(2024, month, 1), 50.0 + 10 * site + month)
            for site in range(sites) for month in range(1, 13 if site % 2 else 2)]
    found = models.site_climate_clusters(spark.createDataFrame(rows, [*SITE, "reading_date", "avg_f"])).collect()
    assert {r.latitude: r.months_observed for r in found} == {float(s): 12 if s % 2 else 1 for s in range(sites)}
    assert len({r.cluster for r in found}) == min(sites, 5)
