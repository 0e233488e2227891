"""Unit periods, revisions, gap fill and sketch error bounds on real tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratus.functions.times import parse_label
from stratus.plans import approx, forecasts, staging
from stratus.sources.raw import read_raw

SITE = ["latitude", "longitude"]


@pytest.fixture(scope="module")
def parsed_distinct(spark, odd_tables):
    raw = forecasts.distinct_raw(read_raw(spark, odd_tables))
    return staging.parse_payloads(raw, carry=("fetch_fingerprint",)).dropDuplicates(
        ["fetch_fingerprint"])


def test_site_unit_periods_match_brute_force(parsed_distinct):
    rows = parsed_distinct.select(
        *SITE, "fetch_time", F.col("hourly_units_temperature_2m").alias("unit"),
        F.to_date(parse_label(F.get(F.col("hourly_time_array"), 0))).alias("d")).collect()
    by_site = {}
    for r in rows:
        if None in (r.latitude, r.longitude, r.unit, r.d, r.fetch_time):
            continue
        by_site.setdefault((r.latitude, r.longitude), []).append((r.d, r.fetch_time, r.unit))
    want = []
    for (lat, lon), items in by_site.items():
        items.sort()
        start = 0
        for i in range(1, len(items) + 1):
            if i == len(items) or items[i][2] != items[start][2]:
                want.append((lat, lon, items[start][0], items[i - 1][0], items[start][2], i - start))
                start = i
    got = [(r.latitude, r.longitude, r.period_start, r.period_end, r.unit, r.payloads)
           for r in forecasts.site_unit_periods(parsed_distinct).collect()]
    assert sorted(got) == sorted(want)


def test_forecast_revisions_match_brute_force(spark, odd_tables):
    stage_f = forecasts.staged_f(staging.stage_hourly(read_raw(spark, odd_tables)))
    rows = stage_f.select(*SITE, "time_actual", "fetch_time", "actual_f").collect()
    groups = {}
    for r in rows:
        if None in (r.latitude, r.longitude, r.time_actual, r.fetch_time, r.actual_f):
            continue
        groups.setdefault((r.latitude, r.longitude, r.time_actual), []).append(
            (r.fetch_time, r.actual_f))
    want = {}
    for k, items in groups.items():
        fetches = {t for t, _ in items}
        if len(fetches) < 2:
            continue
        first_t, last_t = min(fetches), max(fetches)
        first = max(v for t, v in items if t == first_t)
        last = max(v for t, v in items if t == last_t)
        vals = [v for _, v in items]
        want[k] = (len(fetches), first, last, max(vals) - min(vals))
    got = {(r.latitude, r.longitude, r.time_actual): (r.n_fetches, r.first_f, r.last_f, r.spread_f)
           for r in forecasts.forecast_revisions(stage_f).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[k][1:], want[k][1:]))


def test_distinct_site_estimates_within_bounds(spark, medium_tables):
    parsed = staging.parse_payloads(read_raw(spark, medium_tables))
    est = {r.fetch_date: (r.sites_estimate, r.payloads)
           for r in approx.approx_distinct_locations(parsed).collect()}
    exact = parsed.where(F.col("fetch_time").isNotNull()).groupBy(
        F.to_date("fetch_time").alias("d")).agg(
        F.count_distinct(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                                F.struct(*SITE))).alias("n"), F.count(F.lit(1)).alias("rows"))
    for r in exact.collect():
        e, rows = est[r.d]
        assert rows == r.rows
        if r.n <= 100:
            assert e == r.n
        else:
            assert abs(e - r.n) <= 0.1 * r.n


def test_heavy_sites_at_a_small_share(spark):
    rows = spark.range(8000).select(F.lit(dt.datetime(2024, 5, 2)).alias("fetch_time"),
                                    (F.col("id") % 80).cast("double").alias("latitude"), F.lit(1.0).alias("longitude"))
    found = approx.approx_heavy_sites(rows, share=0.01).collect()
    assert sorted((r.latitude, r.fetches_estimate) for r in found) == [(float(site), 100) for site in range(80)]
