"""Coverage, backfill requests, demand outlook, forecast skill and unit impact in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stratus import jobs
from stratus.plans import coverage, forecasts, staging
from stratus.sources.raw import read_raw

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def parsed_rows(spark, odd_tables):
    return staging.parse_payloads(read_raw(spark, odd_tables)).where("latitude IS NOT NULL AND longitude IS NOT NULL").collect()


def label_time(label):
    try:
        return dt.datetime.strptime(label or "", "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_site_hours_add_up(spark, odd_tables, parsed_rows):
    labelled, read = defaultdict(set), defaultdict(set)
    for r in parsed_rows:
        temperatures = (r.hourly_temperature_array or []) + [None] * 24
        for label, value in zip((r.hourly_time_array or [])[:24], temperatures):
            if time := label_time(label):
                labelled[r.latitude, r.longitude, time.date()].add(time.hour)
                if number(value) is not None:
                    read[r.latitude, r.longitude, time.date()].add(time.hour)
    expected = {}
    for site in {k[:2] for k in labelled}:
        dates = [k[2] for k in labelled if k[:2] == site]
        for i in range((max(dates) - min(dates)).days + 1):
            key = (*site, min(dates) + i * DAY)
            expected[key] = (24, len(read[key]), len(labelled[key]) - len(read[key]), 24 - len(labelled[key]))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.site_daily_coverage_job(spark, odd_tables).collect()} == expected


def test_coverage_parses_each_payload_once(spark, odd_tables):
    plan = jobs.site_daily_coverage_job(spark, odd_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_backfill_requests_read_the_payloads_once(spark, odd_tables, monkeypatch):
    reads = []
    monkeypatch.setattr(jobs, "read_raw", lambda *args: reads.append(args) or read_raw(*args))
    assert jobs.backfill_requests_job(spark, odd_tables).count() > 0
    assert len(reads) == 1


def test_backfill_asks_for_every_hole(spark):
    site = "site_id long, latitude double, longitude double, timezone string, temperature_unit string, " \
           "hourly_variables array<string>, active boolean, added_at timestamp_ntz"
    added = dt.datetime(2024, 5, 1, 13)
    rows = [(1, 1.0, 2.0), (2, 1.0, 2.0), (3, 5.0, 5.0), (4, 91.0, 0.0)]
    sites = spark.createDataFrame([(*r, None, "celsius", ["t"], True, added) for r in rows]
                                  + [(5, 1.0, 2.0, None, None, None, False, added),
                                     (6, 1.0, 2.0, None, None, None, True, dt.datetime(2024, 5, 10))], site)
    matches = spark.createDataFrame([(i, 1.1, 2.1, 0.5) for i in (1, 2, 5, 6)] + [(3, None, None, None)],
                                    "site_id long, matched_latitude double, matched_longitude double, distance_km double")
    days = [dt.date(2024, 4, 30), dt.date(2024, 5, 2), dt.date(2024, 5, 2), dt.date(2024, 5, 9), None]
    stage = spark.createDataFrame([(1.1, 2.1, d) for d in days], "latitude double, longitude double, local_date date")
    found = coverage.backfill_requests(sites, matches, stage, "2024-05-10").collect()
    holes = [(1, 1, 1), (1, 3, 8), (2, 1, 1), (2, 3, 8), (3, 1, 9)]
    assert sorted((r.site_id, r.start_date.day, r.end_date.day) for r in found) == holes
    assert all(r.days == (r.end_date - r.start_date).days + 1 and r.temperature_unit == "celsius" for r in found)


def test_outlook_ignores_hindsight(spark):
    schema = "latitude double, longitude double, timezone string, fetch_time timestamp_ntz, " \
             "time_forecast timestamp_ntz, forecast_f double"
    noon = dt.datetime(2024, 5, 8, 12)
    rows = [(noon - DAY, 70.0), (noon - 12 * HOUR, 60.0), (noon - 12 * HOUR, 62.0), (noon + 2 * DAY, 10.0)]
    stage = spark.createDataFrame([(1.0, 2.0, "America/New_York", f, noon, v) for f, v in rows]
                                  + [(3.0, 4.0, "UTC", noon, noon, 50.0), (3.0, 4.0, "Nowhere/Lost", noon, noon, 1.0)], schema)
    days = spark.createDataFrame([(1.0, 2.0, noon.date() - i * DAY, v) for i, v in ((0, 99.0), (1, 40.0), (7, 50.0), (8, 0.0))]
                                 + [(1.0, 2.0, noon.date() - 2 * DAY, None)],
                                 "latitude double, longitude double, reading_date date, avg_f double")
    found = {r.latitude: tuple(r)[2:] for r in forecasts.demand_outlook(stage, days).collect()}
    assert found == {1.0: (noon.date(), 61.0, 45.0, 2, 16.0), 3.0: (noon.date(), 50.0, None, 0, None)}


def test_skill_by_lead_hour(spark):
    at = dt.datetime(2024, 5, 8, 12)
    rows = [(at - 2 * HOUR, 60.0), (at - HOUR - dt.timedelta(microseconds=1), 64.0), (at - HOUR, 61.0), (at, 0.0)]
    pairs = spark.createDataFrame([(1.0, 2.0, at, f, v, 61.0) for f, v in rows],
                                  "latitude double, longitude double, time_actual timestamp_ntz, "
                                  "fetch_time timestamp_ntz, forecast_f double, actual_f double")
    found = sorted(tuple(r)[2:] for r in forecasts.forecast_skill_by_lead(pairs).collect())
    assert found == [(1, 1, 0.0, 0.0, 0.0), (2, 2, 1.0, 2.0, pytest.approx(5 ** 0.5))]
