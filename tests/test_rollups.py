"""More site and key roll-ups against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratus.plans import forecasts, staging
from stratus.sources.raw import read_raw
from tests import plain_python as pp

SITE = ["latitude", "longitude"]


@pytest.fixture(scope="module")
def raw_rows(spark, odd_tables):
    raw = read_raw(spark, odd_tables)
    return raw, [(r.fetch_time, r.raw_json_response, r.insertion_source) for r in raw.collect()]


def test_late_fetch_report(spark, raw_rows):
    raw, rows = raw_rows
    want = {}
    for key in {r for r in rows}:
        fetch_time, text, source = key
        p = pp.parse_payload(text) or {}
        hourly = p.get("hourly") if isinstance(p.get("hourly"), dict) else {}
        times = hourly.get("time")
        label = pp.parse_label(pp._get(times, 0))
        if label is None or fetch_time is None:
            continue
        lag = (fetch_time.date() - label.date()).days
        want[(source, lag)] = want.get((source, lag), 0) + 1
    parsed = staging.parse_payloads(forecasts.distinct_raw(raw), carry=("fetch_fingerprint",))
    got = {(r.insertion_source, r.lag_days): r.payloads for r in forecasts.late_fetch_report(
        parsed.dropDuplicates(["fetch_fingerprint"]).where(F.col("fetch_time").isNotNull()))
        .collect()}
    assert got == want


def test_bias_correction_matches_least_squares(spark, raw_rows):
    raw, _ = raw_rows
    parsed = staging.parse_payloads(forecasts.distinct_raw(raw), carry=("fetch_fingerprint",))
    stage_f = forecasts.staged_f(staging.stage_parsed(parsed.dropDuplicates(["fetch_fingerprint"])))
    pairs = forecasts.forecast_pairs(stage_f)
    by_site = {}
    for r in pairs.collect():
        by_site.setdefault((r.latitude, r.longitude), []).append((r.forecast_f, r.actual_f))
    got = {(r.latitude, r.longitude): r for r in
           forecasts.forecast_bias_correction(pairs).collect()}
    for k, pts in by_site.items():
        n = len(pts)
        mf = sum(f for f, _ in pts) / n
        ma = sum(a for _, a in pts) / n
        vf = sum((f - mf) ** 2 for f, _ in pts) / n
        if n < 10 or vf == 0:
            assert k not in got
            continue
        cov = sum((f - mf) * (a - ma) for f, a in pts) / n
        slope = cov / vf
        assert math.isclose(got[k].slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[k].intercept, ma - slope * mf, rel_tol=1e-6, abs_tol=1e-6)
        assert got[k].pairs == n
