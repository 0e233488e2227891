"""Generic operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stratus.operators.filters import lookback, since_high_water, trailing_days
from stratus.operators.geo import haversine_km, nearest_within
from stratus.operators.runs import date_gaps, date_runs, segment_ordered
from stratus.operators.unnest import unnest_paired
from stratus.plans.ingestion import fetch_retry_sessions


def test_unnest_paired_pads_and_ignores_late_slots(spark):
    df = spark.createDataFrame([(1, list("abcdefghij")), (2, None), (3, list("ab"))],
                               "id int, arr array<string>")
    out = unnest_paired(df, [("arr", "first", "second")], keep=["id"], length=3, shift=3)
    rows = sorted((r.id, r.idx, r.first, r.second) for r in out.collect())
    assert len(rows) == 9
    assert rows[:3] == [(1, 0, "a", "d"), (1, 1, "b", "e"), (1, 2, "c", "f")]
    assert all(r[2] is None and r[3] is None for r in rows[3:6])
    assert rows[6:] == [(3, 0, "a", None), (3, 1, "b", None), (3, 2, None, None)]


def test_lookback_bounds(spark):
    days = [dt.date(2024, 8, 29) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "d date")
    strict = {r.d for r in lookback(df, "d", 3, "2024-09-03").collect()}
    inclusive = {r.d for r in lookback(df, "d", 3, "2024-09-03", inclusive=True).collect()}
    assert min(strict) == dt.date(2024, 9, 1) and max(strict) == days[-1]
    assert min(inclusive) == dt.date(2024, 8, 31)
    window = {r.d for r in trailing_days(df, "d", 2, "2024-09-03").collect()}
    assert window == {dt.date(2024, 9, 1), dt.date(2024, 9, 2), dt.date(2024, 9, 3)}


def test_high_water_keeps_all_when_target_empty(spark):
    incoming = spark.createDataFrame([(dt.date(2024, 1, 1),), (None,), (dt.date(2024, 1, 5),)],
                                     "d date")
    empty = spark.createDataFrame([], "d date")
    only_nulls = spark.createDataFrame([(None,)], "d date")
    target = spark.createDataFrame([(dt.date(2024, 1, 3),)], "d date")
    assert since_high_water(incoming, "d", empty, "d").count() == 3
    assert since_high_water(incoming, "d", only_nulls, "d").count() == 3
    assert [r.d for r in since_high_water(incoming, "d", target, "d").collect()] == [
        dt.date(2024, 1, 5)]


def _brute_sessions(rows, gap):
    out = {}
    by_site = {}
    for site, ts, aid, status in rows:
        by_site.setdefault(site, []).append((ts, aid, status))
    for site, items in by_site.items():
        items.sort()
        start = prev = None
        for ts, aid, status in items:
            if prev is None or (ts - prev).total_seconds() > gap:
                start = ts
                out[(site, start)] = []
            out[(site, start)].append((ts, aid, status))
            prev = ts
    return {k: (v[-1][0], len(v), sum(1 for _, _, s in v if s != 200),
                any(s == 200 for _, _, s in v), v[-1][2]) for k, v in out.items()}


def test_retry_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(11)
    rows, aid = [], 0
    base = dt.datetime(2024, 5, 1, 23, 0)
    # A hot site fetched every few minutes across several midnights, plus
    # sparse sites, a NULL site and equal timestamps.
    for site, n, spacing in ((1, 2000, 7), (2, 50, 40), (None, 30, 20), (3, 5, 1)):
        t = base
        for _ in range(n):
            t += dt.timedelta(minutes=rng.randint(1, spacing))
            aid += 1
            rows.append((site, t, aid, rng.choice([200, 429, 500, None])))
    rows.append((3, rows[-1][1], aid + 1, 200))
    df = spark.createDataFrame(rows, "site_id bigint, requested_at timestamp_ntz, "
                                     "attempt_id bigint, status_code int")
    got = {(r.site_id, r.session_start): (r.session_end, r.attempts, r.failures, r.succeeded,
                                         r.final_status)
           for r in fetch_retry_sessions(df).collect()}
    assert got == _brute_sessions(rows, 900)


def test_segment_ordered_runs_of_equal_values(spark):
    rows = [("s", dt.date(2024, 1, 1) + dt.timedelta(days=i // 3), i, v)
            for i, v in enumerate("AAABBBBAAAACCA")]
    df = spark.createDataFrame(rows, "site string, d date, i int, v string")
    seg = segment_ordered(df, ["site"], F.col("d"), ["d", "i"], ["v"],
                          lambda p, c: p["v"] != c["v"])
    runs = sorted((r.i, r._segment) for r in seg.collect())
    assert [s for _, s in runs] == [1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, 4, 4, 5]


def test_date_runs_and_gaps(spark):
    days = [1, 2, 3, 7, 8, 12]
    df = spark.createDataFrame([("x", dt.date(2024, 1, d)) for d in days], "k string, d date")
    runs = date_runs(df, ["k"], "d").groupBy("_run").count().collect()
    assert sorted(r["count"] for r in runs) == [1, 2, 3]
    gaps = sorted((r.gap_start.day, r.gap_end.day, r.gap_days)
                  for r in date_gaps(df, ["k"], "d").collect())
    assert gaps == [(4, 6, 3), (9, 11, 3)]


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_within_matches_brute_force(spark):
    rng = random.Random(5)
    cands = [(round(rng.uniform(-60, 70) / 0.02) * 0.02, round(rng.uniform(-180, 180) / 0.02) * 0.02)
             for _ in range(400)]
    points = [(i, c[0] + rng.uniform(-0.04, 0.04), c[1] + rng.uniform(-0.04, 0.04))
              for i, c in enumerate(cands[:200])]
    points += [(1000, 89.99, 10.0), (1001, None, 5.0), (1002, 0.0, 179.999)]
    cands += [(89.98, -170.0), (0.0, -179.99)]
    pdf = spark.createDataFrame(points, "pid long, lat double, lon double")
    cdf = spark.createDataFrame(cands, "latitude double, longitude double")
    got = {r.pid: (r.matched_latitude, r.matched_longitude)
           for r in nearest_within(pdf, "pid", "lat", "lon", cdf, "latitude", "longitude",
                                   5.0).collect()}
    want = {}
    for pid, lat, lon in points:
        if lat is None:
            continue
        best = min(((_haversine(lat, lon, a, b), a, b) for a, b in cands))
        if best[0] <= 5.0:
            want[pid] = (best[1], best[2])
    assert got == want
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0),
                                             F.lit(1.0)).alias("d")).first()
    assert abs(row.d - 111.19492664455873) < 1e-6


def test_session_windows_never_span_a_whole_site(spark):
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=5 * i), i, 200) for i in range(50)]
    df = spark.createDataFrame(rows, "site_id bigint, requested_at timestamp_ntz, "
                                     "attempt_id bigint, status_code int")
    plan = fetch_retry_sessions(df)._jdf.queryExecution().executedPlan().toString()
    row_windows = [line for line in plan.splitlines()
                   if "Window [" in line and "requested_at" in line and "_opens" not in line]
    assert row_windows
    # Windows over individual attempts are partitioned by site and day.
    assert all("_bucket" in line for line in row_windows)
