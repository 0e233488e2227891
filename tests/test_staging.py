"""Staging: payload parsing, paired unnesting and time localization."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratus.functions.payload import normalized_json, payload_form
from stratus.plans import staging
from stratus.sources.raw import RAW_SCHEMA, read_raw
from tests import plain_python as pp

STAGE = staging.STAGE_COLUMNS


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _approx_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_stage_hourly_matches_plain_python(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    raw = read_raw(spark, tables_dir)
    got = _rows(staging.stage_hourly(raw), STAGE)
    raw_rows = [(r.fetch_time, r.raw_json_response, r.insertion_source) for r in raw.collect()]
    want = sorted((tuple(r[c] for c in STAGE) for r in pp.stage_rows(raw_rows)), key=repr)
    assert len(got) == len(want) == 24 * len(raw_rows)
    mismatches = [(g, w) for g, w in zip(got, want)
                  if not all(_approx_equal(x, y) for x, y in zip(g, w))]
    assert not mismatches[:3]


def _raw_df(spark, texts):
    t0 = dt.datetime(2024, 3, 10, 12, 0)
    return spark.createDataFrame([(t0, t, "test") for t in texts], RAW_SCHEMA)


def _payload(times, temps, precs, zone="America/New_York", **extra):
    body = {"latitude": 40.7, "longitude": -74.0, "generationtime_ms": 0.1,
            "utc_offset_seconds": -18000, "timezone": zone, "timezone_abbreviation": "EST",
            "elevation": 10.0,
            "hourly_units": {"time": "iso8601", "temperature_2m": "°F",
                             "precipitation_probability": "%"},
            "hourly": {"time": times, "temperature_2m": temps,
                       "precipitation_probability": precs}}
    body.update(extra)
    return body


def _labels(day: dt.date, n: int):
    start = dt.datetime.combine(day, dt.time())
    return [(start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(n)]


def test_python_literal_and_json_parse_alike(spark):
    # Made-up payload: the same content stored as JSON and as a Python repr.
    body = _payload(_labels(dt.date(2024, 3, 9), 48), [1.5] * 47 + [None], [10] * 48)
    texts = [json.dumps(body), repr(body), json.dumps(body, ensure_ascii=True)]
    parsed = staging.parse_payloads(_raw_df(spark, texts)).drop("fetch_time").collect()
    assert parsed[0] == parsed[1] == parsed[2]
    assert parsed[0]["hourly_units_temperature_2m"] == "°F"
    assert parsed[0]["hourly_temperature_array"][-1] is None


def test_bad_cells_null_only_themselves(spark):
    temps = ["x", "n/a", "12.5", 3] + [1.0] * 44
    precs = [12.5, "7", None] + [5] * 45
    body = _payload(_labels(dt.date(2024, 3, 9), 48), temps, precs)
    rows = staging.stage_hourly(_raw_df(spark, [json.dumps(body)])).orderBy("time_actual").collect()
    assert [r.temperature_2m_actual for r in rows[:4]] == [None, None, 12.5, 3.0]
    assert [r.precipitation_probability_actual for r in rows[:3]] == [None, 7, None]


def test_every_row_gives_24_hours(spark):
    short = _payload(_labels(dt.date(2024, 3, 9), 30), [1.0] * 30, [1] * 30)
    texts = [None, "", "{'latitude': 1.0, 'hourly'", json.dumps({"error": True, "reason": "x"}),
             json.dumps(short), "[1, 2]"]
    staged = staging.stage_hourly(_raw_df(spark, texts))
    assert staged.count() == 24 * len(texts)
    short_rows = staged.where(F.col("latitude").isNotNull()).orderBy("local_date", "hourly_time")
    forecasts = [r.time_forecast for r in short_rows.collect()]
    assert sum(f is not None for f in forecasts) == 6


def test_spring_gap_and_autumn_overlap(spark):
    spring = _payload(_labels(dt.date(2024, 3, 10), 48), [1.0] * 48, [1] * 48)
    autumn = _payload(_labels(dt.date(2024, 11, 3), 48), [1.0] * 48, [1] * 48)
    staged = staging.stage_hourly(_raw_df(spark, [json.dumps(spring), json.dumps(autumn)]))
    by_label = {(r.local_date, r.time_actual) for r in staged.collect()}
    times = sorted(t for d, t in by_label if d == dt.date(2024, 3, 10))
    # 02:00 does not exist on that day: it lands on the same instant as 03:00.
    assert len(times) == 23
    assert dt.datetime(2024, 3, 10, 7, 0) in times
    autumn_times = sorted(t for d, t in by_label if d == dt.date(2024, 11, 3))
    # 01:00 happens twice; the earlier instant (05:00 UTC) is taken, so the
    # later one (06:00 UTC) never appears and 02:00 follows at 07:00 UTC.
    assert len(autumn_times) == 24
    assert dt.datetime(2024, 11, 3, 5, 0) in autumn_times
    assert dt.datetime(2024, 11, 3, 6, 0) not in autumn_times


def test_unknown_zone_and_bad_label_give_null(spark):
    labels = _labels(dt.date(2024, 3, 9), 48)
    labels[0] = "2024-02-30T00:00"
    bad_label = _payload(labels, [1.0] * 48, [1] * 48)
    bad_zone = _payload(_labels(dt.date(2024, 3, 9), 48), [1.0] * 48, [1] * 48,
                        zone="Mars/Olympus_Mons")
    staged = staging.stage_hourly(_raw_df(spark, [json.dumps(bad_label), json.dumps(bad_zone)]))
    rows = staged.collect()
    zone_rows = [r for r in rows if r.timezone == "Mars/Olympus_Mons"]
    assert all(r.time_actual is None and r.local_date is not None for r in zone_rows)
    label_rows = [r for r in rows if r.timezone == "America/New_York"]
    assert sum(r.local_date is None for r in label_rows) == 1


def test_results_do_not_depend_on_session_zone(spark, small_tables):
    raw = read_raw(spark, small_tables)
    before = _rows(staging.stage_hourly(raw), STAGE)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = _rows(staging.stage_hourly(raw), STAGE)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_normalized_text_parses_the_same(spark, odd_tables):
    raw = read_raw(spark, odd_tables)
    normalized = staging.normalize_payload_text(raw)
    forms = {r.form for r in normalized.select("form").distinct().collect()}
    assert forms <= {"json", "python", "invalid"}
    direct = _rows(staging.parse_payloads(raw), ["fetch_time", "latitude", "hourly_time_array",
                                                 "hourly_temperature_array", "timezone"])
    again = _rows(staging.parse_payloads(normalized.drop("form")),
                  ["fetch_time", "latitude", "hourly_time_array", "hourly_temperature_array",
                   "timezone"])
    assert direct == again
    text = F.col("raw_json_response")
    side_by_side = raw.select(text.alias("original"), normalized_json(text).alias("out"),
                              payload_form(text).alias("form"))
    changed_json = side_by_side.where((F.col("form") != "python")
                                      & ~F.col("out").eqNullSafe(F.col("original")))
    assert changed_json.count() == 0
    python_out = normalized.where(F.col("form") == "python").select("raw_json_response").collect()
    for r in python_out[:50]:
        assert isinstance(json.loads(r.raw_json_response), dict)


def test_staging_plan_has_no_shuffle_or_python(spark, small_tables):
    from stratus.sources.raw import read_table
    raw = read_table(spark, small_tables, "forecast_raw")
    plan = staging.stage_hourly(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_localize_times_matches_zoneinfo(spark, odd_tables):
    raw = read_raw(spark, odd_tables)
    pairs = set()
    for r in raw.collect():
        p = pp.parse_payload(r.raw_json_response) or {}
        hourly = p.get("hourly") if isinstance(p.get("hourly"), dict) else {}
        times = hourly.get("time")
        if isinstance(times, list):
            for item in times:
                pairs.add((pp.leaf_text(p.get("timezone")), pp.leaf_text(item)))
    want = {}
    for tz_name, label in pairs:
        local = pp.parse_label(label)
        utc = pp.local_to_utc(local, pp.zone(tz_name))
        want[(tz_name, label)] = ((local.date() if utc else None), utc,
                                  pp.utc_to_local_date(utc, pp.zone(tz_name)))
    got = {(r.timezone, r.label): (r.local_date, r.utc_time, r.roundtrip_date)
           for r in staging.localize_times(staging.parse_payloads(raw)).collect()}
    assert got == want


def test_payload_days_hold_the_staging_rows(spark, odd_tables):
    raw = read_raw(spark, odd_tables)
    days, stage = staging.payload_days(staging.parse_payloads(raw)), staging.stage_hourly(raw)
    again = staging.hour_rows(days)
    assert again.schema == stage.schema and days.count() * 20 < stage.count()
    assert again.exceptAll(stage).count() == 0 and stage.exceptAll(again).count() == 0


def test_payloads_from_a_date_on_lose_no_reading(spark):
    # Made-up payloads.  Samoa left out 30 December 2011: its hours are read as those of the 31st.
    first = dt.date(2011, 12, 31)
    days = [dt.date(2011, 12, d) for d in (20, 28, 29, 30, 31)] + [dt.date(2012, 1, 1)]
    texts = [json.dumps(_payload(_labels(day, 48), [1.0] * 48, [5] * 48, zone="Pacific/Apia")) for day in days]
    odd = [_payload(times, [1.0] * 48, [5] * 48) for times in (None, [], [None] * 24 + _labels(first, 24), ["bad", "2011-12-31T05:00"])]
    parsed = staging.parse_payloads(_raw_df(spark, [*texts, *map(json.dumps, odd), None, "", "{}", texts[-1]]))
    kept = staging.labelled_since(parsed, first)

    def readings(payloads):
        return _rows(staging.with_local_dates(staging.stage_parsed(payloads)).where(F.col("date_actual") >= F.lit(first)),
                     [*STAGE, "date_actual"])

    assert readings(kept) == readings(parsed)
    assert len(readings(kept)) == 4 * 24 + 1
    assert kept.count() == 5


def test_only_payloads_with_an_open_end_are_trimmed(spark):
    # Made-up texts: white space and other text around an object.
    texts = ['{"timezone": "UTC"}', ' {"timezone": "UTC"}', '{"timezone": "UTC"} \r\n\t', '{"timezone": "UTC"} x', '{"timezone": "UTC"} x}',
             '{"timezone": "UTC"', "x}", "}", " ", "", None]
    df = _raw_df(spark, texts)
    assert [r.timezone for r in staging.parse_payloads(df).collect()] == ["UTC", "UTC", "UTC", None, "UTC", *[None] * 6]
    # Trimming reads all of a text: it comes after the look at its last character.
    plan = staging.parse_payloads(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("EndsWith(raw_json_response") < plan.index("trim(raw_json_response")
