"""Payload validation, declared checks and reconciliation."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stratus.plans import quality
from stratus.sources.raw import RAW_SCHEMA, read_raw, read_table


def _labels(n):
    start = dt.datetime(2024, 6, 1)
    return [(start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(n)]


def _payload(n=48, **changes):
    body = {"latitude": 1.0, "longitude": 2.0, "timezone": "UTC", "elevation": 3.0,
            "hourly_units": {"time": "iso8601", "temperature_2m": "°C",
                             "precipitation_probability": "%"},
            "hourly": {"time": _labels(n), "temperature_2m": [1.0] * n,
                       "precipitation_probability": [0] * n}}
    body.update(changes)
    return body


def test_quarantine_reasons_in_order(spark):
    # Made-up payloads, one per failure kind, plus valid ones.
    cases = {
        None: "empty",
        "   \t": "empty",
        "{'latitude': 1.0, 'hourly': {": "unparseable",
        "[1, 2]": "unparseable",
        json.dumps({"error": True, "reason": "Invalid timezone"}): "api_error",
        repr({"error": True, "reason": "rate limited", "hourly": None}): "api_error",
        json.dumps(_payload(hourly=None)): "missing_hourly",
        json.dumps(_payload(hourly={"time": _labels(48), "temperature_2m": [1.0] * 48})):
            "missing_hourly",
        json.dumps(_payload(n=47)): "short_arrays",
        json.dumps(_payload(latitude=None)): "missing_site",
        repr(_payload(timezone=None)): "missing_site",
        json.dumps(_payload(n=72)): None,
        repr(_payload()): None,
    }
    t0 = dt.datetime(2024, 6, 2)
    df = spark.createDataFrame([(t0, text, "t") for text in cases], RAW_SCHEMA)
    got = {r.raw_json_response: r.reason for r in
           df.withColumn("reason", quality.quarantine_reason(F.col("raw_json_response")))
           .collect()}
    assert got == cases
    valid, bad = quality.split_valid_payloads(df)
    assert valid.count() + bad.count() == len(cases)


def test_dedupe_counts_copies(spark, odd_tables):
    raw = read_table(spark, odd_tables, "forecast_raw")
    deduped = quality.dedupe_raw_fetches(raw)
    assert deduped.agg(F.sum("copies")).first()[0] == raw.count()
    assert deduped.count() == raw.distinct().count()


def test_schema_drift_matches_plain_python(spark, odd_tables):
    import ast

    known_top = {"latitude", "longitude", "generationtime_ms", "utc_offset_seconds", "timezone",
                 "timezone_abbreviation", "elevation", "hourly_units", "hourly"}
    known_hourly = {"time", "temperature_2m", "precipitation_probability"}
    raw = read_table(spark, odd_tables, "forecast_raw")
    want = {}
    for r in raw.collect():
        month = dt.date(r.fetch_time.year, r.fetch_time.month, 1) if r.fetch_time else None
        c = want.setdefault(month, [0] * 8)
        text = r.raw_json_response
        form, obj = "invalid", None
        if text is not None and text.strip():
            try:
                value = json.loads(text)
                form = "json"
            except ValueError:
                try:
                    value = ast.literal_eval(text)
                    form = "python" if isinstance(value, dict) else "invalid"
                except (ValueError, SyntaxError):
                    value = None
            obj = value if isinstance(value, dict) else None
        c[0] += 1
        c[{"json": 1, "python": 2, "invalid": 3}[form]] += 1
        if obj is not None:
            c[4] += "error" in obj
            c[5] += "hourly" not in obj
            hourly = obj.get("hourly")
            times = hourly.get("time") if isinstance(hourly, dict) else None
            c[6] += isinstance(times, list) and len(times) != 48
            extra = set(obj) - known_top
            if isinstance(hourly, dict):
                extra |= set(hourly) - known_hourly
            c[7] += bool(extra)
    got = {r.fetch_month: [r.payloads, r.json, r.python, r.invalid, r.api_error,
                           r.missing_hourly, r.odd_length, r.extra_fields]
           for r in quality.payload_schema_drift(raw).collect()}
    assert got == want


def test_validation_parses_each_payload_once(spark, odd_tables):
    reasons = read_raw(spark, odd_tables).select(quality.quarantine_reason(F.col("raw_json_response")))
    plan = reasons._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # the payload and its hourly object
