"""Rebuilds, readings without a UTC hour, folder tables and small rules on built rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stratus import jobs
from stratus.functions.payload import normalized_json, parse_payload, payload_form
from stratus.plans import ingestion, quality
from stratus.session import checkpoint_root
from stratus.sources.raw import RAW_SCHEMA


def payload(day, temperature, zone="Nowhere/Lost"):
    """A made-up payload: 48 hours from ``day`` on; its zone is unknown by default."""
    start = dt.datetime.fromisoformat(day)
    hours = [(start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(48)]
    return json.dumps({
        "latitude": 1.0, "longitude": 2.0, "elevation": 3.0, "timezone": zone, "timezone_abbreviation": "X",
        "hourly_units": {"time": "iso8601", "temperature_2m": "°C", "precipitation_probability": "%"},
        "hourly": {"time": hours, "temperature_2m": [temperature] * 48, "precipitation_probability": [10] * 48}})


def landed(spark, *rows):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t), text, "test") for t, text in rows], RAW_SCHEMA)


def write_tables(raw, folder, files):
    raw.repartition(files).write.parquet(os.path.join(folder, "forecast_raw.parquet"))
    return folder


def test_backfill_ranks_readings_without_an_hour_over_all_dates(spark, workdir):
    raw = landed(spark, ("2024-03-02T01:00:00", payload("2024-03-01", 5.0)),
                 ("2024-09-02T01:00:00", payload("2024-09-01", 9.0)))
    tables = write_tables(raw, workdir, 1)
    assert jobs.backfill_range_job(spark, tables, "2024-03-01", "2024-03-01").count() == 0
    assert jobs.backfill_range_job(spark, tables, "2024-09-01", "2024-09-01").count() == 1


@pytest.mark.parametrize("text", ['{"latitude": 1.0} trailing', "{'latitude': 1.0} x"])
def test_text_after_a_payload_makes_it_invalid(spark, text):
    df = spark.createDataFrame([(text,), (text.rsplit(" ", 1)[0] + " \n",)], "t string")
    rows = df.select(parse_payload(df.t).alias("p"), payload_form(df.t).alias("form")).collect()
    assert (rows[0].p, rows[0].form) == (None, "invalid")
    assert rows[1].p.latitude == "1.0" and rows[1].form != "invalid"


@pytest.mark.parametrize("zone", ["a\xa0b", "x, None", "x: True, [False", "it's", "back\\xa0slash", "é\x01"])
def test_text_of_python_literals_is_kept(spark, zone):
    text = repr({"timezone": zone, "elevation": None, "latitude": 1.0, "hourly": {"time": [None, zone]}})
    df = spark.createDataFrame([(text,)], "t string")
    first, again = df.select(parse_payload(df.t).alias("p"), parse_payload(normalized_json(df.t)).alias("q")).first()
    assert first == again and (first.timezone, first.elevation, first.hourly.time) == (zone, None, [None, zone])


def test_no_break_space_counts_as_empty(spark):
    df = spark.createDataFrame([("  ",)], "t string")
    assert df.select(quality.quarantine_reason(df.t)).first()[0] == "empty"


def test_a_gap_of_a_fraction_over_the_limit_splits_sessions(spark):
    start = dt.datetime(2024, 1, 1)
    times = [start, start + dt.timedelta(seconds=900), start + dt.timedelta(seconds=1800.5)]
    attempts = spark.createDataFrame(
        [(i, 1, t, 200) for i, t in enumerate(times)],
        "attempt_id long, site_id long, requested_at timestamp_ntz, status_code int")
    assert ingestion.fetch_retry_sessions(attempts).count() == 2


def test_an_empty_layer_breaks_no_rule(spark):
    counts = quality.layer_rule_counts(spark.createDataFrame([], "a int, b int"), ["a"], ["b"]).first()
    assert tuple(counts) == (0, 0)


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return Conf()

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
