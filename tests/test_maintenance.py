"""Merging files, repairing dates and switching layers, on small made-up readings."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus import jobs
from stratus.plans import incremental
from stratus.sources.tables import Warehouse

from tests.test_stored_layers import landed, payload

TS = "2024-09-05 00:00:00"


def files_by_date(wh, name):
    found = Counter()
    for folder, _, names in os.walk(wh.layer_path(name)):
        found[os.path.basename(folder)] += sum(n.endswith(".parquet") for n in names)
    return {k: v for k, v in found.items() if v}


def made_up_fetches(spark):
    return landed(spark, ("2024-09-02T01:00:00", payload("2024-09-01", 5.0, "UTC")),
                  ("2024-09-03T01:00:00", payload("2024-09-02", 6.0, "UTC")),
                  ("2024-09-03T02:00:00", payload("2024-09-02", 7.0)))


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_a_failed_dimension_write_keeps_the_members(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    jobs._full_build(wh, made_up_fetches(spark), TS)
    members = rows_of(wh.read("dim_location"))
    broken = wh.read("dim_location").withColumn("timezone", F.raise_error(F.lit("disk full")).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        wh.overwrite("dim_location", broken)
    assert rows_of(Warehouse(spark, wh.root).read("dim_location")) == members
    new = landed(spark, ("2024-09-04T01:00:00", payload("2024-09-03", 8.0, "Europe/Paris")))
    jobs.run_daily_refresh(Warehouse(spark, wh.root), new, "2024-09-04", TS)
    found = rows_of(Warehouse(spark, wh.root).read("dim_location"))
    assert not members - found and len(found) == len(members) + 1


def test_refreshes_read_only_their_days(spark, workdir):
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    jobs._full_build(wh, made_up_fetches(spark), TS)
    for recent in (incremental.keyed_fact_updates(wh.staged_readings(), "2024-09-04"),
                   incremental.recent_fact(wh.read("fact_readings"), "2024-09-04")):
        plan = recent._jdf.queryExecution().executedPlan().toString()
        filters = plan[plan.index("PartitionFilters: ["):].split("]")[0]
        assert "local_date" in filters and ">" in filters
