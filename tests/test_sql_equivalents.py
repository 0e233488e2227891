"""Jobs whose result plain SQL can state, compared with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from stratus import jobs
from stratus.plans import ingestion, quality
from stratus.sources import raw as raw_source

CASES = {
    "ingestion_health": (jobs.ingestion_health_job, ingestion.INGESTION_HEALTH_SQL),
    "latest_per_key": (jobs.latest_per_key_job, ingestion.LATEST_ATTEMPT_SQL),
    "fetch_retry_sessions": (jobs.fetch_retry_sessions_job, ingestion.RETRY_SESSIONS_SQL),
    "stale_sites": (jobs.stale_sites_job, ingestion.STALE_SITES_SQL),
    "site_registry_validation": (jobs.site_registry_validation_job,
                                 ingestion.REGISTRY_ISSUES_SQL),
    "surrogate_keys": (jobs.surrogate_keys_job, ingestion.SITE_KEYS_SQL),
    "dedupe_raw_fetches": (jobs.dedupe_raw_fetches_job, quality.DEDUPE_RAW_SQL),
    "raw_landing": (jobs.raw_landing_job, raw_source.RAW_LANDING_SQL),
}
TABLES = ["forecast_raw", "weather_sites", "fetch_attempts", "quality_rules"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_job_matches_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    cols, want = _duck(tables_dir, sql)
    got = job(spark, tables_dir).select(*cols).collect()
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    assert g == w
