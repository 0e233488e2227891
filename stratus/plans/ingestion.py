"""Fetcher health and site registry checks.

The request log (``fetch_attempts``) is as large as the raw store and one
busy site holds a large share of it, so nothing here gathers a site's whole
history in one task: per-site results are aggregates (combined map-side) or
segmentations split by day (``segment_ordered``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.keys import surrogate_key
from stratus.operators.geo import nearest_within
from stratus.operators.latest import latest_per_key
from stratus.operators.runs import segment_ordered

SUCCESS = 200
# Attempts further apart than this start a new retry session.
SESSION_GAP_SECONDS = 15 * 60
# Registry coordinates farther than this from every payload location are
# left unmatched.
MATCH_RADIUS_KM = 5.0
KNOWN_UNITS = ("fahrenheit", "celsius")


def _date(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Each site's latest request attempt, whatever its outcome."""
    order = [F.col("requested_at").desc_nulls_last(), F.col("attempt_id").desc_nulls_last()]
    latest = latest_per_key(attempts, ["site_id"], order)
    return latest.select("site_id", "attempt_id", "requested_at", "status_code", "error_text")


def ingestion_health(attempts: DataFrame) -> DataFrame:
    """Daily request outcomes per site."""
    ok = F.col("status_code") == SUCCESS
    grouped = attempts.groupBy("site_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("failures"),
        F.count_if(F.col("status_code").isNull()).alias("timeouts"),
        F.avg(F.when(ok, F.col("elapsed_ms"))).alias("avg_success_ms"),
    )
    return grouped.withColumn("success_rate", F.col("successes") / F.col("attempts"))


def fetch_retry_sessions(attempts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each site's attempts into sessions split by quiet gaps.

    A session opens at a site's first attempt and after any gap longer than
    ``gap_seconds``.  The ordering window runs per site and UTC day; sessions
    spanning midnight are stitched through the per-day summary.
    """
    timed = attempts.where(F.col("requested_at").isNotNull())

    def is_break(prev, cur):
        gap = F.timestamp_diff("MICROSECOND", prev["requested_at"], cur["requested_at"])
        return gap > gap_seconds * 1_000_000

    segmented = segment_ordered(
        timed, ["site_id"], F.to_date("requested_at"), ["requested_at", "attempt_id"],
        ["requested_at"], is_break)
    failed = ~F.coalesce(F.col("status_code") == SUCCESS, F.lit(False))
    return segmented.groupBy("site_id", "_segment").agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.max(F.coalesce(F.col("status_code") == SUCCESS, F.lit(False))).alias("succeeded"),
        F.max_by("status_code", F.struct("requested_at", "attempt_id")).alias("final_status"),
    ).drop("_segment")


def stale_sites(sites: DataFrame, attempts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Active sites with no successful fetch in the ``days`` before ``as_of``."""
    as_of_date = _date(as_of)
    horizon = F.date_add(as_of_date, 1).cast("timestamp_ntz")
    last_ok = (attempts.where((F.col("status_code") == SUCCESS)
                              & (F.col("requested_at") < horizon))
               .groupBy("site_id").agg(F.max("requested_at").alias("last_success")))
    cutoff = F.date_sub(as_of_date, days).cast("timestamp_ntz")
    active = sites.where(F.col("active")).select("site_id", "site_name")
    joined = active.join(last_ok, "site_id", "left")
    stale = joined.where(F.col("last_success").isNull() | (F.col("last_success") < cutoff))
    return stale.select("site_id", "site_name", "last_success",
                        F.datediff(as_of_date, F.to_date("last_success")).cast("int")
                        .alias("days_since"))


def registry_issues(sites: DataFrame) -> DataFrame:
    """One row per (site_id, issue) found in the site registry."""
    dup = (sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1))
    flagged = sites.join(dup, ["latitude", "longitude"], "left")
    lat, lon, name = F.col("latitude"), F.col("longitude"), F.col("site_name")
    checks = [
        ("missing_coordinates", lat.isNull() | lon.isNull()),
        ("latitude_out_of_range", (lat < -90) | (lat > 90)),
        ("longitude_out_of_range", (lon < -180) | (lon > 180)),
        ("missing_timezone", F.col("timezone").isNull()),
        ("unknown_unit", ~F.coalesce(F.col("temperature_unit").isin(*KNOWN_UNITS), F.lit(False))),
        ("blank_name", name.isNull() | name.rlike(r"(?U)^\s*$")),
        ("untrimmed_name", name.rlike(r"(?U)^\s|\s$")),
        ("duplicate_coordinates", F.col("_n").isNotNull()),
    ]
    issues = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(issue)) for issue, cond in checks]))
    return flagged.select("site_id", F.explode(issues).alias("issue"))


def fetchable_sites(sites: DataFrame) -> DataFrame:
    """Registry rows safe to fetch: active with in-range coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return sites.where(F.col("active") & lat.between(-90, 90) & lon.between(-180, 180))


def site_keys(sites: DataFrame) -> DataFrame:
    """Hashed keys of registry rows: the full site key and the coordinate key."""
    return sites.select(
        "site_id",
        surrogate_key(sites, ["site_id", "site_name", "latitude", "longitude", "timezone"])
        .alias("site_key"),
        surrogate_key(sites, ["latitude", "longitude"]).alias("coord_key"),
    )


def match_sites_to_locations(sites: DataFrame, locations: DataFrame,
                             max_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """Nearest payload coordinate within ``max_km`` of every registry site."""
    matched = nearest_within(sites, "site_id", "latitude", "longitude",
                             locations, "latitude", "longitude", max_km)
    return sites.select("site_id").join(matched, "site_id", "left")


# Equivalent SQL (DuckDB) for the request-log and registry jobs, over tables
# registered under their own names.  Tests compare the jobs with these.

INGESTION_HEALTH_SQL = """
SELECT site_id, CAST(requested_at AS DATE) AS day,
       COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status_code = 200) AS successes,
       COUNT(*) FILTER (WHERE status_code IS DISTINCT FROM 200) AS failures,
       COUNT(*) FILTER (WHERE status_code IS NULL) AS timeouts,
       AVG(elapsed_ms) FILTER (WHERE status_code = 200) AS avg_success_ms,
       COUNT(*) FILTER (WHERE status_code = 200) / COUNT(*) AS success_rate
FROM fetch_attempts
GROUP BY ALL
"""

LATEST_ATTEMPT_SQL = """
SELECT site_id, attempt_id, requested_at, status_code, error_text
FROM fetch_attempts
QUALIFY row_number() OVER (PARTITION BY site_id
                           ORDER BY requested_at DESC NULLS LAST,
                                    attempt_id DESC NULLS LAST) = 1
"""

RETRY_SESSIONS_SQL = """
WITH ordered AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY site_id
                                    ORDER BY requested_at, attempt_id) AS prev_at
  FROM fetch_attempts
  WHERE requested_at IS NOT NULL
), numbered AS (
  SELECT *, SUM(CASE WHEN prev_at IS NULL
                       OR requested_at - prev_at > INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY site_id ORDER BY requested_at, attempt_id
                  ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered
)
SELECT site_id,
       MIN(requested_at) AS session_start,
       MAX(requested_at) AS session_end,
       COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status_code IS DISTINCT FROM 200) AS failures,
       bool_or(coalesce(status_code = 200, false)) AS succeeded,
       list(status_code ORDER BY requested_at, attempt_id)[-1] AS final_status
FROM numbered
GROUP BY site_id, session_no
"""

STALE_SITES_SQL = """
WITH last_ok AS (
  SELECT site_id, MAX(requested_at) AS last_success
  FROM fetch_attempts
  WHERE status_code = 200 AND requested_at < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY site_id
)
SELECT s.site_id, s.site_name, l.last_success,
       CAST(DATE '2024-12-31' - CAST(l.last_success AS DATE) AS INTEGER) AS days_since
FROM weather_sites s LEFT JOIN last_ok l USING (site_id)
WHERE s.active
  AND (l.last_success IS NULL OR l.last_success < TIMESTAMP '2024-12-24 00:00:00')
"""

REGISTRY_ISSUES_SQL = """
WITH dup AS (
  SELECT latitude, longitude FROM weather_sites
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL HAVING COUNT(*) > 1
), checks AS (
  SELECT s.site_id, unnest([
    CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'missing_coordinates' END,
    CASE WHEN s.latitude < -90 OR s.latitude > 90 THEN 'latitude_out_of_range' END,
    CASE WHEN s.longitude < -180 OR s.longitude > 180 THEN 'longitude_out_of_range' END,
    CASE WHEN s.timezone IS NULL THEN 'missing_timezone' END,
    CASE WHEN s.temperature_unit IS NULL
              OR s.temperature_unit NOT IN ('fahrenheit', 'celsius') THEN 'unknown_unit' END,
    CASE WHEN s.site_name IS NULL OR regexp_matches(s.site_name, '^\\s*$')
         THEN 'blank_name' END,
    CASE WHEN regexp_matches(s.site_name, '^\\s|\\s$') THEN 'untrimmed_name' END,
    CASE WHEN d.latitude IS NOT NULL THEN 'duplicate_coordinates' END
  ]) AS issue
  FROM weather_sites s LEFT JOIN dup d
    ON s.latitude = d.latitude AND s.longitude = d.longitude
)
SELECT site_id, issue FROM checks WHERE issue IS NOT NULL
"""

SITE_KEYS_SQL = """
SELECT site_id,
       md5(concat_ws('-', coalesce(CAST(site_id AS VARCHAR), '__null__'),
                          coalesce(site_name, '__null__'),
                          coalesce(CAST(latitude AS VARCHAR), '__null__'),
                          coalesce(CAST(longitude AS VARCHAR), '__null__'),
                          coalesce(timezone, '__null__'))) AS site_key,
       md5(concat_ws('-', coalesce(CAST(latitude AS VARCHAR), '__null__'),
                          coalesce(CAST(longitude AS VARCHAR), '__null__'))) AS coord_key
FROM weather_sites
"""
