"""Job entry points.

Each job takes a session and the folder holding the landing tables
(``forecast_raw``, ``weather_sites``, ``fetch_attempts``, ``quality_rules``
as Parquet) and returns a DataFrame.  Read-only jobs return lazy plans; the
caller decides whether to show, count or write them.  Jobs that maintain
stored layers write them under a fresh folder in the cluster's shared
checkpoint location (``spark.checkpoint.dir``) and return what the stored
result holds.

Dates that make a run reproducible (run stamps, as-of dates, cutoffs) are
keyword arguments whose defaults are the scheduled runs' values.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.calendar import (
    calendar_part_columns, day_of_week, is_weekend_calendar, is_weekend_legacy,
)
from stratus.functions.keys import guarded_key
from stratus.operators.filters import lookback, since_high_water
from stratus.operators.upsert import upsert
from stratus.plans import (
    analytics, approx, coverage, forecasts, incremental, ingestion, models, quality, reports, staging, star,
)
from stratus.session import reliable_checkpoint, scratch_dir
from stratus.sources.raw import (
    append_raw, land_payloads, read_raw, read_raw_store, read_table, table_stream_path,
)
from stratus.sources.tables import Warehouse

# Audit stamp of a full build.
FULL_BUILD_RUN_TS = "2025-01-01 00:00:00"
# As-of date of the dashboard extract and the registry checks.
REPORT_AS_OF = "2024-12-31"
# The scheduled daily refresh: layers were fully built from fetches before
# CUTOFF; the run on AS_OF lands fetches up to the end of that day.
REFRESH_CUTOFF = "2024-09-01 00:00:00"
REFRESH_AS_OF = "2024-09-03"
REFRESH_UNTIL = "2024-09-04 00:00:00"
TARGET_RUN_TS = "2024-09-01 00:00:00"
REFRESH_RUN_TS = "2024-09-03 06:00:00"
# The mart merge example: target built from fetches before the first of
# December, updated from every fetch for dates from 25 November.
MERGE_CUTOFF = "2024-12-01 00:00:00"
MERGE_FROM = "2024-11-25"
# Backfill range.
BACKFILL_FROM = "2024-03-01"
BACKFILL_TO = "2024-03-31"
# Held-out period of the next-day temperature model.
MODEL_SPLIT = "2024-10-01"


def _ts(value: str) -> F.Column:
    return F.lit(dt.datetime.fromisoformat(value)).cast("timestamp_ntz")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir)


def _raw_before(spark: SparkSession, tables_dir: str, before: str) -> DataFrame:
    return _raw(spark, tables_dir).where(F.col("fetch_time") < _ts(before))


def _stage(raw: DataFrame) -> DataFrame:
    return staging.stage_hourly(raw)


def _enriched(raw: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Newest readings; with ``since``, all from that local date on and maybe some before."""
    parsed = staging.parse_payloads(raw)
    return star.newest_readings(staging.labelled_since(parsed, since) if since else parsed)


def _site_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.site_days(_enriched(_raw(spark, tables_dir)))


def _parsed_once(raw: DataFrame, carry=()) -> DataFrame:
    """Parsed payloads, computed once for jobs that derive several layers."""
    return reliable_checkpoint(staging.parse_payloads(raw, carry=carry))


def _days_once(raw: DataFrame) -> DataFrame:
    """Staged readings, a row per payload and date, computed once for several uses."""
    return reliable_checkpoint(incremental.staged_days(raw))


def _distinct_parsed(spark: SparkSession, tables_dir: str, extra_series: bool = False) -> DataFrame:
    raw = forecasts.distinct_raw(_raw(spark, tables_dir))
    parsed = staging.parse_payloads(raw, carry=("fetch_fingerprint",), extra_series=extra_series)
    return parsed.dropDuplicates(["fetch_fingerprint"])


# ------------------------------------------------------------------ staging

def parse_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payload parsed once into typed fields and text arrays."""
    return staging.parse_payloads(_raw(spark, tables_dir))


def normalize_payload_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with Python-literal payloads rewritten as JSON, and their form."""
    return staging.normalize_payload_text(_raw(spark, tables_dir))


def unnest_paired_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed payload as 24 rows pairing slot i with slot i+24 (text)."""
    return staging.unnest_payload_hours(staging.parse_payloads(_raw(spark, tables_dir)))


def localize_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (zone, hour label) pairs converted to UTC and back."""
    return staging.localize_times(staging.parse_payloads(_raw(spark, tables_dir)))


def stage_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly staging rows, published as a temporary view."""
    return staging.publish_staging(_raw(spark, tables_dir))


def dst_collapsed_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-days whose distinct hour labels map to fewer UTC instants."""
    times = localize_times_job(spark, tables_dir).where(
        F.col("utc_time").isNotNull() & F.col("local_date").isNotNull())
    per_day = times.groupBy("timezone", "local_date").agg(
        F.count_distinct("label").alias("labels"),
        F.count_distinct("utc_time").alias("instants"))
    return per_day.where(F.col("labels") > F.col("instants"))


# --------------------------------------------------------------------- star

def _stored(spark: SparkSession, name: str, df: DataFrame, columns=None) -> DataFrame:
    """Write ``df`` as layer ``name`` of a fresh warehouse; return what was stored."""
    wh = Warehouse.fresh(spark, name.replace("_", "-"))
    wh.overwrite(name, df)
    stored = wh.read(name)
    return stored.select(*columns) if columns else stored


def _dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_date(_stage(_raw(spark, tables_dir)))


def _dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_location(staging.parse_payloads(_raw(spark, tables_dir)))


def _daily_trends(spark: SparkSession, tables_dir: str, run_ts: str = FULL_BUILD_RUN_TS,
                  since: dt.date | None = None) -> DataFrame:
    """The daily mart; with ``since``, only its days from that date on."""
    trends = star.daily_trends(_enriched(_raw(spark, tables_dir), since), run_ts)
    return trends.where(F.col("reading_date") >= F.lit(since)) if since else trends


def dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over the whole raw store, written as a table."""
    return _stored(spark, "dim_date", _dim_date(spark, tables_dir))


def dim_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension (from payload-level rows), written as a table."""
    return _stored(spark, "dim_location", _dim_location(spark, tables_dir))


def dim_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units dimension (from payload-level rows), written as a table."""
    return _stored(spark, "dim_units",
                   star.dim_units(staging.parse_payloads(_raw(spark, tables_dir))))


def fact_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fact, full build: newest fetch per reading key.

    Stored partitioned by the winner's local date, rows sorted by date key
    inside each partition.
    """
    return _stored(spark, "fact_readings", _enriched(_raw(spark, tables_dir)),
                   star.FACT_COLUMNS)


def daily_trends_job(spark: SparkSession, tables_dir: str,
                     run_ts: str = FULL_BUILD_RUN_TS) -> DataFrame:
    """Daily mart, full build, stored partitioned by reading date."""
    return _stored(spark, "daily_trends", _daily_trends(spark, tables_dir, run_ts))


def _export(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = os.path.join(scratch_dir(spark, "extracts"), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def recent_trends_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Dashboard extract: oldest 100 mart rows of the 91 days ending at as_of.

    The extract is exported for the dashboard and returned as exported.
    """
    extract = reports.recent_trends(_daily_trends(spark, tables_dir), as_of)
    return _export(spark, "historical_weather_trends", extract)


def recent_trends_latest_job(spark: SparkSession, tables_dir: str,
                             as_of: str = REPORT_AS_OF) -> DataFrame:
    """Dashboard extract holding the newest 100 mart rows of the window."""
    extract = reports.recent_trends(_daily_trends(spark, tables_dir), as_of, newest_first=True)
    return _export(spark, "latest_weather_trends", extract)


def trend_series_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Chart series from the dashboard extract."""
    return reports.trend_series(recent_trends_job(spark, tables_dir, as_of))


def surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed site and coordinate keys of the site registry."""
    return ingestion.site_keys(read_table(spark, tables_dir, "weather_sites"))


def _observed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = _dim_date(spark, tables_dir)
    return (dates.select(F.col("date_actual").alias("d"))
            .unionByName(dates.select(F.col("date_forecast").alias("d"))).distinct())


def calendar_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every observed local date."""
    d = F.col("d")
    parts = calendar_part_columns(d)
    return _observed_dates(spark, tables_dir).where(d.isNotNull()).select(
        "d", *[parts[n].alias(n) for n in
               ("year", "quarter", "month", "day", "dayofyear", "dayofweek", "week")])


def weekend_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend flags under the stored rule and the Saturday-Sunday rule."""
    d = F.col("d")
    return _observed_dates(spark, tables_dir).select(
        "d", day_of_week(d).alias("dayofweek"),
        is_weekend_legacy(d).alias("is_weekend_legacy"),
        is_weekend_calendar(d).alias("is_weekend_calendar"))


def dimension_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows with date, location and units keys found by equality joins."""
    parsed = _parsed_once(_raw(spark, tables_dir))
    stage = staging.with_local_dates(staging.stage_parsed(parsed))
    looked = star.lookup_keys(stage, star.dim_date(staging.distinct_hours(parsed)), star.dim_location(parsed),
                              star.dim_units(parsed))
    return looked.select("fetch_time", "hourly_time", "local_date", "date_sk", "location_sk",
                         "units_sk", "temperature_2m_actual", "precipitation_probability_actual")


def latest_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's latest request attempt."""
    return ingestion.latest_attempts(read_table(spark, tables_dir, "fetch_attempts"))


def star_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with coordinates and the actual date attached by key joins."""
    days = _days_once(_raw(spark, tables_dir))
    return star.star_join(star.newest_readings(days).select(*star.FACT_COLUMNS), star.dim_location(days),
                          star.dim_date(staging.hour_rows(days)))


# ------------------------------------------------------------------ quality

def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows breaking the fact's not-null rules."""
    return quality.check_not_null(_enriched(_raw(spark, tables_dir)).select(*star.FACT_COLUMNS))


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging hour values occurring more than once."""
    return quality.check_unique(_stage(_raw(spark, tables_dir)))


def _layers(raw: DataFrame, run_ts: str = FULL_BUILD_RUN_TS) -> dict[str, DataFrame]:
    parsed = _parsed_once(raw)
    stage = staging.stage_parsed(parsed)
    enriched = reliable_checkpoint(star.newest_readings(parsed))
    return {
        "stage_hourly": stage.select(*staging.STAGE_COLUMNS),
        "dim_date": star.dim_date(stage),
        "dim_location": star.dim_location(parsed),
        "dim_units": star.dim_units(parsed),
        "fact_readings": enriched.select(*star.FACT_COLUMNS),
        "daily_trends": star.daily_trends(enriched, run_ts),
    }


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared rule evaluated against the full build."""
    rules = read_table(spark, tables_dir, "quality_rules")
    return quality.quality_report(_layers(_raw(spark, tables_dir)), rules)


def layer_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per local date at staging, fact and mart."""
    raw = forecasts.distinct_raw(_raw(spark, tables_dir))
    parsed = _parsed_once(raw, carry=("fetch_fingerprint",))
    stage = staging.stage_parsed(parsed, carry=("fetch_fingerprint",))
    # Fact and mart rows are counted apart; the newest fetches are chosen once for both.
    enriched = reliable_checkpoint(star.newest_readings(parsed).drop(
        "weather_reading_sk", "units_sk", "temperature_2m_forecast", "precipitation_probability_forecast"))
    mart = star.daily_trends(enriched, FULL_BUILD_RUN_TS)
    return quality.layer_reconciliation(stage.select("local_date", "fetch_fingerprint"),
                                        enriched, mart)


def quarantine_bad_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot yield readings, with the first failing reason.

    The quarantined rows are also written to a quarantine folder, and the
    valid rows to a folder that staging can read.
    """
    valid, bad = quality.split_valid_payloads(_raw(spark, tables_dir))
    out = scratch_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    valid.write.mode("overwrite").parquet(os.path.join(out, "valid"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def dedupe_raw_fetches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated raw rows collapsed, with their copy counts."""
    return quality.dedupe_raw_fetches(_raw(spark, tables_dir))


def payload_schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly profile of payload forms and shapes."""
    return quality.payload_schema_drift(_raw(spark, tables_dir))


# -------------------------------------------------------------- incremental

def lookback_filter_job(spark: SparkSession, tables_dir: str,
                        as_of: str = REFRESH_AS_OF) -> DataFrame:
    """Staging rows inside the fact refresh lookback."""
    return lookback(_stage(_raw(spark, tables_dir)), "local_date",
                    incremental.LOOKBACK_DAYS, as_of)


def high_water_filter_job(spark: SparkSession, tables_dir: str,
                          cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Incoming staging rows at or after the newest date already loaded."""
    target = _stage(_raw_before(spark, tables_dir, cutoff))
    incoming = _stage(_raw(spark, tables_dir))
    return since_high_water(incoming, "local_date", target, "local_date")


def upsert_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mart built from earlier fetches merged with recomputed recent days."""
    target = star.daily_trends(_enriched(_raw_before(spark, tables_dir, MERGE_CUTOFF)),
                               MERGE_CUTOFF)
    # The merge reads the updates twice: for their keys and for their rows.
    updates = reliable_checkpoint(_daily_trends(spark, tables_dir, since=dt.date.fromisoformat(MERGE_FROM)))
    return upsert(target, updates, "trend_id")


def _full_build(wh: Warehouse, raw: DataFrame, run_ts: str) -> None:
    """Build every stored layer from ``raw``, replacing earlier contents."""
    staged = wh.stage_readings(incremental.staged_days(raw), "full-build")
    wh.overwrite("dim_date", star.dim_date(staging.hour_rows(staged)))
    wh.overwrite("dim_location", star.dim_location(staged))
    wh.overwrite("dim_units", star.dim_units(staged))
    wh.overwrite("fact_readings", star.newest_readings(staged))
    fact = wh.read("fact_readings")
    star_rows = star.star_join(fact, wh.read("dim_location"), wh.read("dim_date"))
    wh.overwrite("daily_trends", star.daily_trends(star_rows, run_ts))


def _layer_counts(wh: Warehouse) -> DataFrame:
    out = None
    for name in ("dim_date", "dim_location", "dim_units", "fact_readings", "daily_trends"):
        counted = wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def full_refresh_job(spark: SparkSession, tables_dir: str,
                     run_ts: str = FULL_BUILD_RUN_TS) -> DataFrame:
    """Rebuild every stored layer from the whole raw store; report row counts."""
    wh = Warehouse.fresh(spark, "full-refresh")
    _full_build(wh, _raw(spark, tables_dir), run_ts)
    return _layer_counts(wh)


def _refresh(spark: SparkSession, tables_dir: str, quality_rules: bool = False,
             snapshot_dims: bool = False) -> dict:
    """The scheduled daily run against a warehouse built before the cutoff."""
    wh = Warehouse.fresh(spark, "daily-run")
    raw_dir = wh.path("raw")
    all_raw = _raw(spark, tables_dir)
    append_raw(all_raw.where(F.col("fetch_time") < _ts(REFRESH_CUTOFF)), raw_dir)
    _full_build(wh, read_raw_store(spark, raw_dir), TARGET_RUN_TS)
    targets = ({name: wh.snapshot(f"dim_{name}") for name in ("date", "location", "units")}
               if snapshot_dims else {})
    # Land the day's batch; the stored dimensions already hold every member
    # of the earlier fetches, so only the batch's members need merging.
    batch = all_raw.where((F.col("fetch_time") >= _ts(REFRESH_CUTOFF))
                          & (F.col("fetch_time") < _ts(REFRESH_UNTIL)))
    append_raw(batch, raw_dir)
    result = run_daily_refresh(wh, batch, REFRESH_AS_OF, REFRESH_RUN_TS)
    if quality_rules:
        rules = read_table(spark, tables_dir, "quality_rules")
        layers = {n: wh.read(n) for n in ("dim_date", "dim_location", "dim_units",
                                          "fact_readings", "daily_trends")}
        layers["fact_readings"] = layers["fact_readings"].drop("local_date")
        layers["stage_hourly"] = wh.staged_readings().select(*staging.STAGE_COLUMNS)
        report = quality.quality_report(layers, rules).withColumn(
            "run_date", F.lit(dt.date.fromisoformat(REFRESH_AS_OF)))
        report.write.mode("append").partitionBy("run_date").parquet(wh.path("quality_results"))
    result.update(wh=wh, targets=targets)
    return result


def run_daily_refresh(wh: Warehouse, landed: DataFrame, as_of: str, run_ts: str) -> dict:
    """Refresh dimensions, then the fact, then the mart, with newly landed raw rows.

    ``landed`` holds the raw rows since the last run; rows that an earlier run had
    too change nothing.  They are staged once and stored by local date.  Dimensions
    merge every member among them.  The fact recomputes readings in the lookback from
    all staged readings of those dates; the mart recomputes whole recent days.  Both
    read and rewrite only the partitions of those dates, so that a run costs what
    its days cost.  A run that stopped is repaired by running it again.
    """
    staged = wh.stage_readings(incremental.staged_days(landed), as_of)
    refreshed = {}
    for name, members in (("date", star.dim_date(staging.hour_rows(staged))), ("location", star.dim_location(staged)),
                          ("units", star.dim_units(staged))):
        key = incremental.DIMENSION_KEYS[name]
        wh.overwrite(f"dim_{name}", incremental.refresh_dimension(wh.read(f"dim_{name}"), members, key))
        refreshed[name] = wh.read(f"dim_{name}")

    updates = wh.stage_copy(incremental.day_fact_updates(wh.staged_days(), as_of), "fact-updates")
    dates = incremental.dates_to_merge(wh.read("fact_readings"), updates)
    touched = wh.read_partitions("fact_readings", dates)
    merged_fact = incremental.refresh_fact(touched, updates.select(*touched.columns))
    wh.overwrite_partitions("fact_readings", merged_fact, covering=dates)

    star_rows = star.star_join(incremental.recent_fact(wh.read("fact_readings"), as_of),
                               refreshed["location"], refreshed["date"])
    trend_updates = incremental.trend_updates(star_rows, as_of, run_ts)
    trend_updates = wh.stage_copy(trend_updates, "trend-updates")
    days = [r[0] for r in trend_updates.select("reading_date").distinct().collect()]
    touched_mart = wh.read_partitions("daily_trends", days)
    wh.overwrite_partitions("daily_trends",
                            incremental.refresh_trends(touched_mart, trend_updates))
    return {"dims": refreshed}


def refresh_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension members after the daily refresh, flagged when new."""
    r = _refresh(spark, tables_dir, snapshot_dims=True)
    return incremental.dimension_changes(r["targets"], r["dims"])


def refresh_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact after the daily refresh."""
    r = _refresh(spark, tables_dir)
    return r["wh"].read("fact_readings").select(*star.FACT_COLUMNS)


def refresh_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart after the daily refresh."""
    r = _refresh(spark, tables_dir)
    return r["wh"].read("daily_trends")


def daily_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, refresh, check and export: the dashboard extract of the run."""
    r = _refresh(spark, tables_dir, quality_rules=True)
    wh = r["wh"]
    extract = reports.recent_trends(wh.read("daily_trends"), REFRESH_AS_OF)
    path = wh.path("report_extract")
    extract.write.mode("overwrite").parquet(path)
    return spark.read.schema(extract.schema).parquet(path)


def backfill_range_job(spark: SparkSession, tables_dir: str, start: str = BACKFILL_FROM,
                       end: str = BACKFILL_TO) -> DataFrame:
    """Rebuild fact and mart partitions for a range of local dates.

    Staging rows that compete for a reading share its UTC hour, so they are
    dated ``start - 2`` to ``end + 2``.  Readings in an unknown zone have no
    UTC hour and compete whatever their date, so all of them are ranked too.
    Only partitions inside the range are written.
    """
    wh = Warehouse.fresh(spark, "backfill")
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    in_range = F.col("local_date").between(F.lit(lo), F.lit(hi))
    near = incremental.staged_days(_raw(spark, tables_dir)).where(
        F.exists("hours", lambda h: h["hourly_time"].isNull())
        | F.col("local_date").between(F.lit(lo - dt.timedelta(days=2)), F.lit(hi + dt.timedelta(days=2))))
    winners = star.newest_readings(near)
    wh.overwrite_partitions("fact_readings", winners.where(in_range))
    mart = star.daily_trends(winners.where(
        F.col("date_actual").between(F.lit(lo), F.lit(hi))), FULL_BUILD_RUN_TS)
    wh.overwrite_partitions("daily_trends", mart)
    return wh.read("fact_readings").where(in_range)


def clustered_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact by local date, sorted by date key; profile its partitions."""
    wh = Warehouse.fresh(spark, "clustered")
    wh.overwrite("fact_readings", _enriched(_raw(spark, tables_dir)))
    stored = wh.read("fact_readings")
    return stored.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date_sk").alias("date_keys"))


def raw_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed batch to a raw store partitioned by fetch date."""
    raw_dir = scratch_dir(spark, "raw-store")
    append_raw(land_payloads(read_table(spark, tables_dir, "forecast_raw")), raw_dir)
    return read_raw_store(spark, raw_dir)


def reading_changes_since_job(spark: SparkSession, tables_dir: str,
                              since: str = REFRESH_CUTOFF) -> DataFrame:
    """Change feed of the fact between a build before ``since`` and now."""
    days = _days_once(_raw(spark, tables_dir))
    old = F.coalesce(F.col("fetch_time") < _ts(since), F.lit(False))
    # Readings of a pair of dates that nothing was fetched for since then are the same in
    # both builds.  There are as many pairs as the calendar has dates.
    pairs = staging.with_local_dates(staging.hour_rows(days.where(~old))).select(*star.DATE_COLUMNS).distinct()
    fetched = F.broadcast(pairs.select(guarded_key(pairs, star.DATE_COLUMNS).alias("of_dates")))

    def build(rows: DataFrame) -> DataFrame:
        fact = star.newest_readings(rows).select(*star.FACT_COLUMNS)
        return fact.join(fetched, fact["date_sk"].eqNullSafe(fetched["of_dates"]), "left_semi")

    changes = incremental_changes(build(days.where(old)), build(days))
    path = os.path.join(scratch_dir(spark, "changes"), "reading_changes")
    changes.write.mode("overwrite").parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def incremental_changes(before: DataFrame, after: DataFrame,
                        key: str = "weather_reading_sk") -> DataFrame:
    """Inserted, updated and deleted rows between two builds of a table."""
    cols = [c for c in after.columns if c != key]
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols]).withColumn("_in_b", F.lit(1))
    a = after.withColumn("_in_a", F.lit(1))
    joined = a.join(b, key, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    change = (F.when(F.col("_in_b").isNull(), F.lit("insert"))
              .when(F.col("_in_a").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    out = joined.withColumn("change", change).where(F.col("change").isNotNull())
    pick = [F.when(F.col("change") == "delete", F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)
            for c in cols]
    return out.select(key, *pick, "change")


# ---------------------------------------------------------------- analytics

def mixed_units_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart groups averaging readings recorded in several temperature units."""
    return analytics.mixed_units_days(_enriched(_raw(spark, tables_dir)))


def unit_switch_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart days that change when all readings are in one unit."""
    return analytics.unit_switch_impact(_enriched(_raw(spark, tables_dir)))


def split_site_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites carrying more than one location key."""
    return analytics.split_site_keys(_dim_location(spark, tables_dir))


def null_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings losing their location key through NULL attributes, per date."""
    parsed = _parsed_once(_raw(spark, tables_dir))
    stage = star.resolve_keys(staging.stage_parsed(parsed))
    return analytics.null_key_collisions(stage, star.newest_readings(parsed))


def location_first_last_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last fetch, fetches and days of every location key."""
    stage = star.resolve_keys(_stage(_raw(spark, tables_dir)))
    return analytics.location_first_last_seen(stage)


def daily_trends_fahrenheit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures per physical site in degrees F."""
    return _site_days(spark, tables_dir)


def moving_average_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily mean temperature per site."""
    return analytics.moving_average_7d(_site_days(spark, tables_dir))


def monthly_climate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climate summary per site."""
    return analytics.monthly_climate(_site_days(spark, tables_dir))


def hottest_days_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's three hottest days."""
    return analytics.hottest_days(_site_days(spark, tables_dir), k=3)


def coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days per site."""
    return analytics.coverage_gaps(_site_days(spark, tables_dir))


def degree_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly heating and cooling degree days per site."""
    return analytics.degree_days(_site_days(spark, tables_dir))


def temperature_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days far from their month's mean."""
    return analytics.temperature_anomalies(_site_days(spark, tables_dir))


def wet_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of wet days per site."""
    return analytics.wet_spells(_site_days(spark, tables_dir))


def temperature_swings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest day-to-day mean temperature changes per site."""
    return analytics.temperature_swings(_site_days(spark, tables_dir), k=5)


def diurnal_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature by local hour, per site and month."""
    return analytics.diurnal_profile(_enriched(_raw(spark, tables_dir)))


def hourly_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated temperatures for short gaps in hourly series."""
    return analytics.hourly_gap_fill(_enriched(_raw(spark, tables_dir)))


def _stage_f(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _distinct_parsed(spark, tables_dir)
    return forecasts.staged_f(staging.stage_parsed(parsed))


def forecast_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecast error per site."""
    return forecasts.forecast_accuracy(forecasts.forecast_pairs(_stage_f(spark, tables_dir)))


def forecast_skill_by_lead_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error per site and hours of lead."""
    return forecasts.forecast_skill_by_lead(forecasts.forecast_pairs(_stage_f(spark, tables_dir)))


def demand_outlook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's forecast for a day against its last seven days."""
    return forecasts.demand_outlook(_stage_f(spark, tables_dir), _site_days(spark, tables_dir))


def forecast_bias_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site linear correction from forecast to reported actual."""
    return forecasts.forecast_bias_correction(
        forecasts.forecast_pairs(_stage_f(spark, tables_dir)))


def forecast_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours reported by several fetches with first, last and spread."""
    stage = forecasts.staged_f(_stage(_raw(spark, tables_dir)))
    return forecasts.forecast_revisions(stage)


def late_fetch_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch lag distribution by insertion source."""
    parsed = _distinct_parsed(spark, tables_dir).where(F.col("fetch_time").isNotNull())
    return forecasts.late_fetch_report(parsed)


def site_unit_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of one temperature unit per site."""
    return forecasts.site_unit_periods(_distinct_parsed(spark, tables_dir))


def _wind_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.wind_hours(_distinct_parsed(spark, tables_dir, extra_series=True))


def temperature_wind_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site correlation of hourly temperature and wind speed."""
    return forecasts.temperature_wind_correlation(_wind_hours(spark, tables_dir))


def wind_risk_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days flagged for wind chill, high wind or still heat."""
    return forecasts.wind_risk_days(_wind_hours(spark, tables_dir))


def site_climate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites grouped by monthly temperature profile (k-means)."""
    return models.site_climate_clusters(_site_days(spark, tables_dir))


def next_day_temperature_model_job(spark: SparkSession, tables_dir: str,
                                   split: str = MODEL_SPLIT) -> DataFrame:
    """Held-out predictions of next-day high temperature."""
    highs = models.forecast_daily_highs(_stage_f(spark, tables_dir))
    features = reliable_checkpoint(models.next_day_features(_site_days(spark, tables_dir), highs))
    return models.next_day_temperature_model(features, split)


# --------------------------------------------------------------- ingestion

def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_sites")


def ingestion_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request outcomes per site."""
    return ingestion.ingestion_health(_attempts(spark, tables_dir))


def fetch_retry_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request attempts grouped into retry sessions."""
    return ingestion.fetch_retry_sessions(_attempts(spark, tables_dir))


def stale_sites_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Active sites without a recent successful fetch."""
    return ingestion.stale_sites(_sites(spark, tables_dir), _attempts(spark, tables_dir), as_of)


def site_registry_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue found in the site registry.

    Sites with missing or out-of-range coordinates are also left out of a
    fetch list written next to the issues.
    """
    sites = _sites(spark, tables_dir)
    out = scratch_dir(spark, "registry")
    ingestion.fetchable_sites(sites).write.mode("overwrite").parquet(
        os.path.join(out, "fetch_list"))
    return ingestion.registry_issues(sites)


def match_sites_to_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry sites matched to the payload coordinates they return."""
    return ingestion.match_sites_to_locations(_sites(spark, tables_dir),
                                              _dim_location(spark, tables_dir))


def site_daily_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours read, without a value and never fetched, per site and day."""
    return coverage.site_daily_coverage(staging.parse_payloads(_raw(spark, tables_dir)))


def backfill_requests_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Date ranges to fetch again per site, written as the loader's request list."""
    # Both the match of sites and the days covered come from these few rows.
    seen = reliable_checkpoint(_stage(_raw(spark, tables_dir)).select(*staging.LOCATION_COLUMNS, "local_date").distinct())
    sites = _sites(spark, tables_dir)
    matches = ingestion.match_sites_to_locations(sites, star.dim_location(seen))
    requests = coverage.backfill_requests(sites, matches, seen, as_of)
    return _export(spark, "backfill_requests", requests)


# -------------------------------------------------------------------- approx

def approx_distinct_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sites per fetch day."""
    return approx.approx_distinct_locations(staging.parse_payloads(_raw(spark, tables_dir)))


def approx_temperature_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature percentiles per site and month."""
    return approx.approx_temperature_quantiles(_enriched(_raw(spark, tables_dir)))


def approx_heavy_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with a large share of each month's payloads."""
    return approx.approx_heavy_sites(staging.parse_payloads(_raw(spark, tables_dir)))


# ----------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_dir(spark, name)
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def _await(query) -> None:
    try:
        query.processAllAvailable()
        query.awaitTermination()
    finally:
        query.stop()


def stream_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact kept current from the raw table read as a stream."""
    from stratus.streaming.refresh import start_stream_refresh
    wh = Warehouse.fresh(spark, "stream-refresh")
    _, checkpoint = _stream_dirs(spark, "stream-refresh-ckpt")
    _await(start_stream_refresh(spark, table_stream_path(tables_dir, "forecast_raw"), wh,
                                checkpoint, run_ts=FULL_BUILD_RUN_TS))
    return wh.read("fact_readings").select(*star.FACT_COLUMNS)


def stream_site_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site daily figures kept current from the raw stream."""
    from stratus.streaming.refresh import read_site_daily, start_stream_refresh
    wh = Warehouse.fresh(spark, "stream-site-daily")
    _, checkpoint = _stream_dirs(spark, "stream-site-daily-ckpt")
    _await(start_stream_refresh(spark, table_stream_path(tables_dir, "forecast_raw"), wh,
                                checkpoint, run_ts=FULL_BUILD_RUN_TS, site_daily=True))
    return read_site_daily(spark, wh)


def stream_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine sink filled from the raw stream."""
    from stratus.streaming.monitors import QUARANTINE, read_sink, start_stream_quarantine
    sink, checkpoint = _stream_dirs(spark, "stream-quarantine")
    _await(start_stream_quarantine(
        spark, table_stream_path(tables_dir, "forecast_raw"), sink, checkpoint))
    return read_sink(spark, sink, QUARANTINE)


def stream_latest_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest reported actual per site and hour, kept from the raw stream."""
    from stratus.streaming.monitors import read_upsert_sink, start_stream_latest_readings
    sink, checkpoint = _stream_dirs(spark, "stream-latest")
    _await(start_stream_latest_readings(
        spark, table_stream_path(tables_dir, "forecast_raw"), sink, checkpoint))
    return read_upsert_sink(spark, sink).select(
        "latitude", "longitude", "time_actual", "fetch_time", "temperature_2m_actual",
        "hourly_units_temperature_2m")


def stream_ingestion_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request outcomes kept current from the request log stream."""
    from stratus.streaming.monitors import read_upsert_sink, start_stream_ingestion_health
    sink, checkpoint = _stream_dirs(spark, "stream-health")
    _await(start_stream_ingestion_health(
        spark, table_stream_path(tables_dir, "fetch_attempts"), sink, checkpoint))
    return read_upsert_sink(spark, sink).select(
        "site_id", F.col("day").cast("date").alias("day"), "attempts", "successes", "failures",
        "timeouts", "avg_success_ms", "success_rate")
