"""Approximate aggregates with stated error bounds.

Sketches are mergeable, so each is built per partition and merged after
the shuffle: the cost per group is a fixed-size sketch, however many rows
the group holds.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stratus.functions.keys import hash_key
from stratus.plans.analytics import readings_f

SITE = ["latitude", "longitude"]
# HLL with 2^12 registers: relative standard error about 1.6%.  Small
# cardinalities stay in the sketch's exact list mode.
HLL_LG_K = 12
# Relative rank accuracy of the quantile sketch: 1 / 10000 of the group.
QUANTILE_ACCURACY = 10000
# Items that the frequent-items sketch tracks and returns, times the share asked
# for: its count error stays below a twentieth of that share, and more items are
# returned than can reach it.
HEAVY_TRACKED = 102.4
HEAVY_K = 3.2


def _site_token(lat: str = "latitude", lon: str = "longitude") -> F.Column:
    return hash_key([(F.col(lat), DoubleType()), (F.col(lon), DoubleType())])


def approx_distinct_locations(parsed: DataFrame) -> DataFrame:
    """Estimated distinct sites per UTC fetch day, with the exact payload count."""
    rows = parsed.where(F.col("fetch_time").isNotNull())
    site = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), _site_token())
    days = rows.groupBy(F.to_date("fetch_time").alias("fetch_date")).agg(
        F.hll_sketch_agg(site, HLL_LG_K).alias("_sketch"),
        F.count(F.lit(1)).alias("payloads"),
    )
    return days.select("fetch_date", F.hll_sketch_estimate("_sketch").alias("sites_estimate"),
                       "payloads")


def approx_temperature_quantiles(star: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly temperature (F)."""
    rows = readings_f(star).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("date_actual").isNotNull() & F.col("temp_f").isNotNull())
    q = F.percentile_approx("temp_f", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    grouped = rows.groupBy(*SITE, F.trunc("date_actual", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return grouped.select(*SITE, "month", "readings", F.col("_q")[0].alias("p10_f"),
                          F.col("_q")[1].alias("p50_f"), F.col("_q")[2].alias("p90_f"))


def approx_heavy_sites(parsed: DataFrame, share: float = 0.05) -> DataFrame:
    """Sites holding a large share of each month's payloads.

    A frequent-items sketch per month finds candidate heavy sites and
    estimates their counts; a site is reported when its estimate reaches
    ``share`` of the month's payloads, less a tenth for the sketch's error.
    The sketch grows as ``share`` falls; Spark refuses shares under about 0.0001.
    """
    rows = parsed.where(F.col("fetch_time").isNotNull() & F.col("latitude").isNotNull()
                        & F.col("longitude").isNotNull())
    # Doubles print in their shortest round-tripping form, so the site
    # text parses back to the same coordinates.
    site = F.concat_ws("|", F.col("latitude").cast("string"), F.col("longitude").cast("string"))
    months = rows.groupBy(F.trunc("fetch_time", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("month_payloads"),
        F.call_function("approx_top_k", site, F.lit(ceil(HEAVY_K / share)),
                        F.lit(ceil(HEAVY_TRACKED / share)))
        .alias("_top"),
    )
    items = months.select("month", "month_payloads", F.explode("_top").alias("_t"))
    # Every site at or above the share is kept even when its estimate is low by
    # the sketch's error, and sites below four fifths of it are dropped even when
    # it is high.
    floor = F.lit(0.9 * share) * F.col("month_payloads")
    parts = F.split(F.col("_t.item"), r"\|")
    return items.where(F.col("_t.count") >= floor).select(
        "month", parts[0].cast("double").alias("latitude"),
        parts[1].cast("double").alias("longitude"),
        F.col("_t.count").cast("bigint").alias("fetches_estimate"), "month_payloads")
