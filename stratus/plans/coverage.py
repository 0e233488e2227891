"""What the raw store covers: hours with readings per site, and dates to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import parse_label
from stratus.operators.filters import as_date
from stratus.operators.runs import date_gaps
from stratus.plans.ingestion import fetchable_sites
from stratus.plans.staging import unnest_payload_hours

SITE = ["latitude", "longitude"]
HOURS_PER_DAY = 24


def site_daily_coverage(parsed: DataFrame) -> DataFrame:
    """Per site and local date: hours read, hours without a value, hours never fetched.

    Every payload marks the hours that it labels, and those it has a temperature for,
    as bits of two numbers.  Merging the numbers of all fetches with OR is cheap
    before the shuffle, repeated fetches change nothing, and a later fetch can only add
    hours.  Dates between a site's first and last one appear even without a payload.
    """
    hours = unnest_payload_hours(parsed.where("latitude IS NOT NULL AND longitude IS NOT NULL"), keep=SITE)
    label = parse_label(F.col("time_actual"))
    bit = F.call_function("shiftleft", F.lit(1), F.hour(label))
    days = hours.where(label.isNotNull()).groupBy(*SITE, F.to_date(label).alias("local_date")).agg(
        F.bit_or(bit).alias("labelled"),
        F.bit_or(F.when(F.col("temperature_actual").try_cast("double").isNotNull(), bit).otherwise(0)).alias("read"))
    # Each day also stands for the days without a payload that follow it.
    following = F.lead("local_date").over(Window.partitionBy(*SITE).orderBy("local_date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("local_date"))
    calendar = days.withColumn("until", until).select(
        *SITE, "labelled", "read", F.posexplode(F.sequence("local_date", "until")).alias("later", "local_date"))

    def count(bits):
        return F.when(F.col("later") == 0, F.bit_count(bits)).otherwise(0).cast("long")

    labelled, read = count(F.col("labelled")), count(F.col("read"))
    return calendar.select(
        *SITE, "local_date", F.lit(HOURS_PER_DAY).cast("long").alias("hours_expected"), read.alias("hours_read"),
        (labelled - read).alias("hours_outage"), (F.lit(HOURS_PER_DAY) - labelled).alias("hours_missed"))


def backfill_requests(sites: DataFrame, matches: DataFrame, stage: DataFrame, as_of) -> DataFrame:
    """Requests for every date of an active site that no readable payload covers.

    ``matches`` gives the payload coordinates of registry sites, ``stage`` the staging
    rows of all payloads.  A site's span runs from the day it was added to the day
    before ``as_of``; one row per run of uncovered dates in it.  A site that never
    delivered gets its whole span.
    """
    end = as_date(as_of)
    active = fetchable_sites(sites).withColumn("first", F.to_date("added_at")).where(F.col("first") < end)
    covered = stage.where("latitude IS NOT NULL AND longitude IS NOT NULL AND local_date IS NOT NULL").select(
        F.col("latitude").alias("matched_latitude"), F.col("longitude").alias("matched_longitude"), "local_date").distinct()
    delivered = (active.select("site_id", "first").join(matches.drop("distance_km"), "site_id")
                 .join(covered, ["matched_latitude", "matched_longitude"])
                 .where(F.col("local_date").between(F.col("first"), F.date_sub(end, 1))).select("site_id", "local_date"))
    # The days around the span stand in as covered, so that all its holes are gaps.
    around = active.select("site_id", F.explode(F.array(F.date_sub("first", 1), end)).alias("local_date"))
    gaps = date_gaps(delivered.unionByName(around), ["site_id"], "local_date")
    return active.join(gaps, "site_id").select(
        "site_id", "latitude", "longitude", "timezone", "temperature_unit", "hourly_variables",
        F.col("gap_start").alias("start_date"), F.col("gap_end").alias("end_date"), F.col("gap_days").alias("days"))
