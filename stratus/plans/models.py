"""Learned models over site-day figures, trained with Spark ML.

Both models train on distributed DataFrames (``pyspark.ml``); features are
assembled with built-in column expressions and windows that are bounded per
site by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import local_date_of
from stratus.session import reliable_checkpoint

SITE = ["latitude", "longitude"]
MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def monthly_profiles(days: DataFrame) -> DataFrame:
    """Per site, mean daily temperature (F) for each calendar month.

    Every site with data has a profile.  The months it lacks take its overall
    mean, so a profile describes shape without inventing seasons.
    """
    monthly = (days.where(F.col("avg_f").isNotNull())
               .groupBy(*SITE, F.month("reading_date").alias("m"))
               .agg(F.avg("avg_f").alias("mean_f")))
    wide = monthly.groupBy(*SITE).pivot("m", list(range(1, 13))).agg(F.first("mean_f"))
    for m in range(1, 13):
        if str(m) not in wide.columns:
            wide = wide.withColumn(str(m), F.lit(None).cast("double"))
    present = sum(F.col(str(m)).isNotNull().cast("int") for m in range(1, 13))
    mean_all = F.aggregate(
        F.filter(F.array(*[F.col(str(m)) for m in range(1, 13)]), lambda x: x.isNotNull()),
        F.lit(0.0), lambda acc, x: acc + x) / present
    wide = wide.withColumn("_n", present).withColumn("_mean", mean_all)
    return wide.select(
        *SITE, *[F.coalesce(F.col(str(m)), F.col("_mean")).alias(MONTH_COLUMNS[m - 1])
                 for m in range(1, 13)],
        F.col("_n").alias("months_observed"))


def site_climate_clusters(days: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster sites by their monthly mean temperature profiles (k-means).

    Profiles are standardised per month before clustering.  Returns one row
    per site with temperatures: its cluster, annual mean, warmest-minus-coldest
    month range and months observed.
    """
    profiles = reliable_checkpoint(monthly_profiles(days))  # training reads them many times
    assembled = VectorAssembler(inputCols=MONTH_COLUMNS, outputCol="_raw").transform(profiles)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    # The block solver fails where fewer than k profiles differ.
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster", solver="row").fit(scaled)
    clustered = model.transform(scaled)
    months = [F.col(c) for c in MONTH_COLUMNS]
    return clustered.select(
        *SITE, F.col("cluster").cast("int").alias("cluster"),
        (sum(months) / F.lit(12.0)).alias("annual_mean_f"),
        (F.greatest(*months) - F.least(*months)).alias("seasonal_range_f"),
        "months_observed",
    )


def next_day_features(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per site-day d: recent actuals, the forecast for d+1, label.

    ``days`` holds site-day figures (``max_f`` etc.); ``forecasts`` holds
    per site and target date the forecast daily high issued the day before
    (``forecast_max_f``).  The label is the actual high of d+1.
    """
    w = Window.partitionBy(*SITE).orderBy(F.unix_date("reading_date"))
    w3 = w.rangeBetween(-2, 0)
    base = days.where(F.col("max_f").isNotNull()).select(
        *SITE, "reading_date", "max_f", "min_f", "avg_f",
        F.avg("max_f").over(w3).alias("max_f_3d"),
        F.lead("max_f").over(w).alias("_next_max"),
        F.lead("reading_date").over(w).alias("_next_date"),
    )
    labelled = base.withColumn(
        "label_max_f", F.when(F.datediff("_next_date", "reading_date") == 1, F.col("_next_max")))
    fc = forecasts.select(*SITE, F.date_sub("target_date", 1).alias("reading_date"),
                          "forecast_max_f")
    return labelled.join(fc, SITE + ["reading_date"]).drop("_next_max", "_next_date")


def forecast_daily_highs(stage_f: DataFrame) -> DataFrame:
    """Forecast daily high (F) per site and target local date.

    Taken from the newest fetch made before that date ended at the site: the
    max over its 24 forecast hours.  Later fetches (backfills) know the outcome
    and take no part.  Where the zone is unknown, the date ends in UTC.
    """
    fetched = F.coalesce(local_date_of(F.col("fetch_time"), F.col("timezone")), F.to_date("fetch_time"))
    rows = stage_f.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & F.col("local_date").isNotNull() & F.col("forecast_f").isNotNull()
                         & (fetched <= F.date_add("local_date", 1)))
    per_fetch = rows.groupBy(*SITE, F.date_add("local_date", 1).alias("target_date"),
                             "fetch_time").agg(F.max("forecast_f").alias("fmax"))
    return per_fetch.groupBy(*SITE, "target_date").agg(
        F.max_by("fmax", "fetch_time").alias("forecast_max_f"))


FEATURES = ["max_f", "min_f", "avg_f", "max_f_3d", "forecast_max_f"]


def next_day_temperature_model(features: DataFrame, split_date) -> DataFrame:
    """Fit next-day high on days before ``split_date``; score days from it.

    Returns the held-out days with the model's prediction, the service's own
    forecast and the actual high, so the gain over the raw forecast can be
    measured (``model_error_f`` against ``forecast_error_f``).
    """
    if isinstance(split_date, str):
        split_date = dt.date.fromisoformat(split_date)
    usable = features.where(F.col("label_max_f").isNotNull())
    for c in FEATURES:
        usable = usable.where(F.col(c).isNotNull())
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    data = assembler.transform(usable)
    cut = F.lit(split_date).cast("date")
    train = data.where(F.col("reading_date") < cut)
    test = data.where(F.col("reading_date") >= cut)
    model = LinearRegression(featuresCol="_features", labelCol="label_max_f",
                             predictionCol="predicted_max_f", regParam=0.01).fit(train)
    scored = model.transform(test)
    return scored.select(
        *SITE, F.date_add("reading_date", 1).alias("target_date"),
        "predicted_max_f", "forecast_max_f", F.col("label_max_f").alias("actual_max_f"),
        F.abs(F.col("predicted_max_f") - F.col("label_max_f")).alias("model_error_f"),
        F.abs(F.col("forecast_max_f") - F.col("label_max_f")).alias("forecast_error_f"),
    )
