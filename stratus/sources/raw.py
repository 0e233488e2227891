"""The raw store of fetched payloads and the other landing tables.

Reads always pass an explicit schema, so nothing is inferred and a scan
reads only the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

RAW_SCHEMA = StructType([
    StructField("fetch_time", TimestampNTZType()),
    StructField("raw_json_response", StringType()),
    StructField("insertion_source", StringType()),
])

SITES_SCHEMA = StructType([
    StructField("site_id", LongType()),
    StructField("site_name", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("timezone", StringType()),
    StructField("temperature_unit", StringType()),
    StructField("hourly_variables", ArrayType(StringType())),
    StructField("past_days", IntegerType()),
    StructField("forecast_days", IntegerType()),
    StructField("active", BooleanType()),
    StructField("added_at", TimestampNTZType()),
])

ATTEMPTS_SCHEMA = StructType([
    StructField("attempt_id", LongType()),
    StructField("site_id", LongType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("status_code", IntegerType()),
    StructField("elapsed_ms", IntegerType()),
    StructField("response_bytes", LongType()),
    StructField("error_text", StringType()),
    StructField("worker", StringType()),
])

RULES_SCHEMA = StructType([
    StructField("rule_id", LongType()),
    StructField("model_name", StringType()),
    StructField("column_name", StringType()),
    StructField("rule_name", StringType()),
    StructField("severity", StringType()),
])

TABLE_SCHEMAS = {
    "forecast_raw": RAW_SCHEMA,
    "weather_sites": SITES_SCHEMA,
    "fetch_attempts": ATTEMPTS_SCHEMA,
    "quality_rules": RULES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landing table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def table_stream_path(tables_dir: str, name: str) -> str:
    """A landing table as the source of a file stream.

    The stream source takes a folder, or a pattern for files or folders.  As a
    pattern for just its own name, a table may be one file or a folder of many.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw payload table."""
    return read_table(spark, tables_dir, "forecast_raw")


def land_payloads(payloads: DataFrame, source: str | None = None,
                  fetch_time=None) -> DataFrame:
    """Shape landed payload text as raw rows.

    ``payloads`` holds a ``raw_json_response`` text column (for example from
    ``spark.read.text(folder, wholetext=True)`` renamed); ``fetch_time`` and
    ``insertion_source`` are taken from the frame when present, otherwise
    from the arguments.  The text is never parsed or altered here.
    """
    cols = payloads.columns
    ft = F.col("fetch_time") if "fetch_time" in cols else F.lit(fetch_time)
    src = F.col("insertion_source") if "insertion_source" in cols else F.lit(source)
    return payloads.select(
        ft.cast("timestamp_ntz").alias("fetch_time"),
        F.col("raw_json_response").cast("string").alias("raw_json_response"),
        src.cast("string").alias("insertion_source"),
    )


def with_fetch_date(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``fetch_date``, the UTC calendar date of ``fetch_time``."""
    return raw.select(*RAW_SCHEMA.fieldNames(), F.to_date("fetch_time").alias("fetch_date"))


def append_raw(raw: DataFrame, raw_dir: str) -> None:
    """Append a landed batch to the raw store, partitioned by fetch date.

    Append only: earlier files are never rewritten, so landing the same batch
    twice stores every row twice.  Rows are grouped by fetch date first, so
    each date folder gets few, large files.
    """
    (with_fetch_date(raw).hint("rebalance", "fetch_date")
     .write.mode("append").partitionBy("fetch_date").parquet(raw_dir))


def read_raw_store(spark: SparkSession, raw_dir: str, since_fetch_date=None,
                   before_fetch_date=None) -> DataFrame:
    """Scan the raw store; fetch-date bounds become partition filters."""
    schema = StructType(RAW_SCHEMA.fields + [StructField("fetch_date", StringType())])
    df = spark.read.schema(schema).parquet(raw_dir).withColumn(
        "fetch_date", F.col("fetch_date").cast("date"))
    if since_fetch_date is not None:
        df = df.where(F.col("fetch_date") >= F.lit(since_fetch_date).cast("date"))
    if before_fetch_date is not None:
        df = df.where(F.col("fetch_date") < F.lit(before_fetch_date).cast("date"))
    return df


# Equivalent SQL (DuckDB) for one landed batch as the raw store returns it.
RAW_LANDING_SQL = """
SELECT fetch_time, raw_json_response, insertion_source, CAST(fetch_time AS DATE) AS fetch_date
FROM forecast_raw
"""
