"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import scratch_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Spark's bound on the bytes of a batch that Python helpers get.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str, compression: str = "snappy", batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return the written copy.

    Several steps can then read one result without computing it again, and a
    lost executor costs only its running tasks, as the copy is on storage
    that every executor reaches.

    Python helpers in ``df`` get up to 10,000 rows at once, however large the rows are;
    ``batch_bytes`` bounds the bytes of such a batch too.
    """
    path = scratch_dir(df.sparkSession, name) + "/table"
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_BYTES)
    if batch_bytes:
        conf.set(_BATCH_BYTES, str(batch_bytes))
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        if batch_bytes:
            conf.set(_BATCH_BYTES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
