"""Stored warehouse layers on plain Parquet.

No transactional table format is assumed.  Readers still see every row exactly once,
whenever a writer stops:

* A layer lies in a folder of its own version.  Replacing it whole writes a new
  folder, and the layer's journal names the new one only once it is complete.
* Replacing some partitions writes their new rows to a scratch folder first.  The
  journal then notes that these partitions are being switched, and readers take
  their rows from the scratch folder until the switch is noted as done.  The next
  writer of the layer finishes a switch that was left halfway.

Earlier versions and scratch folders are never deleted here, as a running query may
still read them; remove them when no job runs.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

from stratus.plans.staging import hour_rows
from stratus.session import scratch_dir

_s, _d, _l, _dt, _ts, _b = (StringType(), DoubleType(), LongType(), DateType(),
                            TimestampNTZType(), BooleanType())


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


DIM_DATE_SCHEMA = _schema(
    ("date_sk", _s), ("date_actual", _dt), ("date_forecast", _dt),
    *[(f"{p}_actual", _l) for p in ("year", "quarter", "month", "day", "week", "dayofweek",
                                     "dayofyear")],
    ("is_weekend_actual", _b),
    *[(f"{p}_forecast", _l) for p in ("year", "quarter", "month", "day", "week", "dayofweek",
                                       "dayofyear")],
    ("is_weekend_forecast", _b),
)
DIM_LOCATION_SCHEMA = _schema(("location_sk", _s), ("latitude", _d), ("longitude", _d),
                              ("elevation", _d), ("timezone", _s),
                              ("timezone_abbreviation", _s))
DIM_UNITS_SCHEMA = _schema(("units_sk", _s), ("hourly_units_time", _s),
                           ("hourly_units_temperature_2m", _s),
                           ("hourly_units_precipitation_probability", _s))
FACT_SCHEMA = _schema(("weather_reading_sk", _s), ("date_sk", _s), ("location_sk", _s),
                      ("units_sk", _s), ("hourly_time", _ts), ("temperature_2m_actual", _d),
                      ("temperature_2m_forecast", _d), ("precipitation_probability_actual", _l),
                      ("precipitation_probability_forecast", _l), ("local_date", _dt))
MART_SCHEMA = _schema(("trend_id", _s), ("reading_date", _dt), ("location_latitude", _d),
                      ("location_longitude", _d), ("avg_temperature", _d),
                      ("max_temperature", _d), ("min_temperature", _d),
                      ("avg_precipitation_chance", _d), ("mart_updated_at", _ts))

# Staged readings of a payload and date, as refreshes read them back.
STAGED_SCHEMA = _schema(
    ("fetch_time", _ts), ("insertion_source", _s), ("latitude", _d), ("longitude", _d),
    ("generationtime_ms", _d), ("utc_offset_seconds", _l), ("timezone", _s),
    ("timezone_abbreviation", _s), ("elevation", _d), ("hourly_units_time", _s),
    ("hourly_units_temperature_2m", _s), ("hourly_units_precipitation_probability", _s),
    ("hours", ArrayType(_schema(
        ("hourly_time", _ts), ("fetch_time", _ts), ("time_forecast", _ts),
        ("temperature_2m_actual", _d), ("temperature_2m_forecast", _d),
        ("precipitation_probability_actual", _l), ("precipitation_probability_forecast", _l),
        ("local_date", _dt)))),
    ("local_date", _dt))
JOURNAL_SCHEMA = _schema(("step", _l), ("version", _s), ("switching", _s),
                         ("partitions", ArrayType(StringType())))

LAYERS = {
    "dim_date": (DIM_DATE_SCHEMA, None),
    "dim_location": (DIM_LOCATION_SCHEMA, None),
    "dim_units": (DIM_UNITS_SCHEMA, None),
    "fact_readings": (FACT_SCHEMA, "local_date"),
    "daily_trends": (MART_SCHEMA, "reading_date"),
}


@dataclass
class Warehouse:
    """Folder layout of the stored layers under one root."""

    spark: SparkSession
    root: str
    journals: dict = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> Warehouse:
        """A new, empty warehouse under the shared checkpoint folder."""
        return cls(spark, scratch_dir(spark, name))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _scratch(self, tag: str) -> str:
        return os.path.join(self.root, "_scratch", f"{tag}-{uuid.uuid4().hex[:12]}")

    # -------------------------------------------------------------- journal

    def _journal(self, name: str) -> Row | None:
        """The newest journal entry of a layer (remembered once read)."""
        if name not in self.journals:
            try:
                entries = self.spark.read.schema(JOURNAL_SCHEMA).parquet(self.path(f"_journal/{name}"))
                self.journals[name] = entries.orderBy(F.desc("step")).first()
            except AnalysisException:  # nothing stored yet
                self.journals[name] = None
        return self.journals[name]

    def _note(self, name: str, version: str, switching: str | None = None, partitions=None) -> None:
        last = self._journal(name)
        entry = Row(**dict(zip(JOURNAL_SCHEMA.names, (last.step + 1 if last else 0, version, switching, partitions))))
        (self.spark.createDataFrame([entry], JOURNAL_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.path(f"_journal/{name}")))
        self.journals[name] = entry

    def exists(self, name: str) -> bool:
        """True when the layer has been written."""
        return self._journal(name) is not None

    def layer_path(self, name: str) -> str:
        """Folder that holds the layer's files now."""
        return os.path.join(self.path(name), self._journal(name).version)

    # ---------------------------------------------------------------- reads

    def read(self, name: str) -> DataFrame:
        """Read a stored layer with its declared schema (empty if absent)."""
        schema, part = LAYERS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.layer_path(name)).select(*schema.fieldNames())
        entry = self._journal(name)
        if entry.switching:
            switched = self.spark.read.schema(schema).parquet(entry.switching)
            df = df.where(~_in_partitions(part, entry.partitions)).unionByName(switched)
        return df

    def read_partitions(self, name: str, wanted: list) -> DataFrame:
        """Stored rows of the partitions listed in ``wanted``.

        The values (dates) become a partition filter that prunes the scan to
        those folders.
        """
        return self.read(name).where(_in_partitions(LAYERS[name][1], wanted))

    def stage_copy(self, df: DataFrame, tag: str) -> DataFrame:
        """Write to a fresh scratch folder and read back (cuts the lineage)."""
        tmp = self._scratch(tag)
        df.write.mode("overwrite").parquet(tmp)
        return self.spark.read.schema(df.schema).parquet(tmp)

    def snapshot(self, name: str) -> DataFrame:
        """A layer as it is now, unaffected by later rewrites."""
        if LAYERS[name][1] is None:
            return self.read(name)  # its folder is never written again
        return self.stage_copy(self.read(name), f"snapshot-{name}")

    # --------------------------------------------------------------- writes

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a layer whole (dimensions, full builds)."""
        schema, part = LAYERS[name]
        version = f"version-{uuid.uuid4().hex[:12]}"
        writer = _clustered(df.select(*schema.fieldNames()), part).write
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(os.path.join(self.path(name), version))
        self._note(name, version)

    def overwrite_partitions(self, name: str, df: DataFrame, covering=(), arrange=None,
                             expected: dict | None = None) -> None:
        """Replace the partitions ``df`` holds rows for, and those in ``covering``.

        A partition that is covered but has no rows left is emptied.  ``arrange``
        says how the rows are dealt to files, by default like any write.  If
        ``expected`` gives row counts by partition, other counts stop the switch.
        """
        schema, part = LAYERS[name]
        rows = df.select(*schema.fieldNames())
        if not self.exists(name):
            return self.overwrite(name, rows)
        scratch = self._scratch(name)
        rows.write.parquet(scratch)  # reads the layer as it still is
        self.finish_switch(name)
        found = dict(self.spark.read.schema(schema).parquet(scratch).groupBy(part).count().collect())
        if expected is not None and found != expected:
            raise ValueError(f"the new files of {name} don't hold the rows of the old ones")
        dates = {None if d is None else str(d) for d in {*covering, *found}}
        self._note(name, self._journal(name).version, scratch, list(dates))
        self.finish_switch(name, arrange)

    def finish_switch(self, name: str, arrange=None) -> None:
        """Bring the layer's own files up to date with a noted switch."""
        schema, part = LAYERS[name]
        entry = self._journal(name)
        if not entry.switching:
            return
        rows = self.spark.read.schema(schema).parquet(entry.switching)
        arranged = arrange(rows) if arrange else _clustered(rows, part)
        (arranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(self.layer_path(name)))
        left = {r[0] for r in rows.select(F.col(part).cast("string")).distinct().collect()}
        empty = rows.drop(part).limit(0).coalesce(1)
        for value in set(entry.partitions) - left:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            empty.write.mode("overwrite").parquet(f"{self.layer_path(name)}/{part}={folder}")
        self._note(name, entry.version)

    # ------------------------------------------------------ staged readings

    def stage_readings(self, days: DataFrame, load: str) -> DataFrame:
        """Store the staged readings of one load by local date, and return them.

        ``days`` is ``payload_days`` output: the hours of a payload are stored side by
        side in one row.  Staging a load again replaces it, so that a repeated run
        counts once.
        """
        path = self.path(f"staged_readings/load={load}")
        (days.select(*STAGED_SCHEMA.fieldNames()).hint("rebalance", "local_date")
         .sortWithinPartitions("local_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("local_date").parquet(path))
        return self.spark.read.schema(STAGED_SCHEMA).parquet(path)

    def staged_readings(self) -> DataFrame:
        """Staged readings of all loads, a row per hour."""
        return hour_rows(self.staged_days())

    def staged_days(self) -> DataFrame:
        """Staged readings as they are stored; filters on ``local_date`` prune folders."""
        staged = self.spark.read.schema(STAGED_SCHEMA).parquet(self.path("staged_readings"))
        return staged.select(*STAGED_SCHEMA.fieldNames())


def _in_partitions(part: str, values) -> Column:
    """Whether a row lies in one of the partitions (dates, text or NULL)."""
    dates = [v if isinstance(v, dt.date) else dt.date.fromisoformat(v) for v in values if v is not None]
    col = F.col(part)
    return F.coalesce(col.isin(dates), F.lit(False)) | (col.isNull() if None in values else F.lit(False))


def _clustered(df: DataFrame, part: str | None) -> DataFrame:
    """Group rows for storage: by partition column, then by the clustering key.

    A rebalance on the partition column lets adaptive execution split a
    very large date over several tasks (and files) and merge small ones, with
    no sampling pass over the input; each file comes out sorted by the
    clustering key.
    """
    if part == "local_date":
        return df.hint("rebalance", "local_date").sortWithinPartitions("local_date", "date_sk")
    if part == "reading_date":
        return df.hint("rebalance", "reading_date").sortWithinPartitions("reading_date",
                                                                          "trend_id")
    return df
