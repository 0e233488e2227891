"""Hourly weather warehouse on Spark.

Raw fetched payloads are flattened into typed, zone-correct hourly readings,
modelled as a star schema (date, location and units dimensions around an
hourly fact), rolled up into a daily mart, refreshed incrementally as late or
corrected fetches arrive, checked against declared quality rules and
reported.  Everything is expressed as DataFrame transformations so Catalyst
plans the work and executors do it; nothing passes whole through the driver.

Layout:

* ``functions`` - column expressions (payload parsing, time zones, hashed
  keys, calendar parts, unit conversion).
* ``operators`` - generic DataFrame operators that take column names
  (paired unnest, lookbacks, latest-per-key, upsert, runs and sessions, ...).
* ``sources`` - reading and writing the raw store and the stored layers.
* ``plans`` - the weather models, reports, checks and analyses.
* ``streaming`` - Structured Streaming versions of the refresh jobs.
* ``jobs`` - one entry point per job, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
