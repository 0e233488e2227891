"""Local wall-clock labels, time zones and UTC instants.

Instants are held as UTC-valued ``TIMESTAMP_NTZ``: conversions name both
zones explicitly, so no result depends on the session time zone.

``convert_timezone`` follows java.time rules, which are the ones the
warehouse wants: a wall time inside a spring-forward gap moves forward by
the gap, and an ambiguous autumn wall time takes the earlier instant.  It
raises on an unknown zone, so every conversion is guarded by
``zone_is_valid``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour labels of the forecast service: local wall time, minute precision.
LABEL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def zone_is_valid(zone: Column) -> Column:
    """True when ``zone`` names a zone java.time knows (NULL zone: false).

    ``try_reflect`` asks ``java.time.ZoneId.of`` and yields NULL instead of
    raising, which keeps bad zones from failing a whole job.
    """
    resolved = F.call_function("try_reflect", F.lit("java.time.ZoneId"), F.lit("of"), zone)
    return F.coalesce(resolved.isNotNull(), F.lit(False))


def parse_label(label: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` wall-clock label to TIMESTAMP_NTZ; NULL if bad."""
    return F.when(label.rlike(LABEL_PATTERN), label.try_cast("timestamp_ntz"))


def local_to_utc(local_ntz: Column, zone: Column, zone_ok: Column | None = None) -> Column:
    """Wall time in ``zone`` to the UTC instant (NTZ); NULL for a bad zone.

    ``zone_ok`` may carry a precomputed ``zone_is_valid(zone)``, so that a
    zone shared by many rows is checked once.
    """
    ok = zone_is_valid(zone) if zone_ok is None else zone_ok
    return F.when(ok & local_ntz.isNotNull(),
                  F.convert_timezone(zone, F.lit("UTC"), local_ntz))


def utc_to_local(utc_ntz: Column, zone: Column, zone_ok: Column | None = None) -> Column:
    """UTC instant (NTZ) to wall time in ``zone``; NULL for a bad zone."""
    ok = zone_is_valid(zone) if zone_ok is None else zone_ok
    return F.when(ok & utc_ntz.isNotNull(),
                  F.convert_timezone(F.lit("UTC"), zone, utc_ntz))


def local_date_of(utc_ntz: Column, zone: Column, zone_ok: Column | None = None) -> Column:
    """Calendar date, in ``zone``, of a UTC instant."""
    return F.to_date(utc_to_local(utc_ntz, zone, zone_ok))
