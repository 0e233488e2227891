"""Great-circle distances and nearest-neighbour matching within a radius."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, lam = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def _cell(lat: Column, lon: Column, size: float) -> list[Column]:
    return [F.floor(c / F.lit(size)).cast("long") for c in _unit_vector(lat, lon)]


def nearest_within(points: DataFrame, point_key: str, lat: str, lon: str,
                   candidates: DataFrame, cand_lat: str, cand_lon: str,
                   max_km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Nearest candidate within ``max_km`` of each point, by equi-join on cells.

    Points and candidates are placed on a 3-D grid over their unit vectors
    with cells at least as wide as the chord of ``max_km``, so any candidate
    within range lies in one of the 27 cells around a point.  Each point
    probes those cells through an equi-join: no cross join, and the work per
    point is bounded by candidate density, not by the number of candidates.
    Ties go to the smaller candidate latitude, then longitude.

    Returns one row per matched point: ``point_key``, ``matched_latitude``,
    ``matched_longitude``, ``distance_km``.
    """
    chord = 2.0 * math.sin(max_km / (2.0 * radius_km))
    size = chord * 1.01
    cands = (candidates.select(F.col(cand_lat).alias("_clat"), F.col(cand_lon).alias("_clon"))
             .where(F.col("_clat").isNotNull() & F.col("_clon").isNotNull()).distinct()
             .select("_clat", "_clon",
                     *[c.alias(n) for c, n in zip(_cell(F.col("_clat"), F.col("_clon"), size),
                                                  ("_cx", "_cy", "_cz"))]))
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    px, py, pz = _cell(F.col(lat), F.col(lon), size)
    probes = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
              .select(point_key, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"),
                      px.alias("_px"), py.alias("_py"), pz.alias("_pz"))
              .withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
              .withColumn("_dz", F.explode(offsets))
              .select(point_key, "_plat", "_plon",
                      (F.col("_px") + F.col("_dx")).alias("_cx"),
                      (F.col("_py") + F.col("_dy")).alias("_cy"),
                      (F.col("_pz") + F.col("_dz")).alias("_cz")))
    pairs = probes.join(cands, ["_cx", "_cy", "_cz"])
    pairs = pairs.withColumn("distance_km", haversine_km(
        F.col("_plat"), F.col("_plon"), F.col("_clat"), F.col("_clon"), radius_km))
    near = pairs.where(F.col("distance_km") <= F.lit(max_km))
    w = Window.partitionBy(point_key).orderBy("distance_km", "_clat", "_clon")
    best = near.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select(point_key, F.col("_clat").alias("matched_latitude"),
                       F.col("_clon").alias("matched_longitude"), "distance_km")
