"""Nearest-neighbour join of sites.

The search widens: first the map cells around a site, then ever larger ones up to the whole
globe, each time only for the sites that are still open. A neighbour counts as found when
nothing outside the searched cells can be as near.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqzone.session import deal, store

EARTH_KM = 6371.0
# Cells around the globe at each step of the search: 0.09, 0.7 and 5.6 degrees wide.
SEARCH_CELLS = (4096, 512, 64)
SITES_PER_TASK = 250_000


def distance_km(lon: Column, lat: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    h = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return F.lit(2 * EARTH_KM) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def nearest(points: DataFrame, targets: DataFrame, same: list[str], ties: list[str],
            cells: tuple[int, ...] = SEARCH_CELLS) -> DataFrame:
    """``points`` with the ``distance_km`` and the columns of the nearest target that has the same values in ``same``.

    ``points`` has ``lon`` and ``lat``, no nulls and no repeated rows; ``targets`` has ``to_lon`` and
    ``to_lat``. Distances are compared in whole metres, ties by the columns ``ties``. Without any
    such target the added columns are NULL.
    """
    key, added = points.columns, [c for c in targets.columns if c not in same]
    km = distance_km(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    near = F.when(F.col("to_lon").isNotNull(), F.struct(
        F.round(km * 1000).alias("metres"), *ties, km.alias("distance_km"), *(c for c in added if c not in ties)))
    size = points.count() if same else 0
    open_, done = points, []
    for n in (*cells, 2):  # the cells around a site in a globe of two by two are all there are
        width = 360.0 / n
        x, y = (lambda lon: F.floor(lon / width)), (lambda lat: F.floor(lat / width))
        around = F.explode(F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda dx: F.transform(
            F.sequence(F.lit(-1), F.lit(1)), lambda dy: F.struct(
                F.pmod(x(F.col("lon")) + dx, F.lit(n)).alias("x"), (y(F.col("lat")) + dy).alias("y")))))))
        placed = targets.select("*", F.struct(F.pmod(x(F.col("to_lon")), F.lit(n)).alias("x"), y(F.col("to_lat")).alias("y")).alias("cell"))
        spread = _dealt(open_, size, same).select("*", around.alias("cell"))
        found = spread.join(_dealt(placed, size, same), [*same, "cell"], "left").groupBy(*key).agg(F.min(near).alias("near"))
        # Everything outside the searched cells is at least one cell away, in latitude or across the meridians.
        edge = math.radians(width)
        reach = F.lit(EARTH_KM * 1000) * F.least(F.lit(edge), F.asin(F.cos(F.radians("lat")) * math.sin(edge)))
        sure = F.lit(True) if n == 2 else F.coalesce(F.col("near.metres") + 1 < reach, F.lit(False))
        tried = store(found.select(*key, "near.distance_km", *(F.col(f"near.{c}") for c in added), sure.alias("sure")))
        done.append(tried.where("sure").drop("sure"))
        open_ = tried.where("NOT sure").select(*key)
        if open_.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def _dealt(sites: DataFrame, size: int, same: list[str]) -> DataFrame:
    """Sites dealt by the columns ``same``, so that those of a point and its targets meet without shuffling each cell searched."""
    return deal(sites, size, SITES_PER_TASK, same) if same else sites


def with_nearest_wind(sites: DataFrame, cells: tuple[int, ...] = SEARCH_CELLS) -> DataFrame:
    """Every PM2.5 value with the wind speed measured nearest to it at the same time.

    ``sites`` has ``lon``, ``lat``, ``measured_at``, ``pm25`` and ``wind_speed``, once per position
    and time. A site with wind of its own takes that. Of sites equally near, that with the smaller
    position counts. Where no site has wind at the time, the four added columns are NULL.
    """
    sites = store(sites)
    key = ["lon", "lat", "measured_at", "pm25"]
    own = sites.where("pm25 IS NOT NULL AND wind_speed IS NOT NULL").select(
        *key, "wind_speed", F.col("lon").alias("wind_lon"), F.col("lat").alias("wind_lat"), F.lit(0.0).alias("distance_km"))
    winds = sites.where("wind_speed IS NOT NULL").select(
        "measured_at", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "wind_speed")
    without = sites.where("pm25 IS NOT NULL AND wind_speed IS NULL").select(*key)
    return own.unionByName(nearest(without, winds, ["measured_at"], ["to_lon", "to_lat"], cells)
                           .withColumnsRenamed({"to_lon": "wind_lon", "to_lat": "wind_lat"}))


def site_values(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 and wind speed of every position and time."""
    placed = readings.where("lon IS NOT NULL AND lat IS NOT NULL AND measured_at IS NOT NULL")
    return placed.where(F.col("pollutant").isin("pm25", "wind_speed")).groupBy("lon", "lat", "measured_at").agg(
        *(F.avg(F.when(F.col("pollutant") == p, F.col("value"))).alias(p) for p in ("pm25", "wind_speed")))
