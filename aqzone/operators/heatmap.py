"""Daily map of a pollutant on an even grid, estimated between the stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqzone import settings
from aqzone.operators.nearest import distance_km


def daily_heatmap(readings: DataFrame, pollutant: str = "pm25", box=settings.MONITOR_BOX,
                  step: float = settings.HEATMAP_STEP, least_km: float = settings.HEATMAP_LEAST_KM) -> DataFrame:
    """One row per day and grid point: the day's site means weighted by the inverse square of their distance.

    A site is a position; sites outside the box count too. Site means are dealt to tasks by day
    and grid column before they are spread over the grid, so the spread rows are never shuffled.
    """
    west, south, east, north = box
    columns, rows = round((east - west) / step), round((north - south) / step)
    placed = readings.where((F.col("pollutant") == pollutant) & F.col("measured_at").isNotNull()
                            & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    sites = placed.groupBy(F.to_date("measured_at").alias("measured_date"), F.col("lon").alias("site_lon"),
                           F.col("lat").alias("site_lat")).agg(F.avg("value").alias("value"))
    spread = (sites.select("*", F.explode(F.sequence(F.lit(0), F.lit(columns))).alias("grid_x"))
              .repartition("measured_date", "grid_x")
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(rows))).alias("grid_y")))
    lon, lat = F.lit(west) + F.lit(step) * F.col("grid_x"), F.lit(south) + F.lit(step) * F.col("grid_y")
    km = spread.select("*", distance_km(lon, lat, F.col("site_lon"), F.col("site_lat")).alias("km"))
    weight = 1 / F.pow(F.greatest("km", F.lit(least_km)), F.lit(2.0))
    mean = F.sum(weight * F.col("value")) / F.sum(weight)
    return km.groupBy("measured_date", "grid_x", "grid_y").agg(
        # Rounding must not take the mean beyond the values it is made of.
        F.greatest(F.min("value"), F.least(F.max("value"), mean)).alias("pm25"), F.min("km").alias("nearest_km")).select(
        "measured_date", "grid_x", "grid_y", lon.alias("lon"), lat.alias("lat"), "pm25", "nearest_km")
