"""Low-cost sensors compared with regulatory monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqzone.operators.coverage import MISSING_VALUE
from aqzone.operators.nearest import nearest
from aqzone.session import materialize, store


def valid_values(measurements: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Measurement rows of one pollutant that have a time and a value."""
    value = F.col("value")
    return measurements.where((F.col("pollutant") == pollutant) & F.col("measured_at").isNotNull()
                              & value.isNotNull() & (value != MISSING_VALUE))


def monitor_positions(current: DataFrame) -> DataFrame:
    """Latest listed position of every location, and whether it is a regulatory monitor."""
    latest = F.max_by(F.struct("lon", "lat", "is_monitor"), F.struct("requested_at", "poll_id"))
    return current.groupBy("location_id").agg(latest.alias("e")).select("location_id", "e.*")


def sensor_calibration(measurements: DataFrame, positions: DataFrame) -> DataFrame:
    """Every sensor with its nearest monitor, its bias against it and the line that corrects it.

    Values of one location and time are averaged, and sensor and monitor are compared at the
    times that both have. The line gives the monitor's value from the sensor's; it is NULL
    unless the sensor has two different values. Sensors without a position have no monitor.
    """
    values = store(valid_values(measurements).groupBy("location_id", "measured_at").agg(F.round(F.avg("value"), 6).alias("value")))
    used = materialize(positions.join(values.select("location_id").distinct(), "location_id"))
    placed = used.where("lon IS NOT NULL AND lat IS NOT NULL")
    monitors = placed.where("is_monitor").select(
        F.col("location_id").alias("monitor_id"), F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"))
    near = nearest(placed.where("NOT is_monitor").select("location_id", "lon", "lat"), monitors, [], ["monitor_id"]).select(
        "location_id", "monitor_id", "distance_km")
    reference = values.select(F.col("location_id").alias("monitor_id"), "measured_at", F.col("value").alias("monitor"))
    line = F.min("value") < F.max("value")
    compared = values.join(near, "location_id").join(reference, ["monitor_id", "measured_at"]).groupBy("location_id").agg(
        F.count("*").alias("pairs"), F.round(F.avg(F.col("value") - F.col("monitor")), 6).alias("bias"),
        F.round(F.when(line, F.regr_slope("monitor", "value")), 6).alias("slope"),
        F.round(F.when(line, F.regr_intercept("monitor", "value")), 6).alias("intercept"))
    return used.where("NOT is_monitor").select("location_id").join(near, "location_id", "left").join(
        compared, "location_id", "left").select(
        "location_id", "monitor_id", "distance_km", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "bias", "slope", "intercept")
