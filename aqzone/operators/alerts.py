"""Alerts for stations whose level over the last 24 hours is above a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone import settings
from aqzone.operators.calibration import valid_values

ALERTS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("alert_no", T.IntegerType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("raised_at", T.TimestampNTZType()),
    T.StructField("cleared_at", T.TimestampNTZType()),
    T.StructField("peak_pm25", T.DoubleType()),
])


def poll_levels(measurements: DataFrame, polls: DataFrame) -> DataFrame:
    """Mean PM2.5 of each location over the 24 hours up to each poll that returned a reading of it.

    ``polls`` gives the ``requested_at`` of every ``poll_id``. Only what was known at the poll
    counts: of readings of one sensor and time, that of the latest poll so far. Each
    reading therefore counts from its own poll to the one that replaces it, and meets only the
    polls of its day and the next.
    """
    rows = valid_values(measurements).join(polls, "poll_id").withColumn("seen", F.struct("requested_at", "poll_id"))
    same = ["location_id", "sensor_id", "measured_at"]
    returned = rows.groupBy(*same, "seen").agg(F.max_by("value", "result_pos").alias("value"))
    until = F.lead("seen").over(Window.partitionBy(*same).orderBy("seen"))
    day = F.to_date("measured_at")
    # In two steps: within one, rows would be repeated for their days before the window sees them.
    replaced = returned.withColumn("until", until)
    readings = replaced.select("location_id", "measured_at", "value", F.col("seen").alias("since"), "until",
                               F.explode(F.array(day, F.date_add(day, 1))).alias("day"))
    polled = rows.groupBy("location_id", "seen").agg(F.first("station_name").alias("station_name")).withColumn(
        "day", F.to_date("seen.requested_at"))
    at = F.col("seen.requested_at")
    known = (F.col("since") <= F.col("seen")) & (F.col("until").isNull() | (F.col("seen") < F.col("until")))
    recent = (F.col("measured_at") <= at) & (F.col("measured_at") > at - F.expr("INTERVAL 24 HOURS"))
    return polled.join(readings, ["location_id", "day"]).where(known & recent).groupBy(
        "location_id", "seen", "station_name").agg(F.round(F.avg("value"), 6).alias("level"))


def level_alerts(levels: DataFrame, limit: float = settings.PM25_DAILY_LIMIT) -> DataFrame:
    """One row per alert: raised by the first level above ``limit``, cleared by the next one that isn't."""
    in_order = Window.partitionBy("location_id").orderBy("seen")
    above = F.col("level") > limit
    raised = above & ~F.lag(above, 1, False).over(in_order)
    marked = levels.select("*", above.alias("above"), raised.cast("int").alias("raised"),
                           F.lead("seen.requested_at").over(in_order).alias("next_at"))
    numbered = marked.withColumn("alert_no", F.sum("raised").over(in_order).cast("int")).where("above")
    return numbered.groupBy("location_id", "alert_no").agg(
        F.min_by("station_name", "seen").alias("station_name"), F.min("seen.requested_at").alias("raised_at"),
        F.max_by("next_at", "seen").alias("cleared_at"), F.max("level").alias("peak_pm25")).select(*ALERTS.names)
