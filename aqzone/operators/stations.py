"""Station tables derived from the location listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqzone import settings
from aqzone.operators.ingest import bbox_filter


def station_directory(current: DataFrame) -> DataFrame:
    """One row per location id: its latest listed name and position, first and last listing, polls.

    Name and position are taken together from the entry of the latest listing
    (greatest ``requested_at``, then greatest ``poll_id``), even when NULL.
    """
    latest = F.max_by(F.struct("station_name", "lon", "lat"), F.struct("requested_at", "poll_id"))
    g = current.groupBy("location_id").agg(
        latest.alias("e"),
        F.min("requested_at").alias("first_listed"),
        F.max("requested_at").alias("last_listed"),
        F.count_distinct("poll_id").alias("polls_listed"),
    )
    return g.select("location_id", "e.station_name", "e.lon", "e.lat", "first_listed", "last_listed",
                    "polls_listed")


def station_history(current: DataFrame) -> DataFrame:
    """One row per location and period in which it was listed with one name and position.

    Periods follow each other by the time of the listing, then the poll id. Polls that
    don't list the location neither end nor split a period; a return to an earlier name
    starts a new one. ``valid_to`` is NULL for the last period.
    """
    in_order = Window.partitionBy("location_id").orderBy("requested_at", "poll_id")
    names = ("station_name", "lon", "lat")
    same = F.lag(F.lit(True), 1, False).over(in_order)
    for c in names:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    numbered = (current.select("location_id", "poll_id", "requested_at", *names).withColumn("changed", (~same).cast("int"))
                .withColumn("period_no", F.sum("changed").over(in_order).cast("int")))
    periods = numbered.groupBy("location_id", "period_no", *names).agg(
        F.min("requested_at").alias("valid_from"), F.count("*").alias("polls_listed"))
    following = F.lead("valid_from").over(Window.partitionBy("location_id").orderBy("period_no"))
    return periods.select("location_id", "period_no", *names, "valid_from", following.alias("valid_to"), "polls_listed")


def load_stations(current: DataFrame, n: int = settings.STATIONS_PER_LOAD, box=settings.MONITOR_BOX) -> DataFrame:
    """Per poll, the ``n`` in-box locations with the smallest ids, ranked from 1.

    The ranking window is per poll, so a task holds one listing at a time.
    """
    w = Window.partitionBy("poll_id").orderBy("location_id")
    ranked = bbox_filter(current, box).withColumn("station_rank", F.row_number().over(w))
    return ranked.where(F.col("station_rank") <= n).select(
        "poll_id", "location_id", F.col("station_rank").cast("int").alias("station_rank"),
        "station_name", "lat", "lon")


def station_count(saved: DataFrame) -> DataFrame:
    """Number of stations saved per poll."""
    return saved.groupBy("poll_id").agg(F.count(F.lit(1)).alias("stations"))
