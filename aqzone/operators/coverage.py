"""How well stations and zones are covered: quiet sensors, zones without PM2.5, and history fit for means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqzone import settings
from aqzone.operators import ingest as ig
from aqzone.operators import spatial, zones
from aqzone.operators.stations import station_directory
from aqzone.session import deal, materialize
from aqzone.sources import boundaries, landed

REPEAT_KEY = ["station_name", "pollutant", "value", "measured_at", "lon", "lat"]
MISSING_VALUE = -999.0
READINGS_PER_TASK = 1_000_000


def station_freshness(location_responses: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Per station ever listed inside the monitoring box: last reading time, polls with readings, and stale polls.

    A poll is stale when a sensor returned the same time and value as in the latest
    earlier poll that has it. Polls follow each other by the time of the call. A
    sensor returned twice in one poll counts with its later entry.
    """
    current = materialize(ig.listings(location_responses))
    rows = ig.measurement_rows(current, landed.scan_latest(latest_responses))
    calls = landed.distinct_latest(latest_responses).select("poll_id", "location_id", "requested_at")
    per_sensor = rows.groupBy("location_id", "sensor_id", "poll_id").agg(
        F.max_by(F.struct("measured_at", "value"), "result_pos").alias("now"),
        F.max("measured_at").alias("last_reading_at"))
    earlier = F.lag("now").over(Window.partitionBy("location_id", "sensor_id").orderBy("requested_at", "poll_id"))
    per_poll = (
        per_sensor.join(calls, on=["poll_id", "location_id"]).withColumn("earlier", earlier)
        .groupBy("location_id", "poll_id")
        .agg(F.max("last_reading_at").alias("last_reading_at"),
             F.bool_or((F.col("now.measured_at") == F.col("earlier.measured_at"))
                       & F.col("now.value").eqNullSafe(F.col("earlier.value"))).alias("stale"))
    )
    per_station = per_poll.groupBy("location_id").agg(
        F.max("last_reading_at").alias("last_reading_at"), F.count("*").alias("polls_read"),
        F.count_if("stale").alias("stale_polls"))
    stations = station_directory(current).select("location_id", "station_name").join(
        ig.bbox_filter(landed.scan_locations(location_responses)).select("location_id"), on="location_id", how="left_semi")
    return stations.join(per_station, on="location_id", how="left").select(
        "location_id", "station_name", "last_reading_at",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("polls_read", "stale_polls")))


def monitoring_gaps(readings: DataFrame, wards: DataFrame) -> DataFrame:
    """Every zone with its wards that have PM2.5 readings; zones without any are Unknown, not Low.

    ``status`` is ``rated``, ``no_pm25`` (other readings only) or ``no_readings``.
    """
    pm25 = F.when(F.col("pollutant") == "pm25", F.col("value"))
    per_position = materialize(
        readings.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).groupBy("lon", "lat")
        .agg(F.sum(pm25).alias("s"), F.count(pm25).alias("n"),
             F.max(F.when(pm25.isNotNull(), F.col("measured_at"))).alias("last")))
    located = spatial.locate_positions(per_position.select("lon", "lat"), boundaries.scan_zones(wards))
    per_ward = per_position.join(located, on=["lon", "lat"]).groupBy("ward_id").agg(
        *(f(c).alias(c) for f, c in ((F.sum, "s"), (F.sum, "n"), (F.max, "last"))))
    per_zone = wards.select("ward_id", "zone_name").join(per_ward, on="ward_id", how="left").groupBy("zone_name").agg(
        F.count("*").alias("wards"), F.count_if(F.col("n") > 0).alias("wards_with_pm25"),
        F.max("last").alias("last_pm25_at"), F.try_divide(F.sum("s"), F.sum("n")).alias("avg_pm25"),
        F.count("n").alias("read"), F.lit(None).cast("double").alias("avg_wind"))
    status = F.when(F.col("wards_with_pm25") > 0, "rated").when(F.col("read") > 0, "no_pm25").otherwise("no_readings")
    risk = zones.risk_meta(zones.risk_score(F.col("avg_pm25"), settings.PM25_DAILY_LIMIT))
    rated = F.col("status") == "rated"
    return per_zone.withColumn("status", status).select(
        "zone_name", "wards", "wards_with_pm25", "last_pm25_at", "status",
        F.when(rated, risk["level"]).otherwise("Unknown").alias("level"),
        F.when(rated, risk["advice"]).otherwise(settings.NO_SENSOR_ACTION).alias("action"))


def judged_history(readings: DataFrame) -> DataFrame:
    """Readings with the ``reason`` to leave them out of means, NULL for those to keep.

    ``no_value``: the value is null, NaN or the source's mark for a missing one.
    ``repeated``: the same reading is stored under a smaller id. Readings without a
    station or time are never repeats.
    """
    value = F.col("value")
    no_value = value.isNull() | F.isnan(value) | (value == MISSING_VALUE)
    # One shuffle of the readings. Those that can't be repeats are kept apart by their own id, so that they are dealt evenly.
    apart = F.when(no_value | F.col("station_name").isNull() | F.col("measured_at").isNull(), F.col("reading_id"))
    # Spark groups by decimal numbers in a form of its own, so dealing by them would mean a second shuffle.
    dealt = deal(readings.withColumn("_apart", apart), readings.count(), READINGS_PER_TASK,
                 ["station_name", "pollutant", "measured_at", "_apart"])
    first = F.min("reading_id").over(Window.partitionBy(*REPEAT_KEY, "_apart"))
    reason = F.when(no_value, "no_value").when(F.col("reading_id") > first, "repeated")
    return dealt.select("*", reason.alias("reason")).drop("_apart")
