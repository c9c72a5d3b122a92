"""Ingest: landed listings and latest-value calls to measurement rows.

A poll is one listing of the locations in the monitoring box plus one
latest-value call per listed location. A returned reading becomes a
measurement row when its own poll lists its location inside the box, the
location lists its sensor id, and that sensor's parameter is allow-listed.

The per-location lookups of the original polling loop become equi-joins on
``(poll_id, location_id)`` and ``(poll_id, location_id, sensor_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone import settings
from aqzone.sources import landed

MEASUREMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("result_pos", T.IntegerType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("measured_at", T.TimestampNTZType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("measured_date", T.DateType()),
])

MEASUREMENT_COLUMNS = MEASUREMENTS.names


def in_box(box=settings.MONITOR_BOX):
    """Inclusive box test on ``lon`` and ``lat``; a NULL coordinate fails."""
    west, south, east, north = box
    c = F.col("lon").between(west, east) & F.col("lat").between(south, north)
    return F.coalesce(c, F.lit(False))


def bbox_filter(locations: DataFrame, box=settings.MONITOR_BOX) -> DataFrame:
    """Listed locations inside the box, edges included."""
    return locations.where(in_box(box))


def listings(location_responses: DataFrame) -> DataFrame:
    """Current entry of every location in every poll's listing, with its current sensors."""
    return landed.current_listing(location_responses)


def sensor_catalog(current: DataFrame) -> DataFrame:
    """Sensor id to parameter and units per poll and location; a repeated id keeps its later entry.

    ``current`` entries already hold one sensor per id, so this is an explode.
    """
    # Filtered in the same step: Spark would compute a plain list column once more to skip empty lists.
    known = F.filter("sensors", lambda s: s.getField("id").isNotNull())
    s = current.select("poll_id", "location_id", F.explode(known).alias("s"))
    return s.select("poll_id", "location_id", F.col("s.id").alias("sensor_id"),
                    F.col("s.parameter.name").alias("parameter"), F.col("s.parameter.units").alias("units"))


def _shuffled(parsed: DataFrame) -> DataFrame:
    """Parsed rows for the right side of a join, never to be broadcast.

    Spark judges their size by the compressed responses, which are far smaller, and
    would gather all of them in the driver.
    """
    return parsed.hint("merge")


def location_readings(current: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings with the station name and position listed for their location in their own poll."""
    listed = current.select("poll_id", "location_id", "station_name", "lon", "lat")
    return readings.join(_shuffled(listed), on=["poll_id", "location_id"], how="inner").select(
        "poll_id", "location_id", "pos", "sensor_id", "value", "measured_at", "station_name", "lon", "lat")


def readings_with_parameters(located: DataFrame, catalog: DataFrame) -> DataFrame:
    """Location readings with the parameter and units of their sensor in the same poll and location."""
    return located.join(_shuffled(catalog), on=["poll_id", "location_id", "sensor_id"], how="inner").select(
        "poll_id", "location_id", "pos", "sensor_id", "parameter", "units", "value", "measured_at",
        "station_name", "lon", "lat")


def reading_id(poll_id, location_id, result_pos):
    """Surrogate key of an ingested reading, fixed by its poll, location and position.

    Composed rather than hashed, so it is unique by construction and the same
    on every rerun, batch split or partitioning.
    """
    return F.concat_ws(":", poll_id.cast("string"), location_id.cast("string"), result_pos.cast("string"))


def assign_ids(rows: DataFrame) -> DataFrame:
    """Add ``id`` from ``poll_id, location_id, result_pos``."""
    return rows.withColumn("id", reading_id(F.col("poll_id"), F.col("location_id"), F.col("result_pos")))


def _listed_sensor():
    """The entry of ``sensor_id`` in the row's own ``sensors``, or NULL."""
    return F.try_element_at(F.filter("sensors", lambda s: s.getField("id") == F.col("sensor_id")), F.lit(-1))


def resolve_sensor(joined: DataFrame, parameters=settings.ALLOWED_PARAMETERS) -> DataFrame:
    """Readings joined to their listing entry, resolved to the sensor's parameter and allow-listed.

    The entry's sensor list is searched in the row itself; it holds one sensor
    per id. This needs no further join, so it also runs on streams.
    """
    r = joined.withColumn("_s", _listed_sensor()).where(F.col("_s").isNotNull())
    r = r.select("*", F.col("_s.parameter.name").alias("parameter"), F.col("_s.parameter.units").alias("units"))
    return r.where(F.col("parameter").isin(*parameters))


def measurement_columns(rows: DataFrame) -> DataFrame:
    """Resolved readings in the measurement table's layout, with their ids."""
    return assign_ids(rows.select(
        "poll_id", "location_id", F.col("pos").alias("result_pos"), "sensor_id", "station_name",
        F.col("parameter").alias("pollutant"), "value", F.col("units").alias("unit"), "measured_at",
        "lon", "lat", F.to_date("measured_at").alias("measured_date"),
    )).select(*MEASUREMENT_COLUMNS)


def measurement_rows(current: DataFrame, readings: DataFrame, box=settings.MONITOR_BOX,
                     parameters=settings.ALLOWED_PARAMETERS) -> DataFrame:
    """Allow-listed measurement rows of in-box locations, with their keys and ids."""
    kept = bbox_filter(current, box).select("poll_id", "location_id", "station_name", "lon", "lat", "sensors")
    joined = readings.join(_shuffled(kept), on=["poll_id", "location_id"], how="inner")
    return measurement_columns(resolve_sensor(joined, parameters))


def ingest_polls(location_responses: DataFrame, latest_responses: DataFrame, box=settings.MONITOR_BOX,
                 parameters=settings.ALLOWED_PARAMETERS) -> DataFrame:
    """Flatten landed listings and latest calls into measurement rows."""
    return measurement_rows(listings(location_responses), landed.scan_latest(latest_responses), box, parameters)


def unmatched_readings(location_responses: DataFrame, latest_responses: DataFrame, box=settings.MONITOR_BOX,
                       parameters=settings.ALLOWED_PARAMETERS) -> DataFrame:
    """Returned readings that ingest drops, with the first reason that applies.

    Reasons in order: ``location_not_listed``, ``outside_box``,
    ``sensor_missing``, ``sensor_unknown``, ``parameter_not_allowed``. The
    parameter is given only for the last.
    """
    current = listings(location_responses)
    readings = landed.scan_latest(latest_responses)
    entry = current.select("poll_id", "location_id", in_box(box).alias("_in_box"), "sensors")
    r = readings.join(_shuffled(entry), on=["poll_id", "location_id"], how="left").withColumn("_s", _listed_sensor())
    r = r.withColumn("parameter", F.col("_s.parameter.name"))
    allowed = F.coalesce(F.col("parameter").isin(*parameters), F.lit(False))
    reason = (
        F.when(F.col("_in_box").isNull(), F.lit("location_not_listed"))
        .when(~F.col("_in_box"), F.lit("outside_box"))
        .when(F.col("sensor_id").isNull(), F.lit("sensor_missing"))
        .when(F.col("_s").isNull(), F.lit("sensor_unknown"))
        .when(~allowed, F.lit("parameter_not_allowed"))
    )
    out = r.select("poll_id", "location_id", "pos", "sensor_id",
                   F.when(reason == "parameter_not_allowed", F.col("parameter")).alias("parameter"),
                   reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())
