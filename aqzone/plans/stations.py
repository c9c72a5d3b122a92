"""Jobs that compare stations: weather-adjusted trends, sensor calibration and the map between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqzone.operators import calibration, heatmap
from aqzone.operators import ingest as ig
from aqzone.operators import weather as wx
from aqzone.plans.coverage import CLEAN_HISTORY_SQL
from aqzone.plans.ingest import LANDED_CTES
from aqzone.plans.trends import clean_readings
from aqzone.session import read_table, store
from aqzone.sources import landed


def weather_adjusted_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Monthly PM2.5 of each station without the effect of the weather, to tell cleaner air from kinder weather."""
    return wx.weather_adjusted(wx.wide_readings(clean_readings(spark, root)))


def sensor_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Bias of every low-cost PM2.5 sensor against its nearest regulatory monitor, and the line that corrects it."""
    listings, calls = read_table(spark, root, "location_responses"), read_table(spark, root, "latest_responses")
    current = store(ig.listings(listings))  # parsed once for the readings and the positions
    return calibration.sensor_calibration(ig.measurement_rows(current, landed.scan_latest(calls)), calibration.monitor_positions(current))


def pm25_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM2.5 of every grid point of the city, so that places without a station get a value too."""
    return heatmap.daily_heatmap(clean_readings(spark, root))


# DuckDB statements of what the jobs return, over the stored tables.

WEATHER_ADJUSTED_PM25_SQL = f"""WITH clean AS ({CLEAN_HISTORY_SQL}), wide AS (
  SELECT station_name, measured_at, avg(value) FILTER (pollutant = 'pm25') AS p, avg(value) FILTER (pollutant = 'humidity') AS h,
    avg(value) FILTER (pollutant = 'temperature') AS t, avg(value) FILTER (pollutant = 'wind_speed') AS w
  FROM clean WHERE station_name IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL
), complete AS (
  SELECT *, CAST(date_trunc('month', measured_at) AS DATE) AS month FROM wide
  WHERE p IS NOT NULL AND h IS NOT NULL AND t IS NOT NULL AND w IS NOT NULL
), centred AS (
  SELECT *, p - avg(p) OVER g AS dp, h - avg(h) OVER g AS dh, t - avg(t) OVER g AS dt, w - avg(w) OVER g AS dw
  FROM complete WINDOW g AS (PARTITION BY station_name, month)
), sums AS (
  SELECT sum(dh * dh) AS hh, sum(dt * dt) AS tt, sum(dw * dw) AS ww, sum(dh * dt) AS ht, sum(dh * dw) AS hw, sum(dt * dw) AS tw,
    sum(dh * dp) AS hp, sum(dt * dp) AS tp, sum(dw * dp) AS wp, avg(h) AS mh, avg(t) AS mt, avg(w) AS mw FROM centred
), solved AS (
  SELECT *, hh * (tt * ww - tw * tw) - ht * (ht * ww - tw * hw) + hw * (ht * tw - tt * hw) AS det FROM sums
), slopes AS (
  SELECT mh, mt, mw,
    CASE WHEN det > 1e-12 * hh * tt * ww THEN (hp * (tt * ww - tw * tw) - ht * (tp * ww - tw * wp) + hw * (tp * tw - tt * wp)) / det END AS bh,
    CASE WHEN det > 1e-12 * hh * tt * ww THEN (hh * (tp * ww - tw * wp) - hp * (ht * ww - tw * hw) + hw * (ht * wp - tp * hw)) / det END AS bt,
    CASE WHEN det > 1e-12 * hh * tt * ww THEN (hh * (tt * wp - tp * tw) - ht * (ht * wp - tp * hw) + hp * (ht * tw - tt * hw)) / det END AS bw
  FROM solved
)
SELECT station_name, month, count(*) AS readings, avg(p) AS avg_pm25,
  avg(p - bh * (h - mh) - bt * (t - mt) - bw * (w - mw)) AS adjusted_pm25
FROM complete, slopes GROUP BY station_name, month"""

SENSOR_CALIBRATION_SQL = f"""WITH {LANDED_CTES}, site AS (
  SELECT location_id, measured_at, round(avg(value), 6) AS value FROM ingested
  WHERE pollutant = 'pm25' AND measured_at IS NOT NULL AND value <> -999 GROUP BY ALL
), place AS (
  SELECT l.location_id, l.lon, l.lat, coalesce(e->>'$.isMonitor' = 'true', false) AS monitor FROM cur l
  JOIN listing_items i ON i.poll_id = l.poll_id AND i.pos = l.pos
  WHERE l.location_id IN (SELECT location_id FROM site)
  QUALIFY row_number() OVER (PARTITION BY l.location_id ORDER BY l.requested_at DESC, l.poll_id DESC) = 1
), near AS (
  SELECT s.location_id, m.location_id AS monitor_id,
    2 * 6371 * asin(sqrt(pow(sin(radians(m.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - s.lon) / 2), 2))) AS distance_km
  FROM place s LEFT JOIN place m ON m.monitor AND m.lon IS NOT NULL AND m.lat IS NOT NULL AND s.lon IS NOT NULL AND s.lat IS NOT NULL
  WHERE NOT s.monitor
  QUALIFY row_number() OVER (PARTITION BY s.location_id ORDER BY round(distance_km * 1000), m.location_id) = 1
), compared AS (
  SELECT n.location_id, s.value AS x, m.value AS y FROM near n JOIN site s ON s.location_id = n.location_id
  JOIN site m ON m.location_id = n.monitor_id AND m.measured_at = s.measured_at
)
SELECT n.location_id, any_value(n.monitor_id) AS monitor_id, any_value(n.distance_km) AS distance_km, count(x) AS pairs,
  round(avg(x - y), 6) AS bias, CASE WHEN min(x) < max(x) THEN round(regr_slope(y, x), 6) END AS slope,
  CASE WHEN min(x) < max(x) THEN round(regr_intercept(y, x), 6) END AS intercept
FROM near n LEFT JOIN compared c ON c.location_id = n.location_id GROUP BY n.location_id"""

PM25_HEATMAP_SQL = f"""WITH clean AS ({CLEAN_HISTORY_SQL}), sites AS (
  SELECT CAST(measured_at AS DATE) AS measured_date, lon AS x, lat AS y, avg(value) AS v FROM clean
  WHERE pollutant = 'pm25' AND measured_at IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT CAST(i AS INTEGER) AS grid_x, CAST(j AS INTEGER) AS grid_y, 80.1::DOUBLE + 0.01::DOUBLE * i AS lon,
    12.8::DOUBLE + 0.01::DOUBLE * j AS lat
  FROM range(26) a(i), range(41) b(j)
), far AS (
  SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(y - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(y)) * pow(sin(radians(x - lon) / 2), 2))) AS km FROM sites, grid
)
SELECT measured_date, grid_x, grid_y, lon, lat,
  sum(v / pow(greatest(km, 0.001), 2)) / sum(1 / pow(greatest(km, 0.001), 2)) AS pm25, min(km) AS nearest_km
FROM far GROUP BY measured_date, grid_x, grid_y, lon, lat"""
