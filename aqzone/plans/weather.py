"""Weather-impact jobs over the reading history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aqzone import settings
from aqzone.operators import weather as wx
from aqzone.session import materialize, new_work_dir, read_table

log = logging.getLogger(__name__)


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return wx.wide_readings(read_table(spark, root, "reading_history"))


def wide_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and measurement time, one column per allow-listed parameter."""
    return _wide(spark, root)


def ordered_wide(spark: SparkSession, root: str) -> DataFrame:
    """The station-time table in station and time order with running row numbers."""
    return wx.ordered_wide(_wide(spark, root))


def paired_series(spark: SparkSession, root: str) -> DataFrame:
    """Scatter pairs of humidity, temperature and wind speed with PM2.5."""
    return wx.paired_series(_wide(spark, root))


def pm25_weather_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares PM2.5 line on humidity and on temperature."""
    return wx.pm25_weather_fit(_wide(spark, root))


def fit_band_from(wide: DataFrame, x_params=settings.FIT_PARAMETERS, **kw) -> DataFrame:
    pairs = materialize(wx.paired_series(wide, x_params))
    return wx.pm25_fit_band(pairs, wx.pm25_weather_fit(wide, x_params), **kw)


def pm25_fit_band(spark: SparkSession, root: str) -> DataFrame:
    """Fitted PM2.5 line with a 95% bootstrap band on a 100-point grid, per fitted parameter."""
    return fit_band_from(materialize(_wide(spark, root)))


def weather_report_from(spark: SparkSession, readings: DataFrame, side_outputs: bool = True,
                        wide: DataFrame | None = None) -> DataFrame:
    """Summary over ``readings``; ``wide`` may pass their pivot, already made.

    The pivot is materialized only when side outputs read it again.
    """
    if wide is None:
        wide = wx.wide_readings(readings)
        if side_outputs:
            wide = materialize(wide)
    summary = wx.summary_stats(wide)
    if side_outputs:
        if readings.isEmpty():
            log.warning("The reading history is empty; no weather report is made.")
            return summary
        out = new_work_dir(spark, "weather-report")
        wx.pm25_weather_fit(wide, ("temperature",)).write.mode("overwrite").parquet(f"{out}/temperature_fit")
        wx.paired_series(wide, ("wind_speed",)).write.mode("overwrite").parquet(f"{out}/wind_pairs")
    return summary


def weather_report(spark: SparkSession, root: str, side_outputs: bool = True) -> DataFrame:
    """Mean and maximum of PM2.5, NO2, temperature and wind speed over station-time rows.

    Side outputs: the PM2.5 line on temperature and the wind speed pairs by station.
    """
    return weather_report_from(spark, read_table(spark, root, "reading_history"), side_outputs)


def humidity_impact_from(spark: SparkSession, readings: DataFrame, side_outputs: bool = True,
                         wide: DataFrame | None = None) -> DataFrame:
    """Humidity fit over ``readings``; ``wide`` may pass their pivot, already made."""
    if wide is None:
        wide = wx.wide_readings(readings)
        if side_outputs:
            wide = materialize(wide)
    report = wx.fit_report(wide, "humidity", "pm25")
    if side_outputs:
        report = materialize(report)
    if side_outputs:
        if report.isEmpty():
            log.warning("Humidity or PM2.5 is missing; no humidity report is made.")
        else:
            out = new_work_dir(spark, "humidity-report")
            fit_band_from(wide, ("humidity",)).write.mode("overwrite").parquet(f"{out}/humidity_band")
    return report


def humidity_impact_report(spark: SparkSession, root: str, side_outputs: bool = True) -> DataFrame:
    """Least-squares PM2.5 line on humidity; side output: its bootstrap band."""
    return humidity_impact_from(spark, read_table(spark, root, "reading_history"), side_outputs)


# DuckDB statements of what the weather jobs return, over the stored tables
# registered as views under their own names.

WIDE_CTE = """
wide AS (
  SELECT station_name, measured_at,
    avg(value) FILTER (WHERE pollutant = 'pm25') AS pm25,
    avg(value) FILTER (WHERE pollutant = 'no2') AS no2,
    avg(value) FILTER (WHERE pollutant = 'temperature') AS temperature,
    avg(value) FILTER (WHERE pollutant = 'humidity') AS humidity,
    avg(value) FILTER (WHERE pollutant = 'wind_speed') AS wind_speed,
    avg(value) FILTER (WHERE pollutant = 'pressure') AS pressure
  FROM reading_history
  WHERE station_name IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL
    AND pollutant IN ('pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure')
  GROUP BY station_name, measured_at
), pairs AS (
  SELECT 'humidity' AS x_param, station_name, measured_at, humidity AS x, pm25 FROM wide
  WHERE humidity IS NOT NULL AND pm25 IS NOT NULL
  UNION ALL
  SELECT 'temperature', station_name, measured_at, temperature, pm25 FROM wide
  WHERE temperature IS NOT NULL AND pm25 IS NOT NULL
  UNION ALL
  SELECT 'wind_speed', station_name, measured_at, wind_speed, pm25 FROM wide
  WHERE wind_speed IS NOT NULL AND pm25 IS NOT NULL
), fit_params AS (
  SELECT * FROM (VALUES ('humidity'), ('temperature')) t(x_param)
), fits AS (
  SELECT f.x_param, count(p.x) AS n,
    CASE WHEN min(p.x) < max(p.x) THEN regr_slope(p.pm25, p.x) END AS slope,
    CASE WHEN min(p.x) < max(p.x) THEN regr_intercept(p.pm25, p.x) END AS intercept
  FROM fit_params f LEFT JOIN pairs p USING (x_param) GROUP BY f.x_param
)
"""

WIDE_READINGS_SQL = f"WITH {WIDE_CTE} SELECT * FROM wide"

PAIRED_SERIES_SQL = f"WITH {WIDE_CTE} SELECT * FROM pairs"

PM25_WEATHER_FIT_SQL = f"WITH {WIDE_CTE} SELECT * FROM fits"

WEATHER_REPORT_SQL = f"""WITH {WIDE_CTE}
SELECT 'mean' AS statistic, avg(pm25) AS pm25, avg(no2) AS no2, avg(temperature) AS temperature,
  avg(wind_speed) AS wind_speed FROM wide
UNION ALL
SELECT 'max', max(pm25), max(no2), max(temperature), max(wind_speed) FROM wide"""

HUMIDITY_IMPACT_REPORT_SQL = f"""WITH {WIDE_CTE}
SELECT n, slope, intercept FROM fits
WHERE x_param = 'humidity' AND (SELECT count(humidity) > 0 AND count(pm25) > 0 FROM wide)"""

ORDERED_WIDE_SQL = f"""WITH {WIDE_CTE}
SELECT row_number() OVER (ORDER BY station_name, measured_at) - 1 AS position, * FROM wide"""
