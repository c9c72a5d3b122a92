"""Jobs that show quiet stations, zones in need of a monitor, and history cleaned for fair means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqzone.operators import coverage
from aqzone.plans.ingest import LANDED_CTES
from aqzone.plans.maps import READINGS_IN_WARDS_SQL, ZONE_RISK_LEVELS_SQL
from aqzone.session import new_work_dir, read_table
from aqzone.sources.sinks import write_quarantine


def station_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Last reading time and number of stale polls of every station, to find sensors that have gone quiet."""
    return coverage.station_freshness(read_table(spark, root, "location_responses"),
                                      read_table(spark, root, "latest_responses"))


def monitoring_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Zones with their PM2.5 coverage; those without a reading need a monitor."""
    return coverage.monitoring_gaps(read_table(spark, root, "reading_history"), read_table(spark, root, "wards"))


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings without missing values and repeats; removed ones go to a quarantine table with their reason."""
    folder = new_work_dir(spark, "clean-history")
    coverage.judged_history(read_table(spark, root, "reading_history")).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    write_quarantine(judged.where("reason IS NOT NULL"), f"{folder}/removed")
    return judged.where("reason IS NULL").drop("reason")


# DuckDB statements of what the jobs return, over the stored tables.

STATION_FRESHNESS_SQL = f"""WITH {LANDED_CTES}, calls AS (
  SELECT DISTINCT poll_id, location_id, requested_at FROM latest_responses
), per_sensor AS (
  SELECT * FROM ingested JOIN calls USING (poll_id, location_id)
  QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, poll_id ORDER BY result_pos DESC) = 1
), compared AS (
  SELECT location_id, poll_id, lag(poll_id) OVER w IS NOT NULL AND measured_at = lag(measured_at) OVER w
    AND value IS NOT DISTINCT FROM lag(value) OVER w AS stale
  FROM per_sensor WINDOW w AS (PARTITION BY location_id, sensor_id ORDER BY requested_at, poll_id)
)
SELECT location_id, arg_max_null(station_name, (requested_at, poll_id)) AS station_name,
  (SELECT max(measured_at) FROM ingested i WHERE i.location_id = cur.location_id) AS last_reading_at,
  (SELECT count(DISTINCT poll_id) FROM ingested i WHERE i.location_id = cur.location_id) AS polls_read,
  (SELECT count(DISTINCT poll_id) FROM compared c WHERE c.location_id = cur.location_id AND stale) AS stale_polls
FROM cur
WHERE location_id IN (SELECT location_id FROM locs WHERE lon BETWEEN 80.1 AND 80.35 AND lat BETWEEN 12.8 AND 13.2)
GROUP BY location_id"""

MONITORING_GAPS_SQL = f"""WITH placed AS ({READINGS_IN_WARDS_SQL}), risk AS ({ZONE_RISK_LEVELS_SQL}), per_ward AS (
  SELECT ward_id, count(*) AS n, count(value) FILTER (pollutant = 'pm25') AS n25,
    max(measured_at) FILTER (pollutant = 'pm25' AND value IS NOT NULL) AS last
  FROM placed GROUP BY ward_id
), per_zone AS (
  SELECT zone_name, count(*) AS wards, count(*) FILTER (n25 > 0) AS wards_with_pm25, max(last) AS last_pm25_at,
    CASE WHEN count(*) FILTER (n25 > 0) > 0 THEN 'rated' WHEN count(n) > 0 THEN 'no_pm25' ELSE 'no_readings' END AS status
  FROM wards LEFT JOIN per_ward USING (ward_id) GROUP BY zone_name
)
SELECT z.*, CASE WHEN status = 'rated' THEN level ELSE 'Unknown' END AS level,
  CASE WHEN status = 'rated' THEN advice ELSE 'Monitor installation recommended.' END AS action
FROM per_zone z LEFT JOIN risk r ON z.zone_name IS NOT DISTINCT FROM r.zone_name"""

CLEAN_HISTORY_SQL = """SELECT * FROM reading_history
WHERE value IS NOT NULL AND NOT isnan(value) AND value <> -999
QUALIFY station_name IS NULL OR measured_at IS NULL OR reading_id = min(reading_id) OVER (
  PARTITION BY station_name, pollutant, value, measured_at, lon, lat)"""
