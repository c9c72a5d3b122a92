"""Refresh jobs: ingest the landed polls, then rebuild every report on all history.

The stored history and the newly ingested poll rows are read together,
without deduplication between or within them, as the appended measurement
table holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqzone.operators import weather as wx
from aqzone.plans import ingest as ingest_jobs
from aqzone.plans import maps, weather
from aqzone.session import materialize, new_work_dir, read_table
from aqzone.sources import sinks, tables

READING_COLUMNS = ["reading_id", "station_name", "pollutant", "value", "measured_at", "lon", "lat"]

STORED_COLUMNS = ["id", "source", "station_name", "pollutant", "value", "unit", "measured_at", "lon", "lat",
                  "measured_date"]


def history_as_measurements(history: DataFrame) -> DataFrame:
    """Stored history rows in the measurement table's layout."""
    return history.select(
        F.col("reading_id").cast("string").alias("id"), F.lit("history").alias("source"),
        "station_name", "pollutant", "value", "unit", "measured_at", "lon", "lat",
        F.to_date("measured_at").alias("measured_date"))


def polls_as_measurements(rows: DataFrame) -> DataFrame:
    """Ingested poll rows in the measurement table's layout."""
    return rows.select("id", F.lit("poll").alias("source"), "station_name", "pollutant", "value", "unit",
                       "measured_at", "lon", "lat", "measured_date")


def append_measurements(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The measurement table after appending the ingested polls to the stored history.

    A new table is created from the history, then the poll rows are appended;
    nothing is deduplicated. Given the ``table`` of an earlier run, the poll rows
    are appended to it once more.
    """
    table = table or f"{new_work_dir(spark, 'measurements')}/measurements"
    history = history_as_measurements(read_table(spark, root, "reading_history"))
    if not tables.batch_names(spark, table):
        sinks.append_measurements(history, table)
    polls = ingest_jobs.ingest_polls(spark, root)
    sinks.append_measurements(polls_as_measurements(polls), table)
    return tables.read_batches(spark, table, history.schema)


def readings_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    """History plus freshly ingested poll rows, as one reading set.

    The poll rows are first appended to a measurement table; the history is
    read where it is stored rather than copied. ``reading_id`` is text, since
    ingested readings have text ids.
    """
    polls = ingest_jobs.ingest_polls(spark, root).withColumnRenamed("id", "reading_id").select(*READING_COLUMNS)
    history = read_table(spark, root, "reading_history").select(*READING_COLUMNS)
    return history.withColumn("reading_id", F.col("reading_id").cast("string")).unionByName(polls)


def risk_after_ingest(spark: SparkSession, root: str, side_outputs: bool = True) -> DataFrame:
    """The risk map data over history plus the newly ingested polls."""
    return maps.risk_report_from(spark, readings_after_ingest(spark, root), read_table(spark, root, "wards"),
                                 side_outputs)


def pollution_after_ingest(spark: SparkSession, root: str, side_outputs: bool = True) -> DataFrame:
    """The PM2.5 map data over history plus the newly ingested polls."""
    return maps.pollution_report_from(spark, readings_after_ingest(spark, root), read_table(spark, root, "wards"),
                                      side_outputs)


def weather_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 fits and parameter summaries over history plus the newly ingested polls."""
    wide = materialize(wx.wide_readings(readings_after_ingest(spark, root)))
    fits = wx.pm25_weather_fit(wide).select(
        F.lit("fit").alias("kind"), F.col("x_param").alias("name"), "n", "slope", "intercept",
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("max"))
    summary = wx.parameter_summary(wide).select(
        F.lit("summary").alias("kind"), "name", "n", F.lit(None).cast("double").alias("slope"),
        F.lit(None).cast("double").alias("intercept"), "mean", "max")
    return fits.unionByName(summary)


def data_readiness_from(history: DataFrame, wards: DataFrame) -> DataFrame:
    """Whether each analysis has data: six ``check, ready`` rows."""
    any_history = history.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("history_rows").alias("check"), (F.col("n") > 0).alias("ready"))
    sums = maps.zone_sums_from(history, wards)
    zoned = sums.agg(
        F.coalesce(F.bool_or(F.col("rows") > 0), F.lit(False)).alias("any"),
        F.coalesce(F.bool_or((F.col("pollutant") == "pm25") & (F.col("rows") > 0)), F.lit(False)).alias("pm25"),
    ).select(F.explode(F.array(
        F.struct(F.lit("readings_in_wards").alias("check"), F.col("any").alias("ready")),
        F.struct(F.lit("pm25_in_wards").alias("check"), F.col("pm25").alias("ready")),
    )).alias("r")).select("r.*")
    # A pairing can run once both parameters have a value at any station and time.
    pairs = ("humidity", "temperature", "wind_speed")
    usable = history.where("station_name IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL")
    w = usable.agg(*(F.coalesce(F.bool_or(F.col("pollutant") == p), F.lit(False)).alias(p) for p in ("pm25", *pairs))).select(
        F.explode(F.array(*(F.struct(F.lit(f"pm25_and_{p}").alias("check"), (F.col("pm25") & F.col(p)).alias("ready"))
                            for p in pairs))).alias("r")).select("r.*")
    return any_history.unionByName(zoned).unionByName(w)


def data_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Readiness of the history, the ward join and each weather pairing."""
    return data_readiness_from(read_table(spark, root, "reading_history"), read_table(spark, root, "wards"))


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed polls, then rebuild both maps and both weather reports on all history.

    Returns one row per rebuilt output with its row count.
    """
    # Both stored parts are read again by each report, pruned to the columns it
    # needs; the zone sums and the pivot are made once and shared by two reports.
    readings = readings_after_ingest(spark, root)
    wards = read_table(spark, root, "wards")
    sums = maps.zone_sums_from(readings, wards)
    wide = materialize(wx.wide_readings(readings))
    outputs = {
        "pollution_report": maps.pollution_report_from(spark, readings, wards, sums=sums),
        "risk_report": maps.risk_report_from(spark, readings, wards, sums=sums),
        "humidity_impact_report": weather.humidity_impact_from(spark, readings, wide=wide),
        "weather_report": weather.weather_report_from(spark, readings, wide=wide),
    }
    out = new_work_dir(spark, "refresh")
    parts = []
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        stored = spark.read.parquet(f"{out}/{name}")
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# DuckDB statements of what the refresh jobs return. The reading set is the
# history plus the ingested poll rows, both built in SQL.

_ALL_READINGS = """all_readings AS (
  SELECT CAST(NULL AS BIGINT) AS reading_id, station_name, pollutant, value, measured_at, lon, lat
  FROM reading_history
  UNION ALL
  SELECT CAST(NULL AS BIGINT), station_name, pollutant, value, measured_at, lon, lat FROM ingested
)"""


def over_all_readings(sql: str) -> str:
    """A statement over ``reading_history`` restated over history plus ingested polls."""
    body = sql.strip()
    if not body.startswith("WITH "):
        raise ValueError("expected a statement starting with WITH")
    body = body[len("WITH "):].replace("reading_history", "all_readings")
    return f"WITH {ingest_jobs.LANDED_CTES}, {_ALL_READINGS}, {body}"


RISK_AFTER_INGEST_SQL = over_all_readings(maps.RISK_REPORT_SQL)

POLLUTION_AFTER_INGEST_SQL = over_all_readings(maps.POLLUTION_REPORT_SQL)

WEATHER_AFTER_INGEST_SQL = over_all_readings(f"""WITH {weather.WIDE_CTE}
SELECT 'fit' AS kind, x_param AS name, n, slope, intercept, CAST(NULL AS DOUBLE) AS mean,
  CAST(NULL AS DOUBLE) AS max FROM fits
UNION ALL SELECT 'summary', 'pm25', count(pm25), NULL, NULL, avg(pm25), max(pm25) FROM wide
UNION ALL SELECT 'summary', 'no2', count(no2), NULL, NULL, avg(no2), max(no2) FROM wide
UNION ALL SELECT 'summary', 'temperature', count(temperature), NULL, NULL, avg(temperature), max(temperature)
  FROM wide
UNION ALL SELECT 'summary', 'wind_speed', count(wind_speed), NULL, NULL, avg(wind_speed), max(wind_speed)
  FROM wide""")

REFRESHED_SQL = {
    "pollution_report": POLLUTION_AFTER_INGEST_SQL,
    "risk_report": RISK_AFTER_INGEST_SQL,
    "humidity_impact_report": over_all_readings(weather.HUMIDITY_IMPACT_REPORT_SQL),
    "weather_report": over_all_readings(weather.WEATHER_REPORT_SQL),
}

REFRESH_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output, count(*) AS \"rows\" FROM ({sql})" for name, sql in REFRESHED_SQL.items())

APPEND_MEASUREMENTS_SQL = f"""WITH {ingest_jobs.LANDED_CTES}
SELECT CAST(reading_id AS VARCHAR) AS id, 'history' AS source, station_name, pollutant, value, unit, measured_at,
  lon, lat, CAST(measured_at AS DATE) AS measured_date
FROM reading_history
UNION ALL
SELECT id, 'poll', station_name, pollutant, value, unit, measured_at, lon, lat, measured_date FROM ingested"""

DATA_READINESS_SQL = f"""WITH {maps.WARD_CTES}, {weather.WIDE_CTE[weather.WIDE_CTE.index("wide AS"):]}
SELECT 'history_rows' AS "check", (SELECT count(*) > 0 FROM reading_history) AS ready
UNION ALL SELECT 'readings_in_wards', (SELECT count(*) > 0 FROM riw)
UNION ALL SELECT 'pm25_in_wards', (SELECT count(*) > 0 FROM riw WHERE pollutant = 'pm25')
UNION ALL SELECT 'pm25_and_humidity', (SELECT count(pm25) > 0 AND count(humidity) > 0 FROM wide)
UNION ALL SELECT 'pm25_and_temperature', (SELECT count(pm25) > 0 AND count(temperature) > 0 FROM wide)
UNION ALL SELECT 'pm25_and_wind_speed', (SELECT count(pm25) > 0 AND count(wind_speed) > 0 FROM wide)"""
