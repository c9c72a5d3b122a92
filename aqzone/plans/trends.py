"""Jobs that follow zones over time: daily means, days over the limit, and risk after every day of polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.operators import coverage, nearest, zones
from aqzone.operators import ingest as ig
from aqzone.plans.coverage import CLEAN_HISTORY_SQL
from aqzone.plans.ingest import LANDED_CTES
from aqzone.plans.maps import WARD_CTES
from aqzone.plans.refresh import history_as_measurements, polls_as_measurements
from aqzone.session import broadcast_if_small, materialize, new_work_dir, read_table, store
from aqzone.sources import boundaries, sinks, tables


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings without missing values and repeats."""
    return coverage.judged_history(read_table(spark, root, "reading_history")).where("reason IS NULL")


def zone_daily_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM2.5 and number of readings per zone and day, for trend charts."""
    return zones.zone_daily_mean(read_table(spark, root, "reading_history"),
                                 boundaries.scan_zones(read_table(spark, root, "wards")))


def zone_limit_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each zone exceeded the daily PM2.5 limit, its longest spell above it, and its worst day."""
    ward_zones = boundaries.scan_zones(read_table(spark, root, "wards"))
    return zones.limit_days(materialize(zones.zone_daily_mean(clean_readings(spark, root), ward_zones)))


def next_day_risk(spark: SparkSession, root: str) -> DataFrame:
    """Expected PM2.5 and risk level of each zone for the coming day, and for past days beside what was measured."""
    ward_zones = boundaries.scan_zones(read_table(spark, root, "wards"))
    return zones.next_day_forecast(zones.zone_daily_mean(clean_readings(spark, root), ward_zones))


def pm25_nearest_wind(spark: SparkSession, root: str) -> DataFrame:
    """Every PM2.5 measurement with the nearest wind speed of its time, to study dispersion at sites without a wind sensor."""
    return nearest.with_nearest_wind(nearest.site_values(clean_readings(spark, root)))


_SUMS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("s", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def risk_by_refresh(spark: SparkSession, root: str, work: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Zone risk after each day of landed polls, with the level before it, so that changes can be followed.

    A run appends the readings of the polls listed on one date to the measurements
    table, which begins as the stored history, and rates the zones over all of it.
    Dates without polls have no run. Runs that are due are done together: every run adds
    its own zone sums, and the table's state after a run is the sum of those so far.

    ``work`` is the folder of earlier runs to go on from, ``until`` the last date to run.
    Run a date when its polls have landed: later ones are not added to it.
    """
    work = work or new_work_dir(spark, "risk-by-refresh")
    measurements, sums, results = f"{work}/measurements", f"{work}/zone-sums", f"{work}/results"
    ward_zones = boundaries.scan_zones(read_table(spark, root, "wards"))
    if not tables.batch_names(spark, sums):
        history = history_as_measurements(read_table(spark, root, "reading_history"))
        if not tables.batch_names(spark, measurements):
            sinks.append_measurements(history, measurements)
        _add_sums(zones.zone_pollutant_sums(tables.read_batches(spark, measurements, history.schema), ward_zones), None, sums)

    listings = read_table(spark, root, "location_responses").withColumn("run_date", F.to_date("requested_at"))
    dates = listings.select("run_date").distinct() if until is None else listings.where(
        F.col("run_date") <= F.lit(until)).select("run_date").distinct()
    run = tables.read_batches(spark, sums, _SUMS).select("run_date").distinct()
    due = materialize(dates.join(run, "run_date", "left_anti"))
    if not due.isEmpty():
        polls = broadcast_if_small(materialize(listings.join(due, "run_date").select("poll_id", "run_date").distinct()))
        calls, listed = (read_table(spark, root, t).join(polls.select("poll_id"), "poll_id", "left_semi")
                         for t in ("latest_responses", "location_responses"))
        rows = store(ig.ingest_polls(listed, calls).join(polls, "poll_id"))
        stored = polls_as_measurements(rows)
        # Readings of a run that stopped half-way are there already.
        known = tables.read_batches(spark, measurements, stored.schema).where("source = 'poll'").select("id")
        sinks.append_measurements(stored.join(known, "id", "left_anti").select(*stored.columns), measurements)
        _add_sums(zones.zone_pollutant_sums(rows, ward_zones, by=("run_date",)), due, sums)

    rated = _rated_runs(tables.read_batches(spark, sums, _SUMS))
    before = tables.read_batches(spark, results, rated.schema)
    new = materialize(rated.join(before.select("run_date").distinct(), "run_date", "left_anti").select(*rated.columns))
    if not new.isEmpty():
        tables.commit_batch(new, results)
    return tables.read_batches(spark, results, rated.schema)


def _add_sums(sums: DataFrame, due: DataFrame | None, table: str) -> None:
    """Append zone sums; a run without readings, or the history (no date), leaves a row without values."""
    runs = sums.sparkSession.range(1).select(F.lit(None).cast("date").alias("run_date")) if due is None else due
    mark = runs.select("run_date", *(F.lit(0 if f.name == "rows" else None).cast(f.dataType).alias(f.name) for f in _SUMS.fields[1:]))
    dated = sums if due is not None else sums.withColumn("run_date", F.lit(None).cast("date"))
    tables.commit_batch(dated.select(*_SUMS.names).unionByName(mark).coalesce(1), table)


def _rated_runs(sums: DataFrame) -> DataFrame:
    """Zone risk after every run, from what each run added; all tables here are as small as zones times runs."""
    sums = materialize(sums)
    dates = [r["run_date"] for r in sums.select("run_date").distinct().collect()]
    every = sums.where("rows > 0").select("zone_name", "pollutant").distinct().select(
        "zone_name", "pollutant", F.explode(F.array(*(F.lit(d).cast("date") for d in dates))).alias("run_date"))
    added = sums.where("rows > 0").alias("added")
    same = [F.col(f"every.{c}").eqNullSafe(F.col(f"added.{c}")) for c in ("zone_name", "pollutant", "run_date")]
    # The history has no date and comes first.
    so_far = Window.partitionBy("zone_name", "pollutant").orderBy(F.asc_nulls_first("run_date"))
    totals = every.alias("every").join(added, same, "left").select("every.*", "s", "n", "rows").select(
        "zone_name", "pollutant", "run_date", *(F.sum(c).over(so_far).alias(c) for c in ("s", "n", "rows")))
    means = zones.zone_conditional_means(totals.where("rows > 0"), by=("run_date", "zone_name"))
    score = zones.risk_score(F.col("avg_pm25"))
    earlier = F.lag("level").over(Window.partitionBy("zone_name").orderBy(F.asc_nulls_first("run_date")))
    return (means.withColumn("risk_score", score).withColumn("level", zones.risk_meta(F.col("risk_score"))["level"])
            .withColumn("previous_level", earlier).where("run_date IS NOT NULL")
            .select("run_date", "zone_name", "avg_pm25", "avg_wind", "risk_score", "level", "previous_level"))


# DuckDB statements of what the jobs return, over the stored tables.

ZONE_DAILY_PM25_SQL = f"""WITH {WARD_CTES}
SELECT zone_name, CAST(measured_at AS DATE) AS measured_date, avg(value) AS avg_pm25, count(value) AS reading_count
FROM riw WHERE pollutant = 'pm25' AND measured_at IS NOT NULL GROUP BY ALL"""

ZONE_LIMIT_DAYS_SQL = f"""WITH clean AS ({CLEAN_HISTORY_SQL}), {WARD_CTES.replace("reading_history", "clean")}, daily AS (
  SELECT zone_name, CAST(measured_at AS DATE) AS d, round(avg(value), 6) AS m FROM riw
  WHERE pollutant = 'pm25' AND measured_at IS NOT NULL GROUP BY ALL HAVING count(value) > 0
), over_limit AS (
  SELECT zone_name, d - CAST(row_number() OVER (PARTITION BY zone_name ORDER BY d) AS INTEGER) AS spell
  FROM daily WHERE m > 60
), spells AS (
  SELECT zone_name, max(n) AS longest FROM (SELECT zone_name, spell, count(*) AS n FROM over_limit GROUP BY ALL)
  GROUP BY zone_name
)
SELECT daily.zone_name, count(*) AS days_measured, count(*) FILTER (m > 60) AS days_over,
  coalesce(any_value(longest), 0) AS longest_spell, arg_min(d, (-m, d)) AS worst_date, max(m) AS worst_pm25
FROM daily LEFT JOIN spells ON daily.zone_name IS NOT DISTINCT FROM spells.zone_name GROUP BY daily.zone_name"""

NEXT_DAY_RISK_SQL = f"""WITH clean AS ({CLEAN_HISTORY_SQL}), {WARD_CTES.replace("reading_history", "clean")}, daily AS (
  SELECT zone_name, CAST(measured_at AS DATE) AS d, avg(value) AS m FROM riw
  WHERE pollutant = 'pm25' AND measured_at IS NOT NULL GROUP BY ALL HAVING count(value) > 0
), due AS (
  SELECT * FROM daily UNION ALL SELECT DISTINCT zone_name, (SELECT max(d) FROM daily) + 1, CAST(NULL AS DOUBLE) FROM daily
), expected AS (
  SELECT f.zone_name, f.d, f.m, (SELECT avg(m) FROM (SELECT p.m FROM daily p
    WHERE p.zone_name IS NOT DISTINCT FROM f.zone_name AND p.d < f.d ORDER BY p.d DESC LIMIT 28)) AS e FROM due f
)
SELECT zone_name, d AS forecast_date, e AS expected_pm25,
  CASE WHEN e / 60 * 100 > 100 THEN 'High' WHEN e / 60 * 100 > 50 THEN 'Moderate' ELSE 'Low' END AS level, m AS actual_pm25
FROM expected WHERE e IS NOT NULL"""

PM25_NEAREST_WIND_SQL = f"""WITH clean AS ({CLEAN_HISTORY_SQL}), sites AS (
  SELECT lon, lat, measured_at, avg(value) FILTER (pollutant = 'pm25') AS pm25,
    avg(value) FILTER (pollutant = 'wind_speed') AS wind_speed
  FROM clean WHERE lon IS NOT NULL AND lat IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT s.lon, s.lat, s.measured_at, s.pm25, w.wind_speed, w.lon AS wind_lon, w.lat AS wind_lat,
    2 * 6371 * asin(sqrt(pow(sin(radians(w.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - s.lon) / 2), 2))) AS distance_km
  FROM sites s LEFT JOIN sites w ON w.measured_at = s.measured_at AND w.wind_speed IS NOT NULL WHERE s.pm25 IS NOT NULL
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY lon, lat, measured_at
  ORDER BY lon = wind_lon AND lat = wind_lat DESC, round(distance_km * 1000), wind_lon, wind_lat) = 1"""

RISK_BY_REFRESH_SQL = f"""WITH {LANDED_CTES}, dated AS (
  SELECT CAST(NULL AS DATE) AS run_date, station_name, pollutant, value, measured_at, lon, lat FROM reading_history
  UNION ALL
  SELECT CAST(requested_at AS DATE), station_name, pollutant, value, measured_at, lon, lat
  FROM ingested JOIN listing USING (poll_id)
), all_readings AS (
  SELECT CAST(NULL AS BIGINT) AS reading_id, * EXCLUDE (run_date) FROM dated
), {WARD_CTES.replace("reading_history", "all_readings")}, runs AS (
  SELECT DISTINCT CAST(requested_at AS DATE) AS run_date FROM location_responses UNION ALL SELECT NULL
), rated AS (
  SELECT r.run_date, w.zone_name, avg(value) FILTER (pollutant = 'pm25') AS avg_pm25,
    avg(value) FILTER (pollutant = 'wind_speed') AS avg_wind
  FROM runs r JOIN dated d ON d.run_date IS NULL OR d.run_date <= r.run_date JOIN pos_wards w ON d.lon = w.lon AND d.lat = w.lat
  GROUP BY r.run_date, w.zone_name
), leveled AS (
  SELECT *, avg_pm25 / 60 * 100 AS risk_score,
    CASE WHEN avg_pm25 / 60 * 100 > 100 THEN 'High' WHEN avg_pm25 / 60 * 100 > 50 THEN 'Moderate' ELSE 'Low' END AS level
  FROM rated
), followed AS (
  SELECT *, lag(level) OVER (PARTITION BY zone_name ORDER BY run_date NULLS FIRST) AS previous_level FROM leveled
)
SELECT * FROM followed WHERE run_date IS NOT NULL"""
