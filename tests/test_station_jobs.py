"""Forecasts, adjusted trends, calibration, heatmap and alerts against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from aqzone.operators import alerts, calibration, zones
from aqzone.operators import weather as wx
from aqzone.plans import stations, trends
from aqzone.streaming import live

from conftest import assert_matches_sql, assert_same_rows, data_dir, duck_for, rows_of_spark

CASES = [
    (trends.next_day_risk, trends.NEXT_DAY_RISK_SQL),
    (stations.weather_adjusted_pm25, stations.WEATHER_ADJUSTED_PM25_SQL),
    (stations.sensor_calibration, stations.SENSOR_CALIBRATION_SQL),
    (stations.pm25_heatmap, stations.PM25_HEATMAP_SQL),
    (live.pm25_alerts, live.PM25_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), duck_for(root), sql, rel=1e-6, abs_tol=2e-6)


def test_forecast_beats_repeating_the_last_day(spark):
    rows = trends.next_day_risk(spark, data_dir("sf0.01")).orderBy("zone_name", "forecast_date").collect()
    ours, repeated, last = [], [], {}
    for r in rows:
        if r["actual_pm25"] is not None:
            if r["zone_name"] in last:
                ours.append(abs(r["expected_pm25"] - r["actual_pm25"]))
                repeated.append(abs(last[r["zone_name"]] - r["actual_pm25"]))
            last[r["zone_name"]] = r["actual_pm25"]
    assert sum(ours) < 0.9 * sum(repeated)


def test_forecast_of_few_days(spark):
    """Made-up means: the coming day is the same for all zones, and a day without a mean counts for nothing."""
    day = lambda d: dt.date(2026, 1, d)
    rows = [("N", day(1), 50.0), ("N", day(3), 90.0), ("N", day(4), None), (None, day(5), 20.0), ("E", day(9), None)]
    got = zones.next_day_forecast(spark.createDataFrame(rows, "zone_name string, measured_date date, avg_pm25 double"))
    assert {tuple(r) for r in got.collect()} == {
        ("N", day(3), 50.0, "Moderate", 90.0), ("N", day(6), 70.0, "High", None), (None, day(6), 20.0, "Low", None)}


def test_weather_effect_is_taken_out(spark):
    """Made-up station-time rows whose PM2.5 follows the weather exactly, on a level for each station and month."""
    rows = []
    for i in range(60):
        h, t, w = float(i * 7 % 31), float(i * 5 % 17), float(i * 3 % 11)
        level = 40.0 if i % 2 else 70.0
        rows.append((f"s{i % 2}", dt.datetime(2026, 1 + i // 30, 1 + i % 28), level + 2 * h - 3 * t + w, h, t, w))
    wide = spark.createDataFrame(rows, "station_name string, measured_at timestamp_ntz, pm25 double, humidity double, temperature double, wind_speed double")
    got = wx.weather_adjusted(wide).collect()
    assert len(got) == 4
    gap = {r["station_name"]: r["adjusted_pm25"] for r in got}
    assert gap["s0"] - gap["s1"] == pytest.approx(30.0)
    assert sum(r["readings"] * r["avg_pm25"] for r in got) == pytest.approx(sum(r["readings"] * r["adjusted_pm25"] for r in got))
    for alike in (wide.withColumn("wind_speed", F.lit(0.1)), wide.withColumn("wind_speed", F.col("humidity") * 2 + F.col("temperature"))):
        assert {r["adjusted_pm25"] for r in wx.weather_adjusted(alike).collect()} == {None}
    assert wx.weather_adjusted(wide.limit(0)).count() == 0


def test_calibration_of_odd_sensors(spark):
    """Made-up readings: a sensor with a constant value, one without a position, one with no common time."""
    t = lambda h: dt.datetime(2026, 1, 1, h)
    values = [(1, t(1), 10.0), (1, t(2), 20.0), (2, t(1), 15.0), (2, t(1), 17.0), (2, t(2), 36.0), (3, t(1), 5.0), (3, t(2), 5.0),
              (4, t(1), 9.0), (5, t(9), 9.0), (6, t(1), -999.0), (7, t(1), 1.0)]
    rows = spark.createDataFrame([(i, "pm25", at, v) for i, at, v in values], "location_id long, pollutant string, measured_at timestamp_ntz, value double")
    places = [(1, 80.2, 13.0, True), (2, 80.2, 13.0, False), (3, 80.2, 13.1, False), (4, None, 13.0, False), (5, 80.3, 13.0, False),
              (6, 80.3, 13.0, False), (7, -100.0, -13.0, True), (8, 80.3, 13.0, True)]
    where = spark.createDataFrame(places, "location_id long, lon double, lat double, is_monitor boolean")
    got = {r["location_id"]: tuple(r)[1:] for r in calibration.sensor_calibration(rows, where).drop("distance_km").collect()}
    assert got == {2: (1, 2, 11.0, 0.5, 2.0), 3: (1, 2, -10.0, None, None), 4: (None, 0, None, None, None), 5: (1, 0, None, None, None)}


def test_alerts_over_single_polls(spark):
    """Made-up polls: a corrected reading, a poll without recent readings, and an alert that stays open."""
    at = lambda d, h: dt.datetime(2026, 1, d, h)
    polls = spark.createDataFrame([(1, at(1, 12)), (2, at(1, 13)), (3, at(1, 14)), (4, at(3, 0)), (5, at(3, 1)), (6, at(3, 2))], "poll_id long, requested_at timestamp_ntz")
    rows = [(1, 0, at(1, 11), 61.0), (2, 0, at(1, 11), 70.0), (2, 1, at(1, 11), 80.0), (3, 0, at(1, 11), 60.0),
            (4, 0, at(1, 11), 500.0), (5, 0, at(3, 1), 90.0), (6, 0, at(3, 3), 5.0)]
    readings = spark.createDataFrame([(9, 1, "pm25", f"name {p}", p, pos, m, v) for p, pos, m, v in rows],
                                     "location_id long, sensor_id long, pollutant string, station_name string, poll_id long, result_pos int, measured_at timestamp_ntz, value double")
    got = alerts.level_alerts(alerts.poll_levels(readings, polls)).orderBy("alert_no").collect()
    assert [tuple(r) for r in got] == [(9, 1, "name 1", at(1, 12), at(1, 14), 80.0), (9, 2, "name 5", at(3, 1), None, 90.0)]


def test_alerts_after_a_stop(spark):
    """Polls that land in two parts, the later ones first, give the same log; a repeated run changes nothing."""
    root, land, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = rows_of_spark(live.pm25_alerts(spark, root))
    got = None
    for part in ("poll_id % 2 = 1", "poll_id % 2 = 0", "poll_id = 2"):
        for t in ("location_responses", "latest_responses"):
            spark.read.parquet(f"{root}/{t}.parquet").where(part).coalesce(1).write.mode("append").parquet(f"{land}/{t}.parquet")
        got = rows_of_spark(live.pm25_alerts(spark, land, work))
    assert whole and len(got) == len(whole)
    assert_same_rows(got, whole)
