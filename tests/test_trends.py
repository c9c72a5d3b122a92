"""Zone trends, nearest wind, risk runs and ordered rows against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from aqzone.operators import nearest, zones
from aqzone.operators import weather as wx
from aqzone.plans import refresh, trends, weather

from conftest import assert_matches_sql, assert_same_rows, data_dir, duck_for, rows_of_spark

CASES = [
    (trends.zone_daily_pm25, trends.ZONE_DAILY_PM25_SQL),
    (trends.zone_limit_days, trends.ZONE_LIMIT_DAYS_SQL),
    (trends.pm25_nearest_wind, trends.PM25_NEAREST_WIND_SQL),
    (trends.risk_by_refresh, trends.RISK_BY_REFRESH_SQL),
    (weather.ordered_wide, weather.ORDERED_WIDE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), duck_for(root), sql)


def test_rows_come_in_order_of_position(spark):
    """Made-up stations whose names sort by code point; no position is missing, also for empty ranges."""
    names = [" a", "B", "a", "z", "é", "a ", "😀"]
    rows = [(n, dt.datetime(2026, 1, d), 1.0) for d in (3, 1, 2) for n in names]
    got = wx.ordered_wide(spark.createDataFrame(rows, "station_name string, measured_at timestamp_ntz, pm25 double")).collect()
    assert [r["position"] for r in got] == list(range(len(rows)))
    assert [(r["station_name"], r["measured_at"]) for r in got] == sorted((r[:2] for r in rows), key=lambda r: (r[0].encode(), r[1]))
    assert wx.ordered_wide(spark.createDataFrame([], "station_name string, measured_at timestamp_ntz, pm25 double")).collect() == []


def test_spells_and_worst_days(spark):
    """Made-up daily means: a gap and a day at the limit end a spell; the earliest of equal worst days counts."""
    day = lambda d: dt.date(2026, 1, d)
    north = [(1, 61.0), (2, 62.0), (4, 80.0), (5, 80.0), (6, 60.0000001), (7, 61.0), (8, 61.0), (9, 61.0), (10, None), (11, 61.0)]
    rows = [("North", day(d), m) for d, m in north] + [(None, day(1), 10.0), ("Empty", day(1), None)]
    got = zones.limit_days(spark.createDataFrame(rows, "zone_name string, measured_date date, avg_pm25 double")).collect()
    assert {tuple(r) for r in got} == {("North", 9, 8, 3, day(4), 80.0), (None, 1, 0, 0, day(1), 10.0)}


def test_nearest_wind_around_the_globe(spark):
    """Made-up sites: across the date line, at a pole, far away, tied, and with no wind at their time."""
    t, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(179.99, 0.0, t, 1.0, None), (-179.99, 0.0, t, None, 5.0), (178.0, 0.0, t, None, 6.0),
            (10.0, 89.99, t, 2.0, None), (-170.0, 89.99, t, None, 7.0), (10.0, 89.0, t, None, 8.0),
            (50.0, 10.0, t, 3.0, None), (50.01, 10.0, t, None, 9.0), (49.99, 10.0, t, None, 10.0),
            (-60.0, -40.0, t, 4.0, None), (50.0, 10.0, later, 5.0, None), (49.99, 10.0, t, 6.0, 10.0)]
    schema = "lon double, lat double, measured_at timestamp_ntz, pm25 double, wind_speed double"
    merged = [r for r in rows if r[:3] != (49.99, 10.0, t) or r[3]]
    got = {r["pm25"]: r["wind_speed"] for r in nearest.with_nearest_wind(spark.createDataFrame(merged, schema)).collect()}
    assert got == {1.0: 5.0, 2.0: 7.0, 3.0: 10.0, 4.0: got[4.0], 5.0: None, 6.0: 10.0}
    far = nearest.with_nearest_wind(spark.createDataFrame(merged, schema), cells=()).collect()
    assert {r["pm25"]: r["wind_speed"] for r in far} == got


def test_pausing_between_runs_changes_nothing(spark):
    root, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = rows_of_spark(trends.risk_by_refresh(spark, root))
    middle = sorted(r[0] for r in whole)[len(whole) // 2]
    part = trends.risk_by_refresh(spark, root, work, until=middle)
    assert 0 < part.count() < len(whole)
    assert_same_rows(rows_of_spark(trends.risk_by_refresh(spark, root, work)), whole)
    assert_same_rows(rows_of_spark(trends.risk_by_refresh(spark, root, work)), whole)
    last = {r[1]: r[2:6] for r in whole if r[0] == max(r[0] for r in whole)}
    for r in refresh.risk_after_ingest(spark, root, side_outputs=False).collect():
        assert r["zone_name"] not in last or r["avg_pm25"] == pytest.approx(last[r["zone_name"]][0])
