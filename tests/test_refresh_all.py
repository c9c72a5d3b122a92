"""One refresh of every report: the stored reports and the map and chart data written beside them."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from aqzone.plans import maps, refresh, weather
from aqzone.session import shared_dir

from conftest import assert_matches_sql, data_dir, duck_for

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def refreshed(spark):
    """The job's result, and the folders it wrote by purpose."""
    work = Path(shared_dir(spark).removeprefix("file:")) / "aqzone"
    before = set(work.glob("*"))
    result = refresh.refresh_all(spark, data_dir(ROOT))
    return result, {p.name.rsplit("-", 1)[0]: str(p) for p in set(work.glob("*")) - before}


def test_counts_and_stored_reports(spark, refreshed):
    result, folders = refreshed
    duck = duck_for(data_dir(ROOT))
    assert_matches_sql(result, duck, refresh.REFRESH_ALL_SQL)
    for name, sql in refresh.REFRESHED_SQL.items():
        assert_matches_sql(spark.read.parquet(f"{folders['refresh']}/{name}"), duck, sql, rel=1e-7, abs_tol=1e-7)


def test_map_data(spark, refreshed):
    folders, duck = refreshed[1], duck_for(data_dir(ROOT))
    markers = spark.read.parquet(f"{folders['pollution-map']}/pm25_markers")
    assert_matches_sql(markers.drop("reading_id"), duck, refresh.over_all_readings(
        f"WITH markers AS ({maps.PM25_MARKERS_SQL}) SELECT * EXCLUDE (reading_id) FROM markers"))
    assert markers.where("reading_id IS NULL").isEmpty()
    assert_matches_sql(spark.read.parquet(f"{folders['pollution-map']}/marker_clusters"), duck,
                       refresh.over_all_readings(maps.MARKER_CLUSTERS_SQL))
    wards = duck.execute("SELECT count(*) FROM wards").fetchone()[0]
    for folder, layer in (("pollution-map", "pollution"), ("risk-map", "risk")):
        lines = [json.loads(r.value) for r in spark.read.text(f"{folders[folder]}/features/{layer}").collect()]
        assert len(lines) == wards and {x["type"] for x in lines} == {"Feature"}


def test_chart_data(spark, refreshed):
    folders, duck = refreshed[1], duck_for(data_dir(ROOT))
    fits = f"SELECT * FROM ({weather.PM25_WEATHER_FIT_SQL}) WHERE x_param = 'temperature'"
    fits = refresh.over_all_readings(f"WITH temperature_fit AS ({fits}) SELECT * FROM temperature_fit")
    assert_matches_sql(spark.read.parquet(f"{folders['weather-report']}/temperature_fit"), duck, fits, rel=1e-7)
    pairs = f"SELECT * FROM ({weather.PAIRED_SERIES_SQL}) WHERE x_param = 'wind_speed'"
    pairs = refresh.over_all_readings(f"WITH wind_pairs AS ({pairs}) SELECT * FROM wind_pairs")
    assert_matches_sql(spark.read.parquet(f"{folders['weather-report']}/wind_pairs"), duck, pairs)
    band = spark.read.parquet(f"{folders['humidity-report']}/humidity_band")
    assert band.count() == 100 and band.where("lower > upper").isEmpty()
