"""Sinks (append, merge on id), the bootstrap band and plan shapes."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest

from aqzone.operators import ingest as ig
from aqzone.operators import weather as wx
from aqzone.plans import ingest as ingest_jobs
from aqzone.plans import maps, refresh, weather
from aqzone.sources import sinks

from conftest import data_dir


def _landed(spark, folder="sf0.01"):
    root = data_dir(folder)
    return (spark.read.parquet(f"{root}/location_responses.parquet"),
            spark.read.parquet(f"{root}/latest_responses.parquet"))


def test_appending_a_poll_twice_doubles_it(spark):
    rows = ig.ingest_polls(*_landed(spark)).where("poll_id = 1")
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/measurements"
    sinks.append_measurements(rows, table)
    n = spark.read.parquet(table).count()
    sinks.append_measurements(rows, table)
    assert n > 0 and spark.read.parquet(table).count() == 2 * n


def test_merge_on_id_is_idempotent(spark):
    rows = ig.ingest_polls(*_landed(spark))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sinks.upsert_snapshot(spark, rows.where("poll_id <= 10"), ["id"], None, f"{work}/s0")
    second = sinks.upsert_snapshot(spark, rows.where("poll_id >= 5"), ["id"], f"{work}/s0", f"{work}/s1")
    third = sinks.upsert_snapshot(spark, rows, ["id"], f"{work}/s1", f"{work}/s2")
    assert first.count() == rows.where("poll_id <= 10").count()
    assert second.count() == rows.count() == third.count()
    assert third.groupBy("id").count().where("count > 1").count() == 0


def _files(table):
    import os
    return {d: sorted(f for f in os.listdir(f"{table}/{d}") if f.endswith(".parquet"))
            for d in os.listdir(table) if d.startswith("measured_date=")}


def test_partition_merge_matches_one_ingest_for_any_split(spark):
    rows = ig.ingest_polls(*_landed(spark)).persist()
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/measurements"
    sinks.merge_into_partitions(spark, rows.where("poll_id >= 30"), ["id"], table)
    sinks.merge_into_partitions(spark, rows.where("poll_id <= 10"), ["id"], table)
    sinks.merge_into_partitions(spark, rows.where("poll_id >= 5"), ["id"], table)
    got = spark.read.parquet(table).select(*rows.columns)
    assert got.count() == rows.count()
    assert got.exceptAll(rows).count() == 0 and rows.exceptAll(got).count() == 0
    rows.unpersist()


def test_partition_merge_leaves_untouched_dates_alone(spark):
    rows = ig.ingest_polls(*_landed(spark)).persist()
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/measurements"
    sinks.merge_into_partitions(spark, rows, ["id"], table)
    before = _files(table)
    last = rows.agg({"measured_date": "max"}).first()[0]
    sinks.merge_into_partitions(spark, rows.where(rows.measured_date == last), ["id"], table)
    after = _files(table)
    changed = {d for d in before if before[d] != after.get(d)}
    assert changed == {f"measured_date={last}"}
    assert spark.read.parquet(table).count() == rows.count()
    rows.unpersist()


def test_partition_merge_moves_a_row_whose_date_changed(spark):
    import datetime as dt
    # Made-up rows: reading "a" is stored under one day and comes again under another.
    schema = "id STRING, value DOUBLE, measured_date DATE"
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/measurements"
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    sinks.merge_into_partitions(spark, spark.createDataFrame(
        [("a", 1.0, d1), ("b", 2.0, d1), ("c", 3.0, d3), ("n", 5.0, None)], schema), ["id"], table)
    sinks.merge_into_partitions(spark, spark.createDataFrame(
        [("a", 9.0, d2), ("m", 6.0, None)], schema), ["id"], table)
    got = sorted((r.id, r.value, str(r.measured_date)) for r in spark.read.parquet(table).collect())
    assert got == [("a", 9.0, str(d2)), ("b", 2.0, str(d1)), ("c", 3.0, str(d3)), ("m", 6.0, "None"),
                   ("n", 5.0, "None")]


def test_idempotent_reingest_equals_single_ingest(spark):
    root = data_dir("odd")
    again = ingest_jobs.idempotent_reingest(spark, root, rounds=3)
    once = ig.ingest_polls(*_landed(spark, "odd"))
    assert again.count() == once.count()
    assert again.join(once.select("id"), "id", "left_anti").count() == 0


@pytest.mark.parametrize("param", ["humidity", "temperature"])
def test_band_is_within_tolerance_of_robust_variance(spark, param):
    """At the default 1000 resamples each band edge lies within 0.25 h of fit -/+ h."""
    root = data_dir("sf0.01")
    wide = wx.wide_readings(spark.read.parquet(f"{root}/reading_history.parquet")).persist()
    band = weather.fit_band_from(wide, (param,)).orderBy("grid_pos").collect()
    pairs = wx.paired_series(wide, (param,)).select("x", "pm25").toPandas()
    x, y = pairs["x"].to_numpy(), pairs["pm25"].to_numpy()
    n = len(x)
    xc = x - x.mean()
    sxx = (xc ** 2).sum()
    slope = (xc * (y - y.mean())).sum() / sxx
    intercept = y.mean() - slope * x.mean()
    e = y - (intercept + slope * x)
    assert len(band) == 100
    assert band[0].x == pytest.approx(x.min()) and band[-1].x == pytest.approx(x.max())
    for b in band:
        assert b.fit == pytest.approx(intercept + slope * b.x, rel=1e-6)
        v = float(np.sum(e ** 2 * (1.0 / n + xc * (b.x - x.mean()) / sxx) ** 2))
        h = 1.96 * math.sqrt(v)
        assert abs(b.lower - (b.fit - h)) <= 0.25 * h
        assert abs(b.upper - (b.fit + h)) <= 0.25 * h
    wide.unpersist()


def test_band_reruns_agree(spark):
    root = data_dir("sf0.001")
    wide = wx.wide_readings(spark.read.parquet(f"{root}/reading_history.parquet"))
    a = sorted(tuple(r) for r in weather.fit_band_from(wide, resamples=200).collect())
    b = sorted(tuple(r) for r in weather.fit_band_from(wide.repartition(5), resamples=200).collect())
    # Same draws on any partitioning; only the order of floating-point sums differs.
    assert [r[:2] for r in a] == [r[:2] for r in b]
    for ra, rb in zip(a, b):
        assert ra[2:] == pytest.approx(rb[2:], rel=1e-9, abs=1e-9)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LOOP_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
    maps.readings_in_wards, maps.station_wards, maps.zone_pm25_mean, maps.zone_value_classes,
    lambda s, r: maps.risk_report(s, r, side_outputs=False), lambda s, r: maps.pollution_report(s, r, side_outputs=False),
    weather.wide_readings, weather.pm25_weather_fit, weather.pm25_fit_band, refresh.data_readiness,
    ingest_jobs.unmatched_readings, ingest_jobs.station_count, ingest_jobs.response_validation,
    maps.marker_clusters,
])
def test_plans_stay_in_the_jvm_without_loop_joins(spark, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(p in plan for p in PYTHON_NODES), plan
    assert not any(p in plan for p in LOOP_NODES), plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = maps.pm25_markers(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pollutant), EqualTo(pollutant,pm25)]" in plan
    wide = weather.wide_readings(spark, data_dir("sf0.001"))
    wplan = wide._jdf.queryExecution().executedPlan().toString()
    assert "unit" not in wplan.split("ReadSchema:")[1].split("\n")[0]
