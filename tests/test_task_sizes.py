"""Work of one task stays bounded however large the tables are, and responses are parsed once."""

from __future__ import annotations

from pyspark.sql import functions as F

from aqzone.operators import coverage, nearest
from aqzone.sources import landed


def test_history_is_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(coverage, "READINGS_PER_TASK", 10)
    readings = spark.range(400).selectExpr(
        "id AS reading_id", "concat('s', id % 7) AS station_name", "if(id % 2 = 0, 'pm25', 'no2') AS pollutant", "CAST(id % 200 AS DOUBLE) AS value",
        "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, id % 200) AS measured_at", "80.2D AS lon", "13.0D AS lat")
    judged = coverage.judged_history(readings)
    assert judged.columns == [*readings.columns, "reason"]
    assert judged.select(F.spark_partition_id()).distinct().count() > 20
    assert judged.where("reason IS NULL").count() == 400


def test_responses_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(landed, "BODY_BYTES_PER_TASK", 100)
    body = '{"results":[{"sensorsId":1,"value":2.0}]}'
    calls = spark.range(100).selectExpr("id % 50 AS poll_id", "id % 5 AS location_id", f"'{body}' AS body")
    found = landed.scan_latest(calls)
    assert found.select(F.spark_partition_id()).distinct().count() > 20
    assert found.count() == 50


def test_body_is_parsed_once(spark):
    plan = spark.range(1).selectExpr("'{}' AS body").select(landed._results().alias("r"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("from_json") == 1


def test_search_ends_when_no_site_is_open(spark, monkeypatch):
    steps, store = [], nearest.store
    monkeypatch.setattr(nearest, "store", lambda df: steps.append(df) or store(df))
    points = spark.createDataFrame([(80.0, 13.0, 1), (80.02, 13.0, 1)], "lon double, lat double, t int")
    targets = spark.createDataFrame([(80.01, 13.0, 1, 5)], "to_lon double, to_lat double, t int, v int")
    assert [r.v for r in nearest.nearest(points, targets, ["t"], ["v"]).collect()] == [5, 5]
    assert len(steps) == 1
