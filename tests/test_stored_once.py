"""Jobs over growing tables parse the responses once for each ingest and keep what they read again as Parquet."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from aqzone.operators import ingest as ig
from aqzone.plans import ingest, refresh, stations, trends
from aqzone.sources import landed, sinks
from aqzone.streaming import live

from test_ingest_cases import T0, landed_schema, loc, reading

JOBS = [refresh.append_measurements, stations.sensor_calibration, ingest.idempotent_reingest, live.pm25_alerts, trends.risk_by_refresh]


@pytest.fixture(scope="module")
def root(spark):
    """Made-up tables: two polls of a sensor and a monitor, one older reading and one ward."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listed = json.dumps({"results": [loc(1, "A", 80.2, 13.0, [(11, "pm25", "µg/m³")]),
                                     {**loc(2, "B", 80.21, 13.0, [(21, "pm25", "µg/m³")]), "isMonitor": True}]})
    hour = lambda h: T0 + dt.timedelta(hours=h)
    calls = [(p, i, hour(p), 200, json.dumps({"results": [reading(10 * i + 1, 70.0 + p + i, f"2026-01-01T0{p}:00:00Z")]}))
             for p in (1, 2) for i in (1, 2)]
    square = {"type": "Polygon", "coordinates": [[[80.1, 12.9], [80.3, 12.9], [80.3, 13.1], [80.1, 13.1], [80.1, 12.9]]]}
    for name, rows, schema in (
            ("location_responses", [(p, hour(p), 200, listed) for p in (1, 2)], landed_schema(location=False)),
            ("latest_responses", calls + calls[:1], landed_schema(location=True)),
            ("reading_history", [(1, "A", "pm25", 50.0, "µg/m³", T0, 80.2, 13.0)],
             "reading_id BIGINT, station_name STRING, pollutant STRING, value DOUBLE, unit STRING, measured_at TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE"),
            ("wards", [(1, "W", "1", "Z", json.dumps(square))], "ward_id BIGINT, ward_name STRING, zone_no STRING, zone_name STRING, geometry STRING")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, rows", list(zip(JOBS, (5, 1, 4, 2, 1))), ids=[j.__name__ for j in JOBS])
def test_readings_are_not_checkpointed(spark, root, monkeypatch, job, rows):
    kind, kept = type(spark.range(1)), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, eager=True: kept.append(df.columns) or checkpoint(df, eager))
    assert job(spark, root).count() == rows
    assert [columns for columns in kept if "value" in columns] == []


def test_calibration_parses_listings_once(spark, root, monkeypatch):
    parsed, parse = [], landed.current_listing
    monkeypatch.setattr(landed, "current_listing", lambda *a, **k: parsed.append(a) or parse(*a, **k))
    found = stations.sensor_calibration(spark, root).first()
    assert (found["location_id"], found["monitor_id"], found["pairs"], found["bias"]) == (1, 2, 2, -1.0)
    assert len(parsed) == 1


def test_copies_are_dropped_before_lists_become_rows(spark, root):
    calls = spark.read.parquet(f"{root}/latest_responses.parquet")
    plan = landed.scan_latest(calls)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
    assert landed.scan_latest(calls).count() == 4


def test_only_missing_rows_are_added_to_a_table(spark, root):
    rows = ig.ingest_polls(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("location_responses", "latest_responses")))
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (rows.where("poll_id = 1"), rows, rows):
        sinks.append_missing(spark, part, table)
    assert spark.read.parquet(table).count() == 4
