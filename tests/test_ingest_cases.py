"""Ingest on small hand-made landed responses, dirty ones included.

All bodies below are made up for the tests; they imitate the sensor API's
listing and latest-value responses.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from aqzone.operators import ingest as ig
from aqzone.operators import stations as st
from aqzone.sources import landed

T0 = dt.datetime(2026, 1, 1, 0, 0)


def loc(i, name, lon, lat, sensors=None, coords=True):
    e = {"id": i, "name": name}
    if coords:
        e["coordinates"] = {"latitude": lat, "longitude": lon}
    else:
        e["coordinates"] = None
    if sensors is not None:
        e["sensors"] = [{"id": s, "parameter": {"name": p, "units": u}} for s, p, u in sensors]
    return e


def reading(sensor, value, utc):
    r = {"value": value, "datetime": {"utc": utc, "local": "x"}}
    if sensor is not None:
        r["sensorsId"] = sensor
    return r


LISTINGS = [
    (1, T0, 200, json.dumps({"meta": {}, "results": [
        loc(10, "  Alpha ", 80.2, 13.0, [(101, "pm25", "µg/m³"), (102, "no2", "ppb"), (101, "PM25", "x")]),
        loc(11, "Beta", 80.2, 13.0, [(111, "no2", "ppb"), (111, "pm25", "µg/m³")]),
        loc(12, "Gamma", 80.2, 13.0),
        loc(13, "Far", 81.0, 13.0, [(131, "pm25", "µg/m³")]),
        loc(14, "NoCoords", 0, 0, [(141, "pm25", "µg/m³")], coords=False),
        loc(15, "Edge", 80.35, 12.8, [(151, "so2", "ppb"), (152, "humidity", "%")]),
        loc(10, "Alpha later", 80.25, 13.1, [(101, "pm25", "µg/m³"), (103, "temperature", "c")]),
    ]})),
    (1, T0, 200, None),  # replaced below by a copy of the first row
    (2, T0 + dt.timedelta(hours=1), 500, "Internal Server Error"),
    (3, T0 + dt.timedelta(hours=2), 200, '{"meta":{},"results":[{"id":10,"name":"Al'),
    (4, T0 + dt.timedelta(hours=3), 200, "{}"),
    (5, T0 + dt.timedelta(hours=4), 429, json.dumps({"results": []})),
]
LISTINGS[1] = LISTINGS[0]

LATEST = [
    (1, 10, T0, 200, json.dumps({"results": [
        reading(101, 55.5, "2026-01-01T00:00:00Z"), reading(103, 27.0, "2026-01-01T00:00:00.000Z"),
        reading(None, 1.0, "2026-01-01T00:00:00"), reading(999, 1.0, "2026-01-01T00:00:00Z"),
        {"sensorsId": 101, "value": None, "datetime": {"utc": "2026-01-01T01:00:00Z"}},
        {"sensorsId": 101, "value": -999},
    ]})),
    (1, 11, T0, 200, json.dumps({"results": [reading(111, 40.0, "2026-01-01T00:00:00Z"),
                                             reading(101, 40.0, "2026-01-01T00:00:00Z")]})),
    (1, 11, T0, 200, json.dumps({"results": [reading(111, 40.0, "2026-01-01T00:00:00Z"),
                                             reading(101, 40.0, "2026-01-01T00:00:00Z")]})),
    (1, 12, T0, 200, json.dumps({"results": [reading(121, 1.0, "2026-01-01T00:00:00Z")]})),
    (1, 13, T0, 200, json.dumps({"results": [reading(131, 1.0, "2026-01-01T00:00:00Z")]})),
    (1, 14, T0, 200, json.dumps({"results": [reading(141, 1.0, "2026-01-01T00:00:00Z")]})),
    (1, 15, T0, 200, json.dumps({"results": [reading(151, 1.0, "2026-01-01T00:00:00Z"),
                                             reading(152, 80.0, "2026-01-01T00:00:00Z")]})),
    (1, 16, T0, 200, json.dumps({"results": [reading(161, 1.0, "2026-01-01T00:00:00Z")]})),
    (1, 17, T0, 404, json.dumps({"detail": "Not Found"})),
    (2, 10, T0, 502, "<html><body>Bad gateway</body></html>"),
    (3, 10, T0, 200, json.dumps({"results": [reading(101, 1.0, "2026-01-01T00:00:00Z")]})),
]


def frames(spark):
    locs = spark.createDataFrame(LISTINGS, "poll_id BIGINT, requested_at TIMESTAMP_NTZ, http_status INT, body STRING")
    lat = spark.createDataFrame(LATEST, "poll_id BIGINT, location_id BIGINT, requested_at TIMESTAMP_NTZ, "
                                        "http_status INT, body STRING")
    return locs, lat


def test_scan_locations(spark):
    locs, _ = frames(spark)
    rows = landed.scan_locations(locs).orderBy("poll_id", "pos").collect()
    assert [r.poll_id for r in rows] == [1] * 7
    assert rows[0].station_name == "  Alpha " and rows[0].sensor_count == 3
    assert rows[2].sensor_count == 0 and rows[4].lon is None and rows[4].lat is None


def test_bad_bodies_give_no_rows(spark):
    locs, lat = frames(spark)
    assert landed.scan_latest(lat).where("poll_id = 2").count() == 0
    assert landed.scan_latest(lat).where("location_id = 17").count() == 0
    assert landed.scan_locations(locs).where("poll_id > 1").count() == 0


def test_sensor_catalog_later_entry_wins(spark):
    locs, _ = frames(spark)
    cat = {(r.location_id, r.sensor_id): r.parameter for r in ig.sensor_catalog(ig.listings(locs)).collect()}
    assert cat[(11, 111)] == "pm25"
    # The later listing of location 10 replaces the earlier one entirely.
    assert cat[(10, 101)] == "pm25" and (10, 102) not in cat and cat[(10, 103)] == "temperature"
    assert not any(k[0] == 12 for k in cat)


def test_ingest_rows(spark):
    locs, lat = frames(spark)
    rows = ig.ingest_polls(locs, lat).orderBy("location_id", "result_pos").collect()
    got = [(r.location_id, r.result_pos, r.pollutant, r.value, r.station_name) for r in rows]
    assert got == [
        (10, 0, "pm25", 55.5, "Alpha later"),
        (10, 1, "temperature", 27.0, "Alpha later"),
        (10, 4, "pm25", None, "Alpha later"),
        (10, 5, "pm25", -999.0, "Alpha later"),
        (11, 0, "pm25", 40.0, "Beta"),
        (15, 1, "humidity", 80.0, "Edge"),
    ]
    assert rows[0].measured_at == dt.datetime(2026, 1, 1) and rows[1].measured_at == dt.datetime(2026, 1, 1)
    assert rows[3].measured_at is None and rows[3].measured_date is None
    assert len({r.id for r in rows}) == len(rows)


def test_unmatched_reasons(spark):
    locs, lat = frames(spark)
    got = {(r.poll_id, r.location_id, r.pos): (r.reason, r.parameter)
           for r in ig.unmatched_readings(locs, lat).collect()}
    assert got == {
        (1, 10, 2): ("sensor_missing", None),
        (1, 10, 3): ("sensor_unknown", None),
        (1, 11, 1): ("sensor_unknown", None),
        (1, 12, 0): ("sensor_unknown", None),
        (1, 13, 0): ("outside_box", None),
        (1, 14, 0): ("outside_box", None),
        (1, 15, 0): ("parameter_not_allowed", "so2"),
        (1, 16, 0): ("location_not_listed", None),
        (3, 10, 0): ("location_not_listed", None),
    }


def test_ids_do_not_depend_on_batching(spark):
    locs, lat = frames(spark)
    whole = {(r.poll_id, r.location_id, r.result_pos): r.id for r in ig.ingest_polls(locs, lat).collect()}
    part = {(r.poll_id, r.location_id, r.result_pos): r.id
            for r in ig.ingest_polls(locs, lat.where("location_id = 10").repartition(3)).collect()}
    assert part and all(whole[k] == v for k, v in part.items())


def test_station_load(spark):
    locs, _ = frames(spark)
    saved = st.load_stations(ig.listings(locs)).orderBy("station_rank").collect()
    assert [(r.location_id, r.station_rank) for r in saved] == [(10, 1), (11, 2), (12, 3), (15, 4)]
    counts = st.station_count(st.load_stations(ig.listings(locs))).collect()
    assert [(r.poll_id, r.stations) for r in counts] == [(1, 4)]


def test_response_verdicts(spark):
    locs, lat = frames(spark)
    v = {(r.source, r.poll_id, r.location_id): (r.verdict, r.result_count, r.copies)
         for r in landed.response_validation(locs, lat).collect()}
    assert v[("locations", 1, None)] == ("ok", 7, 2)
    assert v[("locations", 2, None)] == ("unparsable", None, 1)
    assert v[("locations", 3, None)] == ("unparsable", None, 1)
    assert v[("locations", 4, None)] == ("no_results", None, 1)
    assert v[("locations", 5, None)] == ("empty", 0, 1)
    assert v[("latest", 1, 11)] == ("ok", 2, 2)
    assert v[("latest", 1, 17)] == ("no_results", None, 1)
    assert v[("latest", 2, 10)] == ("unparsable", None, 1)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_odd_elements_cost_only_themselves(spark, ansi):
    """Made-up bodies whose lists hold numbers, texts, lists and nulls among good elements."""
    listing = {"results": [5, loc(1, "A", 80.2, 13.0, [(11, "pm25", "x")]), [1, 2], None, "text",
                           {"id": 2, "name": "B", "coordinates": {"latitude": 13.0, "longitude": 80.2},
                            "sensors": [7, {"id": 21, "parameter": {"name": "no2", "units": "y"}}, None, {"id": "x"}]},
                           {"id": 3, "name": "C", "sensors": None}, {"id": 4}]}
    latest = {"results": [[], reading(11, 40.0, "2026-01-01T00:00:00Z"), 3, {"sensorsId": 11, "value": "high"}]}
    locs = spark.createDataFrame([(1, T0, 200, json.dumps(listing))], landed_schema(location=False))
    calls = spark.createDataFrame([(1, 1, T0, 200, json.dumps(latest))], landed_schema(location=True))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = landed.scan_locations(locs).orderBy("pos").collect()
        readings = landed.scan_latest(calls).orderBy("pos").collect()
        sensors = ig.sensor_catalog(ig.listings(locs)).orderBy("sensor_id").collect()
        rows = ig.ingest_polls(locs, calls).orderBy("result_pos").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [(r.location_id, r.station_name, r.sensor_count) for r in found] == [
        (None, None, 0), (1, "A", 1), (None, None, 0), (None, None, 0), (None, None, 0), (2, "B", 4), (3, "C", 0), (4, None, 0)]
    assert [(r.sensor_id, r.value) for r in readings] == [(None, None), (11, 40.0), (None, None), (11, None)]
    assert [(s.location_id, s.sensor_id, s.parameter) for s in sensors] == [(1, 11, "pm25"), (2, 21, "no2")]
    assert [(r.result_pos, r.value) for r in rows] == [(1, 40.0), (3, None)]


def landed_schema(location: bool) -> str:
    return f"poll_id BIGINT, {'location_id BIGINT, ' if location else ''}requested_at TIMESTAMP_NTZ, http_status INT, body STRING"


def _plan(df, part):
    return getattr(df._jdf.queryExecution(), part)().toString()


@pytest.mark.parametrize("job", ["unmatched", "located", "resolved", "ingested"])
def test_parsed_listings_are_never_broadcast(spark, job):
    """Few compressed listings hold many entries, so a small table of them must not be taken for a small join side."""
    locs, lat = frames(spark)
    current, readings = ig.listings(locs), landed.scan_latest(lat)
    located = ig.location_readings(current, readings)
    rows = {"unmatched": lambda: ig.unmatched_readings(locs, lat), "located": lambda: located,
            "resolved": lambda: ig.readings_with_parameters(located, ig.sensor_catalog(current)),
            "ingested": lambda: ig.ingest_polls(locs, lat)}[job]()
    assert "Broadcast" not in _plan(rows, "sparkPlan")


def test_listings_are_parsed_once(spark):
    locs, _ = frames(spark)
    plan = _plan(ig.sensor_catalog(ig.listings(locs)), "optimizedPlan")
    assert plan.count("StructField(results,") == 1
    assert plan.count("StructField(parameter,") == 1


def test_copies_are_dropped_without_sorting_bodies(spark):
    """A task would need memory for all its text to sort it."""
    locs, lat = frames(spark)
    for rows in (landed.scan_latest(lat.union(lat)), landed.scan_locations(locs.union(locs))):
        assert "first(body" not in _plan(rows, "optimizedPlan")
    assert landed.scan_latest(lat.union(lat)).count() == landed.scan_latest(lat).count()
