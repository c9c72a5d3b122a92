"""Point-in-ward containment: hand-worked boundary cases and properties.

Both plans (the banded edge join for batch and the row-wise test for streams)
are checked against the expected wards and against a plain Python ray cast.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aqzone.operators import spatial
from aqzone.sources import boundaries


def box(x0, y0, x1, y1, reverse=False):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring[::-1] if reverse else ring


WARDS = [
    (1, "Zone A", {"type": "Polygon", "coordinates": [box(0, 0, 4, 4), box(1, 1, 2, 2, reverse=True)]}),
    (2, "Zone A", {"type": "Polygon", "coordinates": [box(4, 0, 8, 4)]}),
    (3, "Zone B", {"type": "MultiPolygon", "coordinates": [
        [[[10, 0], [14, 0], [10, 4], [10, 0]]], [box(20, 0, 22, 2)]]}),
    (4, "Zone C", {"type": "Polygon", "coordinates": [[[0, 10], [6, 10], [6, 14], [3, 12], [0, 14], [0, 10]]]}),
    (5, "Zone D", {"type": "Polygon", "coordinates": [box(7, 3, 9, 5, reverse=True)]}),
    (6, "Zone E", {"type": "Polygon", "coordinates": [box(30, 30, 32, 32)]}),
    (7, "Zone F", None),
]

POINTS = [
    ((3.0, 3.0), {1}),        # interior
    ((1.5, 1.5), set()),      # in the hole
    ((1.0, 1.5), set()),      # on the hole's edge
    ((4.0, 2.0), set()),      # on a shared edge
    ((0.0, 0.0), set()),      # on a vertex
    ((11.0, 1.0), {3}),       # first part
    ((21.0, 1.0), {3}),       # second part
    ((12.0, 2.0), set()),     # on a slanted edge
    ((3.0, 13.0), set()),     # in the notch
    ((1.0, 12.0), {4}),       # level with a vertex
    ((7.5, 3.5), {2, 5}),     # overlap
    ((50.0, 50.0), set()),    # outside everything
]


def wards_df(spark, wards=WARDS):
    rows = [(wid, f"Ward {wid}", str(wid), zone, None if g is None else json.dumps(g)) for wid, zone, g in wards]
    return spark.createDataFrame(rows, "ward_id BIGINT, ward_name STRING, zone_no STRING, zone_name STRING, "
                                       "geometry STRING")


def expected_pairs():
    return {(x, y, w) for (x, y), ws in POINTS for w in ws}


def test_banded_join_cases(spark):
    zones = boundaries.scan_zones(wards_df(spark))
    pts = spark.createDataFrame([p for p, _ in POINTS], "lon DOUBLE, lat DOUBLE")
    got = {(r.lon, r.lat, r.ward_id) for r in spatial.locate_positions(pts, zones).collect()}
    assert got == expected_pairs()


def test_null_positions_and_geometry_match_nothing(spark):
    zones = boundaries.scan_zones(wards_df(spark))
    readings = spark.createDataFrame(
        [(1, None, 1.0, "pm25", 1.0), (2, 3.0, None, "pm25", 1.0), (3, 3.0, 3.0, "pm25", None)],
        "reading_id BIGINT, lon DOUBLE, lat DOUBLE, pollutant STRING, value DOUBLE")
    got = spatial.readings_in_wards(readings, zones).select("reading_id", "ward_id").collect()
    assert [(r.reading_id, r.ward_id) for r in got] == [(3, 1)]


def test_band_size_does_not_change_result(spark):
    zones = boundaries.scan_zones(wards_df(spark))
    pts = spark.createDataFrame([p for p, _ in POINTS], "lon DOUBLE, lat DOUBLE")
    for band in (0.25, 1.0, 3.0, 100.0):
        got = {(r.lon, r.lat, r.ward_id) for r in spatial.locate_positions(pts, zones, band).collect()}
        assert got == expected_pairs(), band


def ray_cast(px, py, rings):
    """Plain even-odd test per ring, strict: None when on an edge."""
    def on_segment(ax, ay, bx, by):
        c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        return c == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)

    parities = []
    for ring in rings:
        inside = False
        n = len(ring)
        for i in range(n):
            (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
            if on_segment(ax, ay, bx, by):
                return None
            if (ay > py) != (by > py):
                c = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
                if (c > 0) == (by > ay):
                    inside = not inside
        parities.append(inside)
    return parities[0] and not any(parities[1:])


coord = st.integers(min_value=0, max_value=16).map(lambda v: v / 4.0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    triangles=st.lists(st.tuples(coord, coord, coord, coord, coord, coord), min_size=1, max_size=4),
    points=st.lists(st.tuples(coord, coord), min_size=1, max_size=12, unique=True),
    reverse=st.booleans(),
)
def test_matches_plain_ray_cast(spark, triangles, points, reverse):
    wards = []
    for i, (x0, y0, x1, y1, x2, y2) in enumerate(triangles):
        ring = [[x0, y0], [x1, y1], [x2, y2], [x0, y0]]
        if reverse:
            ring = ring[::-1]
        wards.append((i + 1, f"z{i % 2}", {"type": "Polygon", "coordinates": [ring]}))
    zones = boundaries.scan_zones(wards_df(spark, wards))
    pts = spark.createDataFrame(points, "lon DOUBLE, lat DOUBLE")
    expected = set()
    for wid, _, g in wards:
        ring = [tuple(v) for v in g["coordinates"][0]]
        area2 = sum(ring[k][0] * ring[k + 1][1] - ring[k + 1][0] * ring[k][1] for k in range(len(ring) - 1))
        for px, py in points:
            if area2 != 0 and ray_cast(px, py, [ring[:-1]]):
                expected.add((px, py, wid))
    got = {(r.lon, r.lat, r.ward_id) for r in spatial.locate_positions(pts, zones, 0.5).collect()}
    assert got == expected


def test_no_nested_loop_join_in_plan(spark):
    zones = boundaries.scan_zones(wards_df(spark))
    pts = spark.createDataFrame([p for p, _ in POINTS], "lon DOUBLE, lat DOUBLE")
    plan = spatial.locate_positions(pts, zones)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_zones_shapes(spark):
    z = boundaries.scan_zones(wards_df(spark)).orderBy("ward_id").collect()
    assert z[0].geom_type == "Polygon" and len(z[0].polygons) == 1 and len(z[0].polygons[0]) == 2
    assert z[2].geom_type == "MultiPolygon" and len(z[2].polygons) == 2
    assert z[0].n_vertices == 10
    assert z[6].polygons is None and z[6].geom_type is None and z[6].n_vertices is None


def test_geometry_verdicts(spark):
    bad = [
        (1, "a", None),
        (2, "a", "not json"),
        (3, "a", json.dumps({"type": "Point", "coordinates": [1, 2]})),
        (4, "a", json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 0]]]})),
        (5, "a", json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]})),
        (6, "a", json.dumps({"type": "Polygon", "coordinates": [box(0, 0, 1, 1)]})),
        (7, "a", json.dumps({"type": "Polygon", "coordinates": [[0, 0], [1, 0]]})),
    ]
    rows = [(wid, "w", "1", z, g) for wid, z, g in bad]
    df = spark.createDataFrame(rows, "ward_id BIGINT, ward_name STRING, zone_no STRING, zone_name STRING, "
                                     "geometry STRING")
    got = {r.ward_id: (r.verdict, r.n_parts, r.n_rings)
           for r in boundaries.ward_geometry_validation(df).collect()}
    assert got[1] == ("missing", None, None)
    assert got[2][0] == "unparsable" and got[3][0] == "unparsable" and got[7][0] == "unparsable"
    assert got[4] == ("too_few_vertices", 1, 1)
    assert got[5] == ("unclosed", 1, 1)
    assert got[6] == ("ok", 1, 1)


def test_readings_join_keeps_each_containing_ward(spark):
    zones = boundaries.scan_zones(wards_df(spark))
    readings = spark.createDataFrame(
        [(1, 7.5, 3.5, "pm25", 10.0), (2, 7.5, 3.5, "pm25", 10.0)],
        "reading_id BIGINT, lon DOUBLE, lat DOUBLE, pollutant STRING, value DOUBLE")
    got = sorted((r.reading_id, r.ward_id) for r in
                 spatial.readings_in_wards(readings, zones).select("reading_id", "ward_id").collect())
    assert got == [(1, 2), (1, 5), (2, 2), (2, 5)]
    assert spatial.readings_in_wards(readings, zones).where(F.col("zone_name").isNull()).count() == 0
