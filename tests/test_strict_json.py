"""Landed bodies and ward geometry count only when they are one complete, valid JSON document."""

from __future__ import annotations

import json

import pytest

from aqzone.operators import zones
from aqzone.sources import boundaries, landed

# Made-up response bodies, most of them deliberately broken.
BODIES = {
    '{"results":[{"id":1}]}': "ok",
    ' {"results":[]}\n': "empty",
    '{"results":[{"id":1}]} trailing': "unparsable",
    '{"results":[{"id":1}]}{"results":[]}': "unparsable",
    '{"results":[{"id":1}]},{"results":[]}': "unparsable",
    '{"results":[{"id":1}]}]': "unparsable",
    '{"results":[{"id":1}]}}': "unparsable",
    "{'results':[{'id':1}]}": "unparsable",
    '{"results":[{"id":NaN}]}': "unparsable",
    '{"results":[{"id":1}': "unparsable",
    "": "unparsable",
    None: "unparsable",
    "null": "no_results",
    '[{"results":[{"id":1}]}]': "no_results",
    '{"results":"[1,2]"}': "no_results",
    '{"results":null}': "no_results",
}


def test_bodies(spark):
    rows = [(i, None, 200, body) for i, body in enumerate(BODIES)]
    listings = spark.createDataFrame(rows, "poll_id long, requested_at timestamp_ntz, http_status int, body string")
    calls = spark.createDataFrame([], "poll_id long, location_id long, http_status int, body string")
    verdicts = {r.poll_id: r.verdict for r in landed.response_validation(listings, calls).collect()}
    assert [verdicts[i] for i in range(len(rows))] == list(BODIES.values())
    assert [r.poll_id for r in landed.scan_locations(listings).collect()] == [0]


RING = [[0, 0], [1, 0], [1, 1], [0, 0]]


@pytest.mark.parametrize("geometry, valid", [
    (json.dumps({"type": "Polygon", "coordinates": [RING]}, indent=1), True),
    (json.dumps({"type": "Polygon", "coordinates": [RING]}) + " x", False),
    (str({"type": "Polygon", "coordinates": [RING]}), False),
    (None, False),
])
def test_geometry_and_features(spark, geometry, valid):
    wards = spark.createDataFrame([(1, None, None, None, geometry)],
                                  "ward_id long, ward_name string, zone_no string, zone_name string, geometry string")
    assert (boundaries.scan_zones(wards).first().geom_type == "Polygon") is valid
    means = spark.createDataFrame([], "zone_name string, avg_value double")
    feature = zones.pollution_features(wards, zones.pollution_layer(wards, means)).first().feature
    assert "\n" not in feature
    feature = json.loads(feature)
    assert feature["geometry"] == (json.loads(geometry) if valid else None)
    assert feature["properties"] == {"Zone Name": None, "Zone_No": None, "current_pm25": "No Data"}
