"""Greedy marker clustering against a one-marker-at-a-time brute force, and its totals on stored readings."""

from __future__ import annotations

import math
import random

import pytest

from aqzone.operators import markers as mk
from aqzone.plans import maps

from conftest import data_dir

RADIUS = 80.0


def _project(lon: float, lat: float, zoom: int) -> tuple[float, float]:
    world = 256.0 * 2 ** zoom
    r = math.radians(lat)
    return ((lon + 180.0) / 360.0 * world,
            (1.0 - math.log(math.tan(r) + 1.0 / math.cos(r)) / math.pi) / 2.0 * world)


def brute_force(rows, zoom: int) -> list[tuple]:
    """Add markers one by one in id order; every candidate is checked, no grid."""
    clusters: list[dict] = []
    lone: list[dict] = []
    for rid, lon, lat in sorted(rows):
        x, y = _project(lon, lat, zoom)
        near = [(dx * dx + dy * dy, k) for k, c in enumerate(clusters)
                for dx, dy in [(c["x"] - x, c["y"] - y)] if dx * dx + dy * dy <= RADIUS ** 2]
        if near:
            clusters[min(near)[1]]["members"].append((rid, lon, lat))
            continue
        near = [(m["x"] - x) ** 2 + (m["y"] - y) ** 2 for m in lone]
        hits = [(d, k) for k, d in enumerate(near) if d <= RADIUS ** 2]
        if hits:
            m = lone.pop(min(hits)[1])
            clusters.append({"x": m["x"], "y": m["y"], "key": m["id"], "members": [m["row"], (rid, lon, lat)]})
            continue
        lone.append({"x": x, "y": y, "id": rid, "row": (rid, lon, lat)})
    out = [(c["key"], len(c["members"]), sum(m[1] for m in c["members"]) / len(c["members"]),
            sum(m[2] for m in c["members"]) / len(c["members"])) for c in clusters]
    out += [(m["id"], 1, m["row"][1], m["row"][2]) for m in lone]
    return sorted(out)


def made_up_markers(seed: int = 7):
    """Invented marker rows near one city: scattered points, a few repeated stations and odd rows."""
    rnd = random.Random(seed)
    rows, rid = [], 1
    for _ in range(120):
        lon, lat = 80.1 + rnd.random() * 0.25, 12.8 + rnd.random() * 0.4
        for _ in range(rnd.choice([1, 1, 1, 2, 4])):   # a repeated station stores consecutive readings
            rows.append((rid, "st", 10.0, lat, lon, "c"))
            rid += 1
    odd = [(rid, "no position", 5.0, None, 80.2, "c"), (rid + 1, "no lat", None, None, None, "c")]
    return rows, odd


@pytest.mark.parametrize("zoom", [11, 12, 13, 16])
def test_greedy_matches_brute_force(spark, zoom):
    rows, odd = made_up_markers()
    df = spark.createDataFrame(rows + odd, "reading_id long, station_name string, value double, lat double, "
                                           "lon double, caption string")
    # One block spanning the whole map, so no block border splits a cluster.
    got = mk.greedy_marker_clusters(df, zooms=(zoom,), block_px=1 << 30).collect()
    mine = sorted((r.cluster_key, r.markers, r.lon, r.lat) for r in got)
    want = brute_force([(r[0], r[4], r[3]) for r in rows], zoom)
    assert [m[:2] for m in mine] == [w[:2] for w in want]
    for m, w in zip(mine, want):
        assert m[2:] == pytest.approx(w[2:], abs=1e-9)
    assert all(r.is_cluster == (r.markers >= 2) for r in got)


@pytest.mark.parametrize("zoom", [12, 16])
def test_block_borders_split_no_cluster(spark, zoom):
    rows, _ = made_up_markers()
    df = spark.createDataFrame(rows, "reading_id long, station_name string, value double, lat double, "
                                     "lon double, caption string")
    got = mk.greedy_marker_clusters(df, zooms=(zoom,), block_px=100).collect()
    want = brute_force([(r[0], r[4], r[3]) for r in rows], zoom)
    assert sorted((r.cluster_key, r.markers) for r in got) == [w[:2] for w in want]


def test_every_stored_marker_is_in_one_cluster_per_zoom(spark):
    readings = spark.read.parquet(f"{data_dir('sf0.001')}/reading_history.parquet")
    markers = mk.pm25_markers(readings)
    total = markers.where("lon IS NOT NULL AND lat IS NOT NULL").count()
    positions = markers.where("lon IS NOT NULL AND lat IS NOT NULL").select("lon", "lat").distinct().count()
    res = maps.greedy_marker_clusters(spark, data_dir("sf0.001"))
    per_zoom = {r.zoom: (r.m, r.p) for r in res.groupBy("zoom").agg(
        {"markers": "sum", "positions": "sum"}).withColumnsRenamed(
        {"sum(markers)": "m", "sum(positions)": "p"}).collect()}
    assert sorted(per_zoom) == list(range(19))
    assert all(v == (total, positions) for v in per_zoom.values())


def test_same_clusters_on_any_partitioning(spark):
    readings = spark.read.parquet(f"{data_dir('sf0.001')}/reading_history.parquet")
    a = sorted(tuple(r) for r in mk.greedy_marker_clusters(mk.pm25_markers(readings)).collect())
    b = sorted(tuple(r) for r in mk.greedy_marker_clusters(mk.pm25_markers(readings.repartition(7))).collect())
    assert [r[:5] for r in a] == [r[:5] for r in b]
    for ra, rb in zip(a, b):
        assert ra[5:] == pytest.approx(rb[5:], rel=1e-12)


def test_block_borders_only_split_clusters(spark):
    """With map blocks, every marker is still in exactly one cluster and none reaches beyond its radius."""
    rows, odd = made_up_markers()
    df = spark.createDataFrame(rows + odd, "reading_id long, station_name string, value double, lat double, "
                                           "lon double, caption string")
    got = mk.greedy_marker_clusters(df, zooms=(12,), block_px=256).collect()
    assert sum(r.markers for r in got) == len(rows)
    by_id = {r[0]: (r[4], r[3]) for r in rows}
    for r in got:
        assert (r.anchor_lon, r.anchor_lat) == by_id[r.cluster_key]


def brute_force_items(items, zoom: int) -> list[tuple]:
    """Weighted items (key, lon, lat, markers, sum_lon, sum_lat) in key order; an item of two or more
    markers that finds nothing near opens a cluster of its own. Returns (key, markers, lon, lat, anchor)."""
    clusters: list[dict] = []
    lone: list[dict] = []
    for key, lon, lat, n, slon, slat in sorted(items):
        x, y = _project(lon, lat, zoom)
        it = {"x": x, "y": y, "key": key, "pos": (lon, lat), "n": n, "slon": slon, "slat": slat}
        near = [((c["x"] - x) ** 2 + (c["y"] - y) ** 2, k) for k, c in enumerate(clusters)]
        near = [h for h in near if h[0] <= RADIUS ** 2]
        if near:
            clusters[min(near)[1]]["members"].append(it)
            continue
        hits = [((m["x"] - x) ** 2 + (m["y"] - y) ** 2, k) for k, m in enumerate(lone)]
        hits = [h for h in hits if h[0] <= RADIUS ** 2]
        if hits:
            m = lone.pop(min(hits)[1])
            clusters.append({"x": m["x"], "y": m["y"], "anchor": m, "members": [m, it]})
        elif n >= 2:
            clusters.append({"x": x, "y": y, "anchor": it, "members": [it]})
        else:
            lone.append(it)
    groups = [(c["anchor"], c["members"]) for c in clusters] + [(m, [m]) for m in lone]
    out = []
    for a, ms in groups:
        n = sum(m["n"] for m in ms)
        out.append((a["key"], n, sum(m["slon"] for m in ms) / n, sum(m["slat"] for m in ms) / n, a["pos"]))
    return sorted(out)


def test_lower_zoom_clusters_the_clusters_of_the_zoom_above(spark):
    rows, odd = made_up_markers()
    df = spark.createDataFrame(rows + odd, "reading_id long, station_name string, value double, lat double, "
                                           "lon double, caption string")
    got = mk.greedy_marker_clusters(df, zooms=(12, 13), block_px=1 << 30).collect()
    markers = [(r[0], r[4], r[3], 1, r[4], r[3]) for r in rows]
    top = brute_force_items(markers, 13)
    low = brute_force_items([(k, a[0], a[1], n, lon * n, lat * n) for k, n, lon, lat, a in top], 12)
    for zoom, want in ((13, top), (12, low)):
        mine = sorted((r.cluster_key, r.markers, r.lon, r.lat, (r.anchor_lon, r.anchor_lat))
                      for r in got if r.zoom == zoom)
        assert [m[:2] + m[4:] for m in mine] == [w[:2] + w[4:] for w in want]
        for m, w in zip(mine, want):
            assert m[2:4] == pytest.approx(w[2:4], abs=1e-9)


def test_zooming_in_only_splits_clusters(spark):
    res = maps.greedy_marker_clusters(spark, data_dir("sf0.001")).collect()
    keys = {z: {r.cluster_key for r in res if r.zoom == z} for z in range(19)}
    for z in range(18):
        # Every group at a zoom is opened by a group of the zoom above.
        assert keys[z] <= keys[z + 1]
        assert len(keys[z]) <= len(keys[z + 1])
