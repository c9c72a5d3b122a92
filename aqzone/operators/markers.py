"""PM2.5 reading markers and their grouping into web-map cells and clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqzone import settings
from aqzone.functions.columns import web_mercator_px
from aqzone.session import materialize, ship_package


def pm25_markers(readings: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Every stored reading of one pollutant as a marker, inside a zone or not.

    The caption is plain text with the station name as stored and the value
    unrounded (``no value`` when the reading has none).
    """
    caption = F.concat(
        F.lit("Station: "), F.coalesce(F.col("station_name"), F.lit("unnamed")),
        F.lit(" | PM2.5: "), F.coalesce(F.col("value").cast("string"), F.lit("no value")),
        F.lit(settings.PM25_UNIT_SUFFIX),
    )
    return readings.where(F.col("pollutant") == pollutant).select(
        "reading_id", "station_name", "value", "lat", "lon", caption.alias("caption"))


def marker_clusters(markers: DataFrame, zoom: int = settings.MARKER_ZOOM,
                    cell_px: int = settings.MARKER_CELL_PX, tile: int = settings.TILE_SIZE_PX) -> DataFrame:
    """Markers grouped into fixed ``cell_px`` cells of the web map at ``zoom``.

    One row per non-empty cell with its marker count and mean position. The
    aggregation is partial per task, so a cell holding most markers is no hot
    spot.
    """
    located = markers.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    px, py = web_mercator_px(F.col("lon"), F.col("lat"), zoom, tile)
    cells = located.select(
        F.floor(px / F.lit(float(cell_px))).cast("bigint").alias("cell_x"),
        F.floor(py / F.lit(float(cell_px))).cast("bigint").alias("cell_y"),
        "lon", "lat",
    )
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("markers"), F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))


_PLACED_SCHEMA = ("bx BIGINT, by BIGINT, cluster_key BIGINT, anchor_lon DOUBLE, anchor_lat DOUBLE, n BIGINT, np BIGINT, "
                  "sum_lon DOUBLE, sum_lat DOUBLE, settled BOOLEAN")


def greedy_anchors(px: np.ndarray, py: np.ndarray, count: np.ndarray, radius_px: float,
                   seen: tuple[float, float, float, float]) -> np.ndarray:
    """Anchor of each marker item of a part of the map, or -1 where items outside the part could change it.

    Items are taken in the given order. An item joins the nearest cluster whose
    anchor lies within ``radius_px``; failing that, it opens a cluster at the
    nearest lone item within the radius; failing that, it is an anchor itself,
    of a cluster if it holds two or more markers. ``seen`` is the part that the
    items cover: left, top, right and bottom. Distances are looked up in a grid
    of ``radius_px`` cells, three by three around the item.
    """
    r2 = radius_px * radius_px
    left, top, right, bottom = seen
    at_edge = ((px - left <= radius_px) | (right - px <= radius_px)
               | (py - top <= radius_px) | (bottom - py <= radius_px)).tolist()
    cells = list(zip(np.floor(px / radius_px).astype(int).tolist(), np.floor(py / radius_px).astype(int).tolist()))
    x, y, n = px.tolist(), py.tolist(), count.tolist()
    anchor = [-1] * len(x)
    is_open: dict[int, bool | None] = {}         # of each sure anchor: whether it has a cluster; None if unsure
    grid: dict[tuple[int, int], list[int]] = {}  # sure anchors, and items that may be one
    for i, (cx, cy) in enumerate(cells):
        near = sorted((d, k) for gx in (cx - 1, cx, cx + 1) for gy in (cy - 1, cy, cy + 1)
                      for k in grid.get((gx, gy), ()) if (d := (x[k] - x[i]) ** 2 + (y[k] - y[i]) ** 2) <= r2)
        sure = [k for _, k in near if k in is_open]
        whole = len(sure) == len(near) and not at_edge[i]
        if not sure:
            grid.setdefault((cx, cy), []).append(i)
            if whole:
                anchor[i], is_open[i] = i, n[i] >= 2
            continue
        # The nearest cluster takes the item, unless a nearer anchor may have one too.
        first = next((k for k in sure if is_open[k] is not False), sure[0])
        if whole and (is_open[first] is not None or len(sure) == 1):
            anchor[i], is_open[first] = first, True
        else:
            is_open.update({k: None for k in sure if is_open[k] is False})
    return np.array(anchor, dtype=np.int64)


def _place_block(block: pd.DataFrame, radius_px: float, block_px: int, margin_px: float) -> pd.DataFrame:
    """Anchors of the items inside one map block, found with the items up to ``margin_px`` around it."""
    block = block.sort_values(["first_id", "lon", "lat"], kind="stable").reset_index(drop=True)
    bx, by = int(block["bx"].iloc[0]), int(block["by"].iloc[0])
    left, top = bx * block_px, by * block_px
    anchor = greedy_anchors(
        block["px"].to_numpy(), block["py"].to_numpy(), block["n"].to_numpy(), radius_px,
        (left - margin_px, top - margin_px, left + block_px + margin_px, top + block_px + margin_px))
    at = block.loc[np.maximum(anchor, 0)]
    placed = block[["bx", "by", "n", "np", "sum_lon", "sum_lat"]].assign(
        cluster_key=at["first_id"].to_numpy(), anchor_lon=at["lon"].to_numpy(), anchor_lat=at["lat"].to_numpy(),
        settled=anchor >= 0)
    inside = (np.floor(block["px"] / block_px) == bx) & (np.floor(block["py"] / block_px) == by)
    return placed.loc[inside, [c.split()[0] for c in _PLACED_SCHEMA.split(", ")]]


def _place_items(items: DataFrame, radius_px: float, block_px: int) -> DataFrame:
    """Every item with the anchor of its cluster, the same for any ``block_px``.

    Blocks in which an anchor depends on items beyond the margin are done again with
    twice the margin, until none is left.
    """
    def blocks(p: str, margin: float):
        return F.explode(F.sequence(F.floor((F.col(p) - margin) / block_px), F.floor((F.col(p) + margin) / block_px)))

    own = [F.floor(F.col(p) / block_px).alias(b) for p, b in (("px", "bx"), ("py", "by"))]
    margin, todo, done = 4 * radius_px, items.select(*own).distinct(), None
    while True:
        spread = items.select("*", blocks("px", margin).alias("bx")).select("*", blocks("py", margin).alias("by"))
        spread = spread.join(todo, ["bx", "by"], "left_semi")
        # The function is stored with the plan here, before the margin changes.
        placed = materialize(spread.groupBy("bx", "by").applyInPandas(
            lambda pdf: _place_block(pdf, radius_px, block_px, margin), _PLACED_SCHEMA))
        todo = placed.where(~F.col("settled")).select("bx", "by").distinct()
        again = not todo.isEmpty()
        if again:
            placed = placed.join(todo, ["bx", "by"], "left_anti")
        done = placed if done is None else done.unionByName(placed)
        if not again:
            return done
        margin *= 2


def _level_items(items: DataFrame, zoom: int, tile: int) -> DataFrame:
    """Items placed on the map at ``zoom``; items in one whole pixel merge into one at the first of them."""
    px, py = web_mercator_px(F.col("lon"), F.col("lat"), zoom, tile)
    placed = items.select("first_id", "lon", "lat", "n", "np", "sum_lon", "sum_lat", px.alias("px"), py.alias("py"))
    first = F.struct("first_id", "px", "py", "lon", "lat")
    merged = placed.groupBy(F.floor("px").alias("ix"), F.floor("py").alias("iy")).agg(
        F.min(first).alias("f"), F.sum("n").alias("n"), F.sum("np").alias("np"),
        F.sum("sum_lon").alias("sum_lon"), F.sum("sum_lat").alias("sum_lat"))
    return merged.select(
        "f.first_id", "f.px", "f.py", "f.lon", "f.lat", "n", "np", "sum_lon", "sum_lat")


def greedy_marker_clusters(markers: DataFrame, zooms=settings.CLUSTER_ZOOMS,
                           radius_px: float = settings.CLUSTER_RADIUS_PX, tile: int = settings.TILE_SIZE_PX,
                           block_px: int = settings.CLUSTER_BLOCK_PX) -> DataFrame:
    """Markers merged greedily by distance at every zoom level, as an interactive web map does.

    One row per cluster or lone marker and zoom: ``cluster_key`` is the first
    marker (lowest ``reading_id``) of the cluster, ``lon``/``lat`` the mean
    marker position and ``anchor_lon``/``anchor_lat`` where the cluster was
    opened. Markers are added in ``reading_id`` order.

    Levels are nested as on the map: the highest zoom clusters the markers,
    and each lower zoom clusters the clusters and lone markers of the zoom
    above, each placed at its anchor and weighted by its markers, so zooming in
    only ever splits clusters.

    Plan: markers collapse to distinct positions (partial aggregation, so a
    position holding most readings is no hot spot). At each zoom, items in
    the same whole pixel become one item placed at its first marker, and each
    map block of ``block_px`` pixels finds the anchors of its items together
    with a margin of the map around it, wide enough that block borders don't
    change any cluster. Clusters are then summed by anchor. Below the highest
    zoom, items are more than half a radius apart, which bounds the items of a
    block. Each level is checkpointed, so the next one starts from stored rows.
    """
    ship_package(markers.sparkSession)
    located = markers.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    items = located.groupBy("lon", "lat").agg(
        F.count(F.lit(1)).alias("n"), F.min("reading_id").alias("first_id"))
    items = items.select("first_id", "lon", "lat", "n", F.lit(1).cast("bigint").alias("np"),
                         (F.col("lon") * F.col("n")).alias("sum_lon"), (F.col("lat") * F.col("n")).alias("sum_lat"))
    levels = []
    for zoom in sorted({int(z) for z in zooms}, reverse=True):
        placed = _place_items(_level_items(items, zoom, tile), float(radius_px), block_px)
        total = F.sum("n")
        clusters = placed.groupBy("cluster_key", "anchor_lon", "anchor_lat").agg(
            total.alias("markers"), F.sum("np").alias("positions"), (F.sum("sum_lon") / total).alias("lon"),
            (F.sum("sum_lat") / total).alias("lat")).select(
            F.lit(zoom).alias("zoom"), "cluster_key", "markers", "positions", (F.col("markers") >= 2).alias("is_cluster"),
            "lon", "lat", "anchor_lon", "anchor_lat")
        levels.append(clusters)
        items = clusters.select(
            F.col("cluster_key").alias("first_id"), F.col("anchor_lon").alias("lon"),
            F.col("anchor_lat").alias("lat"), F.col("markers").alias("n"), F.col("positions").alias("np"),
            (F.col("lon") * F.col("markers")).alias("sum_lon"), (F.col("lat") * F.col("markers")).alias("sum_lat"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out
