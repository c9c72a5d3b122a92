"""Point-in-polygon join of positions with ward boundaries.

Containment is planar on (lon, lat) and strict: a point is inside a ward when,
for some part, it lies inside the outer ring and not inside any hole, and it
lies on no edge or vertex of any ring of the ward. Ring direction does not
matter; overlapping wards each match.

Catalyst cannot plan a theta join on a
containment predicate other than as a nested loop, so the test is rewritten
as equi-joins (a filter-and-refine join):

1. The map is cut into square cells. Every ward is covered by the cells that its
   edges touch and the cells wholly inside it. Only the boundary file decides the
   size of this table; it is size-checked and broadcast.
2. Each distinct position joins the wards of its cell. In a cell wholly inside a
   ward, that is the answer.
3. In a cell that edges touch, the position is tested against the ward's edges in
   its row of cells, kept as one nested list: a ray cast east crosses exactly those
   edges whose latitude range straddles the point and on whose left the point lies.
   Crossing parity is taken per ring, then per part (outer odd, no odd hole), then
   per ward (some part inside, no edge touched).

Positions are never shuffled while the boundary tables are broadcast. Everything is
a built-in expression. Readings are located through their distinct positions, so the
polygon work scales with the number of stations, not of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqzone.session import broadcast_if_small, materialize

BAND_DEG = 1.0 / 256.0


def ward_edges(zones: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """One row per ring edge and latitude band it spans.

    Rings are closed implicitly (the last vertex connects to the first), which
    leaves stored closed rings unchanged; zero-length edges are dropped.
    """
    parts = zones.where(F.col("polygons").isNotNull()).select(
        "ward_id", "zone_name", F.posexplode("polygons").alias("part", "rings"))
    rings = parts.select("ward_id", "zone_name", "part", F.posexplode("rings").alias("ring", "verts"))
    n = F.size("verts")
    edges = rings.select(
        "ward_id", "zone_name", "part", "ring",
        F.posexplode("verts").alias("i", "a"), n.alias("n"), "verts",
    ).select(
        "ward_id", "zone_name", "part", "ring",
        F.col("a")[0].alias("ax"), F.col("a")[1].alias("ay"),
        F.element_at("verts", ((F.col("i") + 1) % F.col("n")) + 1)[0].alias("bx"),
        F.element_at("verts", ((F.col("i") + 1) % F.col("n")) + 1)[1].alias("by"),
    ).where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))
    d = F.lit(float(band_deg))
    return edges.select(
        "*",
        F.least("ax", "bx").alias("min_x"), F.greatest("ax", "bx").alias("max_x"),
        F.least("ay", "by").alias("min_y"), F.greatest("ay", "by").alias("max_y"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_y") / d), F.floor(F.col("max_y") / d))).alias("band"),
    )


def ward_rows(zones: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Edges of each ward in each row of cells, as ``parts``: a list of parts, each a list of rings with their edges."""
    edges = ward_edges(zones, band_deg).repartition("ward_id", "band")
    key, edge = ["ward_id", "zone_name", "band"], F.struct("ax", "ay", "bx", "by")
    return (edges.groupBy(*key, "part", "ring").agg(F.collect_list(edge).alias("edges"))
            .groupBy(*key, "part").agg(F.collect_list(F.struct("ring", "edges")).alias("rings"))
            .groupBy(*key).agg(F.collect_list("rings").alias("parts")))


def _inside(parts: Column, lon: Column, lat: Column) -> Column:
    """Whether a point lies strictly inside a ward, given the ward's edges in the point's row of cells."""
    left = lambda e: (e["bx"] - e["ax"]) * (lat - e["ay"]) - (e["by"] - e["ay"]) * (lon - e["ax"])
    crosses = lambda e: ((e["ay"] > lat) != (e["by"] > lat)) & ((left(e) > 0) == (e["by"] > e["ay"]))
    on = lambda e: ((left(e) == 0) & lon.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
                    & lat.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])))
    odd = lambda ring: F.size(F.filter(ring["edges"], crosses)) % 2 == 1
    in_part = lambda rings: (F.exists(rings, lambda r: (r["ring"] == 0) & odd(r))
                             & ~F.exists(rings, lambda r: (r["ring"] > 0) & odd(r)))
    return F.exists(parts, in_part) & ~F.exists(parts, lambda rings: F.exists(rings, lambda r: F.exists(r["edges"], on)))


def ward_cells(rows: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Cells (``band, col``) that cover each ward; ``whole`` marks those that lie inside it and touch no edge."""
    d, band = F.lit(float(band_deg)), F.col("band")

    def columns(e: Column) -> Column:
        """Cells of the row that the edge touches; the margin makes up for rounding."""
        low, high = F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"])
        at = lambda y: F.when(e["ay"] != e["by"], F.greatest(low, F.least(high, e["ax"] + (
            F.greatest(F.least(e["ay"], e["by"]), F.least(F.greatest(e["ay"], e["by"]), y)) - e["ay"])
            * (e["bx"] - e["ax"]) / F.nullif(e["by"] - e["ay"], F.lit(0.0)))))
        ends = at(band * d), at((band + 1) * d)
        return F.sequence(F.floor(F.coalesce(F.least(*ends), low) / d - 0.01), F.floor(F.coalesce(F.greatest(*ends), high) / d + 0.01))

    edges = F.flatten(F.flatten(F.transform("parts", lambda rings: F.transform(rings, lambda r: r["edges"]))))
    cells = rows.select("*", F.array_sort(F.array_distinct(F.flatten(F.transform(edges, columns)))).alias("touched"))
    # Cells between two touched ones of a row are all inside or all outside, as the first of them is.
    gaps = F.zip_with("touched", F.slice("touched", 2, F.size("touched")), lambda a, b: F.when(
        b > a + 1, F.struct((a + 1).alias("first"), (b - 1).alias("last"))))
    whole = F.filter(gaps, lambda g: g.isNotNull() & _inside(F.col("parts"), (g["first"] + 0.5) * d, (band + 0.5) * d))
    cell = lambda value: lambda c: F.struct(c.alias("col"), F.lit(value).alias("whole"))
    return cells.select("ward_id", "zone_name", "band", F.inline(F.concat(
        F.transform("touched", cell(False)),
        F.flatten(F.transform(whole, lambda g: F.transform(F.sequence(g["first"], g["last"]), cell(True)))))))


def locate_positions(positions: DataFrame, zones: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Pair each distinct ``(lon, lat)`` with every ward that strictly contains it.

    ``positions`` must hold distinct, non-null ``lon`` and ``lat``. Output:
    ``lon, lat, ward_id, zone_name``; positions inside no ward are absent.
    """
    rows = materialize(ward_rows(zones, band_deg))
    cells = broadcast_if_small(materialize(ward_cells(rows, band_deg)))
    d = F.lit(float(band_deg))
    near = positions.select("lon", "lat", F.floor(F.col("lat") / d).alias("band"), F.floor(F.col("lon") / d).alias("col")).join(
        cells, ["band", "col"])
    # Cells wholly inside a ward need no edges.
    edges = broadcast_if_small(rows.select("ward_id", "band", "parts", F.lit(False).alias("whole")))
    tested = near.join(edges, ["ward_id", "band", "whole"], "left")
    return tested.where(F.col("whole") | _inside(F.col("parts"), F.col("lon"), F.col("lat"))).select(
        "lon", "lat", "ward_id", "zone_name")


def distinct_positions(df: DataFrame) -> DataFrame:
    """Distinct non-null positions of a table of readings (partial aggregation first)."""
    return df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("lon", "lat").distinct()


def position_wards(readings: DataFrame, zones: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Wards of every distinct reading position, materialized and size-checked for broadcast."""
    located = locate_positions(distinct_positions(readings), zones, band_deg)
    return broadcast_if_small(materialize(located))


def readings_in_wards(readings: DataFrame, zones: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Each reading with every ward containing its position.

    One row per (reading, containing ward) for every pollutant, null values
    kept. Readings without a position and wards without geometry match nothing.
    """
    pw = position_wards(readings, zones, band_deg)
    return readings.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).join(
        pw, on=["lon", "lat"], how="inner")
