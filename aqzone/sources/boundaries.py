"""Ward boundaries: GeoJSON geometry text to nested coordinate arrays.

A ward row carries its geometry as GeoJSON text, ``Polygon`` or
``MultiPolygon`` with ``[lon, lat]`` vertices. ``scan_zones`` turns it into
``polygons``: a list of parts, each a list of rings (outer ring first, then
holes), each a list of ``[lon, lat]`` vertices. A Polygon is a one-part
MultiPolygon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.functions.columns import is_json

RING = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

# coordinates is kept as raw JSON text, since the two types nest to different depths.
GEOMETRY_HEAD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])


def _parsed(wards: DataFrame) -> DataFrame:
    g = F.from_json(F.col("geometry"), GEOMETRY_HEAD)
    head = wards.withColumn("_g", g)
    gtype = F.col("_g.type")
    coords = F.col("_g.coordinates")
    polygons = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON))
    )
    return head.withColumn("_json_ok", is_json(F.col("geometry"))) \
        .withColumn("_type", gtype).withColumn("_polys", polygons)


# Keys of a feature's properties and the columns they fill.
FEATURE_NAMES = {"Zone Name": "zone_name", "Zone_No": "zone_no"}

FEATURE_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])

FEATURE = T.StructType([
    T.StructField("properties", T.StructType([T.StructField(k, T.StringType()) for k in FEATURE_NAMES])),
    T.StructField("geometry", T.StringType()),
])


def read_boundary_file(spark: SparkSession, path: str) -> DataFrame:
    """Zones of a GeoJSON FeatureCollection, as delivered: one row per feature.

    ``feature_no`` is the feature's place in the file, from 1; names are kept as
    exact text, NULL where missing; ``geom_type`` and ``polygons`` are those of
    ``scan_zones``. Line breaks, spacing, the order of keys and other properties
    don't matter. A feature that is no object gives a row of NULLs. A file that is
    not valid JSON or no FeatureCollection stops the load.
    """
    file = spark.read.schema(FEATURE_COLLECTION).json(path, multiLine=True, mode="FAILFAST")
    kind = F.when(F.col("type") == "FeatureCollection", F.coalesce("features", F.array().cast("array<string>")))
    checked = F.coalesce(kind, F.raise_error(F.lit(f"not a FeatureCollection: {path}")).cast("array<string>"))
    features = file.select(F.posexplode(checked).alias("i", "text")).select("i", F.when(
        F.col("text").startswith("{"), F.from_json("text", FEATURE)).alias("feature"))
    named = features.select((F.col("i") + 1).cast("long").alias("ward_id"), F.lit(None).cast("string").alias("ward_name"), *(
        F.col(f"feature.properties.`{k}`").alias(c) for k, c in FEATURE_NAMES.items()), "feature.geometry")
    return scan_zones(named).select(F.col("ward_id").alias("feature_no"), *FEATURE_NAMES.values(), "geom_type", "polygons")


def _well_nested(polys: Column) -> Column:
    """Every part has rings, every ring is a list, every vertex a pair of numbers."""
    return (
        polys.isNotNull() & (F.size(polys) > 0)
        & F.forall(polys, lambda part: part.isNotNull() & (F.size(part) > 0) & F.forall(
            part, lambda ring: ring.isNotNull() & F.forall(
                ring, lambda v: v.isNotNull() & (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull()
            )
        ))
    )


def _vertex_count(polys: Column) -> Column:
    return F.aggregate(
        polys, F.lit(0),
        lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a, ring: a + F.size(ring)),
    )


def scan_zones(wards: DataFrame) -> DataFrame:
    """One row per ward: names as stored, geometry type and nested polygons.

    A missing or unparsable geometry (not JSON, an unknown type, or coordinates
    that do not nest as the type requires) gives NULL ``geom_type`` and
    ``polygons``.
    """
    p = _parsed(wards)
    ok = p["_json_ok"] & F.col("_type").isin("Polygon", "MultiPolygon") & _well_nested(F.col("_polys"))
    polygons = F.when(ok, F.col("_polys"))
    return p.select(
        "ward_id", "ward_name", "zone_no", "zone_name",
        F.when(ok, F.col("_type")).alias("geom_type"),
        polygons.alias("polygons"),
        F.when(ok, _vertex_count(F.col("_polys"))).cast("int").alias("n_vertices"),
    )


def geometry_verdicts(wards: DataFrame) -> DataFrame:
    """Each ward's boundary check, with its geometry text for quarantine.

    verdict is the first of ``missing``, ``unparsable``, ``too_few_vertices``
    (a ring under four vertices), ``unclosed`` (first and last vertex differ)
    and ``ok``. Self-intersection and overlaps are not checked.
    """
    p = _parsed(wards)
    polys = F.col("_polys")
    nested = p["_json_ok"] & F.col("_type").isin("Polygon", "MultiPolygon") & _well_nested(polys)
    rings = F.flatten(polys)
    few = F.exists(rings, lambda r: F.size(r) < 4)
    unclosed = F.exists(rings, lambda r: (r[0][0] != F.element_at(r, -1)[0]) | (r[0][1] != F.element_at(r, -1)[1]))
    verdict = (
        F.when(F.col("geometry").isNull(), F.lit("missing"))
        .when(~nested, F.lit("unparsable"))
        .when(few, F.lit("too_few_vertices"))
        .when(unclosed, F.lit("unclosed"))
        .otherwise(F.lit("ok"))
    )
    return p.select(
        "ward_id", verdict.alias("verdict"),
        F.when(nested, F.size(polys)).cast("int").alias("n_parts"),
        F.when(nested, F.size(rings)).cast("int").alias("n_rings"),
        "geometry",
    )


def ward_geometry_validation(wards: DataFrame) -> DataFrame:
    """The boundary check table without geometry text."""
    return geometry_verdicts(wards).drop("geometry")
