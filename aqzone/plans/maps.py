"""Zone map jobs: readings placed in wards, zone means, risk and the ward layers.

Each job takes a session and the folder holding the stored tables
(``reading_history`` and ``wards``) and returns a DataFrame. The ``*_from``
functions take DataFrames instead, so the same plans run over other reading
sets (history plus newly ingested polls, or a stream's batches).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqzone.operators import markers as mk
from aqzone.operators import spatial, zones
from aqzone.session import materialize, new_work_dir, read_table
from aqzone.sources import boundaries
from aqzone.sources.sinks import write_features, write_quarantine

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "reading_history"), read_table(spark, root, "wards")


# DataFrame-level plans ---------------------------------------------------------

def zone_sums_from(readings: DataFrame, wards: DataFrame) -> DataFrame:
    """Per-zone sums and counts of every pollutant inside the zone's wards (materialized, small)."""
    sums = zones.zone_pollutant_sums(readings, boundaries.scan_zones(wards))
    return materialize(sums)


def risk_levels_from(sums: DataFrame) -> DataFrame:
    return zones.zone_risk_levels(zones.zone_conditional_means(sums))


def pollution_layer_from(sums: DataFrame, wards: DataFrame) -> DataFrame:
    return zones.pollution_layer(wards, zones.zone_mean(sums, "pm25"))


def risk_layer_from(sums: DataFrame, wards: DataFrame) -> DataFrame:
    return zones.risk_layer(wards, risk_levels_from(sums))


def _any_zone(sums: DataFrame, pollutant: str | None) -> bool:
    s = sums if pollutant is None else sums.where(F.col("pollutant") == pollutant)
    return not s.where(F.col("rows") > 0).isEmpty()


def publish_pollution_map(spark: SparkSession, readings: DataFrame, wards: DataFrame, sums: DataFrame,
                          layer: DataFrame, out_dir: str) -> None:
    """Side outputs of the PM2.5 map: ward features, markers and marker clusters."""
    if not _any_zone(sums, "pm25"):
        log.warning("No PM2.5 reading lies inside any ward; the PM2.5 map is not written.")
        return
    markers = mk.pm25_markers(readings)
    markers.write.mode("overwrite").parquet(f"{out_dir}/pm25_markers")
    mk.marker_clusters(spark.read.parquet(f"{out_dir}/pm25_markers")).write.mode("overwrite") \
        .parquet(f"{out_dir}/marker_clusters")
    write_features(zones.pollution_features(wards, layer), f"{out_dir}/features/pollution")


def publish_risk_map(wards: DataFrame, sums: DataFrame, layer: DataFrame, out_dir: str) -> None:
    """Side output of the risk map: one ward feature per line."""
    if not _any_zone(sums, None):
        log.warning("No reading lies inside any ward; the risk map is not written.")
        return
    write_features(zones.risk_features(wards, layer), f"{out_dir}/features/risk")


# Jobs over the stored tables ---------------------------------------------------

def scan_zones(spark: SparkSession, root: str) -> DataFrame:
    """Ward boundaries parsed to nested parts, rings and vertices."""
    return boundaries.scan_zones(read_table(spark, root, "wards"))


def ward_geometry_validation(spark: SparkSession, root: str, quarantine: bool = True) -> DataFrame:
    """Boundary check per ward; wards that fail are written to a quarantine folder."""
    checked = boundaries.geometry_verdicts(read_table(spark, root, "wards"))
    if quarantine:
        write_quarantine(checked.where(F.col("verdict") != "ok"),
                         f"{new_work_dir(spark, 'ward-quarantine')}/wards")
    return checked.drop("geometry")


def readings_in_wards(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reading paired with each ward strictly containing its position."""
    readings, wards = _inputs(spark, root)
    joined = spatial.readings_in_wards(readings, boundaries.scan_zones(wards))
    return joined.select("reading_id", "ward_id", "zone_name", "station_name", "pollutant", "value",
                         "measured_at")


def station_wards(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct station position with the wards containing it, or one row of NULLs."""
    readings, wards = _inputs(spark, root)
    per_station = (
        readings.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("station_name", "lon", "lat").agg(F.count(F.lit(1)).alias("readings"))
    )
    per_station = materialize(per_station)
    located = spatial.locate_positions(per_station.select("lon", "lat").distinct(),
                                       boundaries.scan_zones(wards))
    return per_station.join(located, on=["lon", "lat"], how="left").select(
        "station_name", "lon", "lat", "ward_id", "zone_name", "readings")


def zone_pm25_mean(spark: SparkSession, root: str) -> DataFrame:
    """All-time mean PM2.5 per zone name over readings inside the zone's wards."""
    readings, wards = _inputs(spark, root)
    return zones.zone_mean(zone_sums_from(readings, wards), "pm25")


def zone_pm25_wind_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM2.5 and mean wind speed per zone name, in one pass."""
    readings, wards = _inputs(spark, root)
    return zones.zone_conditional_means(zone_sums_from(readings, wards))


def zone_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    """Zone risk score against the daily PM2.5 limit, with level, colour and advice."""
    readings, wards = _inputs(spark, root)
    return risk_levels_from(zone_sums_from(readings, wards))


def zone_value_classes(spark: SparkSession, root: str) -> DataFrame:
    """Six equal-width colour classes of the zone PM2.5 means and of the risk scores."""
    readings, wards = _inputs(spark, root)
    sums = zone_sums_from(readings, wards)
    return zones.zone_value_classes(zones.zone_mean(sums, "pm25"), risk_levels_from(sums))


def pollution_report_from(spark: SparkSession, readings: DataFrame, wards: DataFrame,
                          side_outputs: bool = True, sums: DataFrame | None = None) -> DataFrame:
    """PM2.5 layer over ``readings``; ``sums`` may pass zone sums already made from them."""
    sums = zone_sums_from(readings, wards) if sums is None else sums
    layer = materialize(pollution_layer_from(sums, wards))
    if side_outputs:
        publish_pollution_map(spark, readings, wards, sums, layer, new_work_dir(spark, "pollution-map"))
    return layer


def risk_report_from(spark: SparkSession, readings: DataFrame, wards: DataFrame,
                     side_outputs: bool = True, sums: DataFrame | None = None) -> DataFrame:
    """Risk layer over ``readings``; ``sums`` may pass zone sums already made from them."""
    sums = zone_sums_from(readings, wards) if sums is None else sums
    layer = materialize(risk_layer_from(sums, wards))
    if side_outputs:
        publish_risk_map(wards, sums, layer, new_work_dir(spark, "risk-map"))
    return layer


def pollution_report(spark: SparkSession, root: str, side_outputs: bool = True) -> DataFrame:
    """PM2.5 map data: every ward with its zone mean, label and colour class.

    Also writes the ward features, reading markers and marker clusters, unless
    no PM2.5 reading lies inside a ward.
    """
    readings, wards = _inputs(spark, root)
    return pollution_report_from(spark, readings, wards, side_outputs)


def risk_report(spark: SparkSession, root: str, side_outputs: bool = True) -> DataFrame:
    """Health-risk map data: every ward with its zone's score, level, labels and class.

    Also writes the ward features, unless no reading lies inside a ward.
    """
    readings, wards = _inputs(spark, root)
    return risk_report_from(spark, readings, wards, side_outputs)


def export_zone_features(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """GeoJSON features of both map layers, one per layer and ward, also written as text."""
    readings, wards = _inputs(spark, root)
    sums = zone_sums_from(readings, wards)
    feats = zones.zone_features(wards, pollution_layer_from(sums, wards), risk_layer_from(sums, wards))
    if write:
        out = new_work_dir(spark, "zone-features")
        feats.write.mode("overwrite").partitionBy("layer").parquet(f"{out}/table")
        feats = spark.read.parquet(f"{out}/table")
        for layer in ("pollution", "risk"):
            write_features(feats.where(F.col("layer") == layer), f"{out}/{layer}")
    return feats.select("layer", "ward_id", "feature")


def pm25_markers(spark: SparkSession, root: str) -> DataFrame:
    """Every stored PM2.5 reading as a map marker with a caption."""
    return mk.pm25_markers(read_table(spark, root, "reading_history"))


def marker_clusters(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 markers grouped into 80-pixel cells of the zoom-11 web map."""
    return mk.marker_clusters(mk.pm25_markers(read_table(spark, root, "reading_history")))


def greedy_marker_clusters(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 markers clustered greedily by distance at every zoom level of the web map."""
    return mk.greedy_marker_clusters(mk.pm25_markers(read_table(spark, root, "reading_history")))


# DuckDB statements of what the map jobs return, over the stored tables
# registered as views under their own names. Containment is written as a plain
# theta join of positions with every ring edge (no grid), so it also checks
# the band rewrite of the Spark plan.

WARD_CTES = """
geo AS (
  SELECT ward_id, zone_name,
    CASE WHEN geometry IS NOT NULL AND json_valid(geometry) THEN geometry->>'$.type' END AS gtype,
    CASE WHEN geometry IS NOT NULL AND json_valid(geometry) THEN geometry->'$.coordinates' END AS coords
  FROM wards
), polys AS (
  SELECT ward_id, zone_name,
    CASE gtype WHEN 'Polygon' THEN [json_transform(coords, '[[["DOUBLE"]]]')]
               WHEN 'MultiPolygon' THEN json_transform(coords, '[[[["DOUBLE"]]]]') END AS mp
  FROM geo
), parts AS (
  SELECT ward_id, zone_name, part, mp[part + 1] AS rings
  FROM (SELECT ward_id, zone_name, mp, unnest(range(CAST(len(mp) AS BIGINT))) AS part FROM polys
        WHERE mp IS NOT NULL)
), rings AS (
  SELECT ward_id, zone_name, part, ring, rings[ring + 1] AS verts
  FROM (SELECT *, unnest(range(CAST(len(rings) AS BIGINT))) AS ring FROM parts)
), edges AS (
  SELECT ward_id, zone_name, part, ring,
    verts[i + 1][1] AS ax, verts[i + 1][2] AS ay,
    verts[(i + 1) % len(verts) + 1][1] AS bx, verts[(i + 1) % len(verts) + 1][2] AS by
  FROM (SELECT *, unnest(range(CAST(len(verts) AS BIGINT))) AS i FROM rings)
), positions AS (
  SELECT DISTINCT lon, lat FROM reading_history WHERE lon IS NOT NULL AND lat IS NOT NULL
), hits AS (
  SELECT p.lon, p.lat, e.ward_id, e.zone_name, e.part, e.ring,
    ((e.ay > p.lat) <> (e.by > p.lat))
      AND (((e.bx - e.ax) * (p.lat - e.ay) - (e.by - e.ay) * (p.lon - e.ax) > 0) = (e.by > e.ay)) AS crosses,
    ((e.bx - e.ax) * (p.lat - e.ay) - (e.by - e.ay) * (p.lon - e.ax) = 0)
      AND p.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
      AND p.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by) AS touches
  FROM positions p JOIN edges e ON p.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)
), per_ring AS (
  SELECT lon, lat, ward_id, zone_name, part, ring,
    sum(CASE WHEN crosses THEN 1 ELSE 0 END) % 2 = 1 AS odd, bool_or(touches) AS touches
  FROM hits GROUP BY lon, lat, ward_id, zone_name, part, ring
), per_part AS (
  SELECT lon, lat, ward_id, zone_name, part,
    bool_or(ring = 0 AND odd) AS in_outer, bool_or(ring > 0 AND odd) AS in_hole, bool_or(touches) AS touches
  FROM per_ring GROUP BY lon, lat, ward_id, zone_name, part
), pos_wards AS (
  SELECT lon, lat, ward_id, zone_name FROM per_part GROUP BY lon, lat, ward_id, zone_name
  HAVING bool_or(in_outer AND NOT in_hole) AND NOT bool_or(touches)
), riw AS (
  SELECT r.reading_id, w.ward_id, w.zone_name, r.station_name, r.pollutant, r.value, r.measured_at
  FROM reading_history r JOIN pos_wards w ON r.lon = w.lon AND r.lat = w.lat
), pm25_means AS (
  SELECT zone_name, avg(value) AS avg_value FROM riw WHERE pollutant = 'pm25' GROUP BY zone_name
), cond_means AS (
  SELECT zone_name, avg(CASE WHEN pollutant = 'pm25' THEN value END) AS avg_pm25,
    avg(CASE WHEN pollutant = 'wind_speed' THEN value END) AS avg_wind
  FROM riw GROUP BY zone_name
), risk AS (
  SELECT zone_name, avg_pm25, avg_wind, avg_pm25 / 60 * 100 AS risk_score,
    CASE WHEN avg_pm25 / 60 * 100 > 100 THEN 'High' WHEN avg_pm25 / 60 * 100 > 50 THEN 'Moderate'
         ELSE 'Low' END AS level,
    CASE WHEN avg_pm25 / 60 * 100 > 100 THEN '#d73027' WHEN avg_pm25 / 60 * 100 > 50 THEN '#fee08b'
         ELSE '#1a9850' END AS color,
    CASE WHEN avg_pm25 / 60 * 100 > 100 THEN 'Wear N95 masks; limit outdoor exercise.'
         WHEN avg_pm25 / 60 * 100 > 50 THEN 'Sensitive groups should reduce heavy exertion.'
         ELSE 'Air quality is good. Enjoy outdoor activities.' END AS advice,
    CASE WHEN avg_wind <> 0 THEN avg_wind END AS wind_value
  FROM cond_means
), class_values AS (
  SELECT 'avg_pm25' AS measure, zone_name, avg_value AS value FROM pm25_means
  UNION ALL
  SELECT 'risk_score', zone_name, risk_score FROM risk
), bounds AS (
  SELECT measure, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM class_values GROUP BY measure
), classes AS (
  SELECT v.measure, v.zone_name, v.value,
    CAST(CASE WHEN v.value IS NOT NULL THEN least(floor(6 * (v.value - b.lo) / (b.hi - b.lo)), 5) END AS INTEGER)
      AS class
  FROM class_values v JOIN bounds b USING (measure)
)
"""

READINGS_IN_WARDS_SQL = f"WITH {WARD_CTES} SELECT * FROM riw"

STATION_WARDS_SQL = f"""WITH {WARD_CTES}, stations AS (
  SELECT station_name, lon, lat, count(*) AS readings FROM reading_history
  WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY station_name, lon, lat
)
SELECT s.station_name, s.lon, s.lat, w.ward_id, w.zone_name, s.readings
FROM stations s LEFT JOIN pos_wards w ON s.lon = w.lon AND s.lat = w.lat"""

ZONE_PM25_MEAN_SQL = f"WITH {WARD_CTES} SELECT * FROM pm25_means"

ZONE_PM25_WIND_MEANS_SQL = f"WITH {WARD_CTES} SELECT * FROM cond_means"

ZONE_RISK_LEVELS_SQL = f"WITH {WARD_CTES} SELECT * FROM risk"

ZONE_VALUE_CLASSES_SQL = f"WITH {WARD_CTES} SELECT * FROM classes"

POLLUTION_REPORT_SQL = f"""WITH {WARD_CTES}
SELECT w.ward_id, w.ward_name, w.zone_name, m.avg_value,
  CASE WHEN m.avg_value IS NOT NULL THEN printf('%.2f', m.avg_value) || ' µg/m³' ELSE 'No Data' END
    AS current_pm25,
  c.class AS pm25_class
FROM wards w
LEFT JOIN pm25_means m ON w.zone_name = m.zone_name
LEFT JOIN classes c ON c.measure = 'avg_pm25' AND w.zone_name = c.zone_name"""

RISK_REPORT_SQL = f"""WITH {WARD_CTES}
SELECT w.ward_id, w.zone_name, r.avg_pm25, r.avg_wind, r.risk_score, r.level,
  CASE WHEN r.zone_name IS NULL THEN 'Unknown (No Sensors)'
       WHEN r.risk_score IS NULL THEN r.level || ' (N/A)'
       ELSE r.level || ' (' || printf('%.1f', r.risk_score) || '%)' END AS risk_label,
  CASE WHEN r.avg_pm25 IS NOT NULL THEN printf('%.1f', r.avg_pm25) || ' µg/m³' ELSE 'N/A' END AS pm25_label,
  CASE WHEN r.avg_wind IS NOT NULL AND r.avg_wind <> 0 THEN printf('%.1f', r.avg_wind) || ' m/s'
       ELSE 'No Data' END AS wind_label,
  CASE WHEN r.zone_name IS NULL THEN 'Monitor installation recommended.' ELSE r.advice END AS action,
  c.class AS risk_class
FROM wards w
LEFT JOIN risk r ON w.zone_name = r.zone_name
LEFT JOIN classes c ON c.measure = 'risk_score' AND w.zone_name = c.zone_name"""

PM25_MARKERS_SQL = """SELECT reading_id, station_name, value, lat, lon,
  'Station: ' || coalesce(station_name, 'unnamed') || ' | PM2.5: ' || coalesce(CAST(value AS VARCHAR), 'no value')
    || ' µg/m³' AS caption
FROM reading_history WHERE pollutant = 'pm25'"""

MARKER_CLUSTERS_SQL = """WITH px AS (
  SELECT lon, lat, (lon + 180) / 360 * 524288 AS x,
    (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 524288 AS y
  FROM reading_history WHERE pollutant = 'pm25' AND lon IS NOT NULL AND lat IS NOT NULL
)
SELECT CAST(floor(x / 80) AS BIGINT) AS cell_x, CAST(floor(y / 80) AS BIGINT) AS cell_y, count(*) AS markers,
  avg(lon) AS lon, avg(lat) AS lat
FROM px GROUP BY 1, 2"""

SCAN_ZONES_SQL = """WITH geo AS (
  SELECT ward_id, ward_name, zone_no, zone_name,
    CASE WHEN geometry IS NOT NULL AND json_valid(geometry) THEN geometry->>'$.type' END AS gtype,
    CASE WHEN geometry IS NOT NULL AND json_valid(geometry) THEN geometry->'$.coordinates' END AS coords
  FROM wards
), polys AS (
  SELECT ward_id, ward_name, zone_no, zone_name, gtype,
    CASE gtype WHEN 'Polygon' THEN [json_transform(coords, '[[["DOUBLE"]]]')]
               WHEN 'MultiPolygon' THEN json_transform(coords, '[[[["DOUBLE"]]]]') END AS mp
  FROM geo
)
SELECT ward_id, ward_name, zone_no, zone_name, CASE WHEN mp IS NOT NULL THEN gtype END AS geom_type,
  CAST(list_sum([list_sum([len(r) FOR r IN p]) FOR p IN mp]) AS INTEGER) AS n_vertices
FROM polys"""

WARD_GEOMETRY_VALIDATION_SQL = """WITH geo AS (
  SELECT ward_id, geometry,
    CASE WHEN geometry IS NOT NULL AND json_valid(geometry) THEN geometry->>'$.type' END AS gtype,
    CASE WHEN geometry IS NOT NULL AND json_valid(geometry) THEN geometry->'$.coordinates' END AS coords
  FROM wards
), polys AS (
  SELECT ward_id, geometry, gtype,
    CASE gtype WHEN 'Polygon' THEN [json_transform(coords, '[[["DOUBLE"]]]')]
               WHEN 'MultiPolygon' THEN json_transform(coords, '[[[["DOUBLE"]]]]') END AS mp
  FROM geo
), flat AS (
  SELECT ward_id, geometry, mp, flatten(mp) AS rings FROM polys
)
SELECT ward_id,
  CASE WHEN geometry IS NULL THEN 'missing'
       WHEN mp IS NULL OR len(mp) = 0 THEN 'unparsable'
       WHEN list_bool_or([len(r) < 4 FOR r IN rings]) THEN 'too_few_vertices'
       WHEN list_bool_or([r[1][1] <> r[-1][1] OR r[1][2] <> r[-1][2] FOR r IN rings]) THEN 'unclosed'
       ELSE 'ok' END AS verdict,
  CAST(len(mp) AS INTEGER) AS n_parts, CAST(len(rings) AS INTEGER) AS n_rings
FROM flat"""
