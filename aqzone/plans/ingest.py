"""Ingest and station jobs over the landed response tables.

Jobs that store rows (ingest, station loads, merges) write them under a fresh
folder of the cluster's shared ``spark.checkpoint.dir`` and return the table
read back from storage, so a lost executor never forces the parse to rerun
and the returned rows are exactly the committed ones. Given the ``table`` of an
earlier run, they go on with it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.operators import ingest as ig
from aqzone.operators import stations as st
from aqzone.session import materialize, new_work_dir, read_table
from aqzone.sources import landed, sinks, tables

log = logging.getLogger(__name__)


def _landed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "location_responses"), read_table(spark, root, "latest_responses")


def scan_locations(spark: SparkSession, root: str) -> DataFrame:
    """One row per poll and listed location, parsed with a declared schema."""
    return landed.scan_locations(read_table(spark, root, "location_responses"))


def scan_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per returned reading of every latest-value call."""
    return landed.scan_latest(read_table(spark, root, "latest_responses"))


def response_validation(spark: SparkSession, root: str, quarantine: bool = True) -> DataFrame:
    """Verdict and copy count of every distinct landed response.

    Responses whose verdict is not ``ok`` are written, with their body, to a
    quarantine folder.
    """
    verdicts = landed.response_verdicts(*_landed(spark, root))
    if quarantine:
        out = new_work_dir(spark, "response-quarantine")
        verdicts.write.mode("overwrite").parquet(f"{out}/all")
        verdicts = spark.read.parquet(f"{out}/all")
        sinks.write_quarantine(verdicts.where(F.col("verdict") != "ok"), f"{out}/quarantine")
    return verdicts.drop("body")


def bbox_filter(spark: SparkSession, root: str) -> DataFrame:
    """Listed locations inside the monitoring box."""
    return ig.bbox_filter(landed.scan_locations(read_table(spark, root, "location_responses")))


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sensor id to parameter and units per poll and location."""
    return ig.sensor_catalog(ig.listings(read_table(spark, root, "location_responses")))


def location_readings(spark: SparkSession, root: str) -> DataFrame:
    """Returned readings attached to the location listed under the same poll."""
    loc, lat = _landed(spark, root)
    return ig.location_readings(ig.listings(loc), landed.scan_latest(lat))


def readings_with_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Location readings resolved to their sensor's parameter and units."""
    loc, lat = _landed(spark, root)
    current = ig.listings(loc)
    return ig.readings_with_parameters(ig.location_readings(current, landed.scan_latest(lat)),
                                       ig.sensor_catalog(current))


def unmatched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Returned readings that ingest drops, with the reason."""
    return ig.unmatched_readings(*_landed(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """The surrogate key of every ingested reading."""
    return ig.ingest_polls(*_landed(spark, root)).select("poll_id", "location_id", "result_pos", "id")


def ingest_into(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Add the landed polls' measurement rows that the table at ``table`` lacks, as one batch; returns the whole table."""
    sinks.append_missing(spark, ig.ingest_polls(*_landed(spark, root)), table)
    return tables.read_batches(spark, table, ig.MEASUREMENTS)


def ingest_polls(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Ingest every landed poll into the measurements table and return its rows.

    ``table`` may name the table of an earlier run: polls already in it are not repeated.
    """
    return ingest_into(spark, root, table or f"{new_work_dir(spark, 'measurements')}/measurements")


def idempotent_reingest(spark: SparkSession, root: str, table: str | None = None, rounds: int = 2) -> DataFrame:
    """Ingest all landed polls ``rounds`` times, merging each run into one table on ``id``.

    A stored row with the same id is replaced, others are inserted, so a
    retried poll never repeats rows. Each merge rewrites only the date
    partitions the run touches. Such a table takes merges only, not appends.
    """
    table = table or f"{new_work_dir(spark, 'reingest')}/measurements"
    for _ in range(rounds):
        merged = sinks.merge_into_partitions(spark, ig.ingest_polls(*_landed(spark, root)), ["id"], table, "measured_date")
    return merged.select(*ig.MEASUREMENT_COLUMNS)


LISTED = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])


def _update_stations(spark: SparkSession, root: str, table: str, view: str,
                     build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring ``view`` of the stations table up to date with the landed listings.

    The table keeps what each poll listed. Locations with new listings, late ones
    included, get the rows that ``build`` makes of all their listings; the rows of
    other locations stay as they are.
    """
    listed, key = f"{table}/{view}-listings", ["poll_id", "location_id"]
    known = tables.read_batches(spark, listed, LISTED)
    new = materialize(ig.listings(read_table(spark, root, "location_responses")).select(*LISTED.names)
                      .join(known.select(*key), on=key, how="left_anti").select(*LISTED.names))
    before = tables.newest_snapshot(spark, f"{table}/{view}")
    if before and new.isEmpty():
        return spark.read.parquet(before)
    # Listings count as known only once their rows are written, so a run that stops is made up for by the next.
    all_listed = known.unionByName(new).join(new.select("location_id").distinct(), on="location_id", how="left_semi")
    result = sinks.upsert_snapshot(spark, build(all_listed), ["location_id"], before,
                                   tables.next_snapshot(spark, f"{table}/{view}"))
    tables.commit_batch(new, listed)
    return result


def station_directory(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current name, position and listing span of every location, upserted into a stations table."""
    return _update_stations(spark, root, table or new_work_dir(spark, "stations"), "directory", st.station_directory)


def station_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every name and position a location has had, with the time each was valid, kept in a stations table."""
    return _update_stations(spark, root, table or new_work_dir(spark, "stations"), "history", st.station_history)


def load_stations(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The first five in-box stations of each listing, appended to a stations table; returns this load's rows."""
    saved = st.load_stations(ig.listings(read_table(spark, root, "location_responses")))
    table = table or f"{new_work_dir(spark, 'stations')}/stations"
    saved = tables.read_batches(spark, table, saved.schema, [tables.commit_batch(saved, table)])
    log.info("Saved %d stations.", saved.count())
    return saved


def station_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stations the station load saves for each poll."""
    return st.station_count(st.load_stations(ig.listings(read_table(spark, root, "location_responses"))))


# DuckDB statements of what the ingest jobs return, over the landed tables
# registered as views under their own names. Tests compare the jobs with them.

LANDED_CTES = """
listing AS (
  SELECT DISTINCT ON (poll_id) poll_id, requested_at, body FROM location_responses
), listing_parsed AS (
  SELECT poll_id, requested_at, json_extract(body, '$.results') AS res FROM listing
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
), listing_items AS (
  SELECT poll_id, requested_at, pos, json_extract(res, '$[' || pos || ']') AS e
  FROM (SELECT poll_id, requested_at, res, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS pos FROM listing_parsed)
), locs AS (
  SELECT poll_id, requested_at, CAST(pos AS INTEGER) AS pos,
    TRY_CAST(e->>'$.id' AS BIGINT) AS location_id, e->>'$.name' AS station_name,
    TRY_CAST(e->'$.coordinates'->>'$.longitude' AS DOUBLE) AS lon,
    TRY_CAST(e->'$.coordinates'->>'$.latitude' AS DOUBLE) AS lat,
    CAST(CASE WHEN json_type(e->'$.sensors') = 'ARRAY' THEN json_array_length(e->'$.sensors') ELSE 0 END
         AS INTEGER) AS sensor_count,
    e->'$.sensors' AS sensors
  FROM listing_items
), cur AS (
  SELECT * FROM locs WHERE location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, location_id ORDER BY pos DESC) = 1
), sensor_items AS (
  SELECT poll_id, location_id, spos, json_extract(sensors, '$[' || spos || ']') AS s
  FROM (SELECT poll_id, location_id, sensors, unnest(range(CAST(json_array_length(sensors) AS BIGINT))) AS spos
        FROM cur WHERE json_type(sensors) = 'ARRAY')
), catalog AS (
  SELECT poll_id, location_id, TRY_CAST(s->>'$.id' AS BIGINT) AS sensor_id,
    s->'$.parameter'->>'$.name' AS parameter, s->'$.parameter'->>'$.units' AS units
  FROM sensor_items WHERE TRY_CAST(s->>'$.id' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, location_id, TRY_CAST(s->>'$.id' AS BIGINT)
                             ORDER BY spos DESC) = 1
), latest AS (
  SELECT DISTINCT ON (poll_id, location_id) poll_id, location_id, body FROM latest_responses
), latest_parsed AS (
  SELECT poll_id, location_id, json_extract(body, '$.results') AS res FROM latest
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
), latest_items AS (
  SELECT poll_id, location_id, pos, json_extract(res, '$[' || pos || ']') AS r
  FROM (SELECT poll_id, location_id, res, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS pos FROM latest_parsed)
), readings AS (
  SELECT poll_id, location_id, CAST(pos AS INTEGER) AS pos,
    TRY_CAST(r->>'$.sensorsId' AS BIGINT) AS sensor_id, TRY_CAST(r->>'$.value' AS DOUBLE) AS value,
    r->'$.datetime'->>'$.utc' AS utc_text, TRY_CAST(r->'$.datetime'->>'$.utc' AS TIMESTAMP) AS measured_at
  FROM latest_items
), located AS (
  SELECT r.poll_id, r.location_id, r.pos, r.sensor_id, r.value, r.measured_at, c.station_name, c.lon, c.lat
  FROM readings r JOIN cur c USING (poll_id, location_id)
), with_params AS (
  SELECT l.poll_id, l.location_id, l.pos, l.sensor_id, k.parameter, k.units, l.value, l.measured_at,
    l.station_name, l.lon, l.lat
  FROM located l JOIN catalog k USING (poll_id, location_id, sensor_id)
), ingested AS (
  SELECT p.poll_id || ':' || p.location_id || ':' || p.pos AS id, p.poll_id, p.location_id,
    p.pos AS result_pos, p.sensor_id, p.station_name, p.parameter AS pollutant, p.value, p.units AS unit,
    p.measured_at, p.lon, p.lat, CAST(p.measured_at AS DATE) AS measured_date
  FROM with_params p
  WHERE p.lon BETWEEN 80.1 AND 80.35 AND p.lat BETWEEN 12.8 AND 13.2
    AND p.parameter IN ('pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure')
)
"""

SCAN_LOCATIONS_SQL = f"WITH {LANDED_CTES} SELECT poll_id, requested_at, pos, location_id, station_name, lon, lat, sensor_count FROM locs"

SCAN_LATEST_SQL = f"WITH {LANDED_CTES} SELECT * FROM readings"

BBOX_FILTER_SQL = (f"WITH {LANDED_CTES} SELECT poll_id, requested_at, pos, location_id, station_name, lon, lat, "
                   "sensor_count FROM locs WHERE lon BETWEEN 80.1 AND 80.35 AND lat BETWEEN 12.8 AND 13.2")

SENSOR_CATALOG_SQL = f"WITH {LANDED_CTES} SELECT * FROM catalog"

LOCATION_READINGS_SQL = f"WITH {LANDED_CTES} SELECT * FROM located"

READINGS_WITH_PARAMETERS_SQL = f"WITH {LANDED_CTES} SELECT * FROM with_params"

INGEST_POLLS_SQL = f"WITH {LANDED_CTES} SELECT * FROM ingested"

ASSIGN_IDS_SQL = f"WITH {LANDED_CTES} SELECT poll_id, location_id, result_pos, id FROM ingested"

UNMATCHED_READINGS_SQL = f"""WITH {LANDED_CTES}, tagged AS (
  SELECT r.poll_id, r.location_id, r.pos, r.sensor_id, k.parameter,
    CASE WHEN c.location_id IS NULL THEN 'location_not_listed'
         WHEN NOT coalesce(c.lon BETWEEN 80.1 AND 80.35 AND c.lat BETWEEN 12.8 AND 13.2, false) THEN 'outside_box'
         WHEN r.sensor_id IS NULL THEN 'sensor_missing'
         WHEN k.sensor_id IS NULL THEN 'sensor_unknown'
         WHEN coalesce(k.parameter NOT IN ('pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure'),
                       true) THEN 'parameter_not_allowed' END AS reason
  FROM readings r
  LEFT JOIN cur c ON r.poll_id = c.poll_id AND r.location_id = c.location_id
  LEFT JOIN catalog k ON r.poll_id = k.poll_id AND r.location_id = k.location_id AND r.sensor_id = k.sensor_id
)
SELECT poll_id, location_id, pos, sensor_id,
  CASE WHEN reason = 'parameter_not_allowed' THEN parameter END AS parameter, reason
FROM tagged WHERE reason IS NOT NULL"""

STATION_DIRECTORY_SQL = f"""WITH {LANDED_CTES}
SELECT location_id,
  arg_max(station_name, (requested_at, poll_id)) AS station_name,
  arg_max(lon, (requested_at, poll_id)) AS lon, arg_max(lat, (requested_at, poll_id)) AS lat,
  min(requested_at) AS first_listed, max(requested_at) AS last_listed, count(DISTINCT poll_id) AS polls_listed
FROM cur GROUP BY location_id"""

LOAD_STATIONS_SQL = f"""WITH {LANDED_CTES}, boxed AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY location_id) AS station_rank FROM cur
  WHERE lon BETWEEN 80.1 AND 80.35 AND lat BETWEEN 12.8 AND 13.2
)
SELECT poll_id, location_id, CAST(station_rank AS INTEGER) AS station_rank, station_name, lat, lon
FROM boxed WHERE station_rank <= 5"""

STATION_HISTORY_SQL = f"""WITH {LANDED_CTES}, marked AS (
  SELECT *, lag(poll_id) OVER w IS NULL OR station_name IS DISTINCT FROM lag(station_name) OVER w
    OR lon IS DISTINCT FROM lag(lon) OVER w OR lat IS DISTINCT FROM lag(lat) OVER w AS changed
  FROM cur WINDOW w AS (PARTITION BY location_id ORDER BY requested_at, poll_id)
), numbered AS (
  SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY location_id ORDER BY requested_at, poll_id
    ROWS UNBOUNDED PRECEDING) AS INTEGER) AS period_no
  FROM marked
), periods AS (
  SELECT location_id, period_no, any_value(station_name) AS station_name, any_value(lon) AS lon, any_value(lat) AS lat,
    min(requested_at) AS valid_from, count(*) AS polls_listed
  FROM numbered GROUP BY location_id, period_no
)
SELECT location_id, period_no, station_name, lon, lat, valid_from,
  lead(valid_from) OVER (PARTITION BY location_id ORDER BY period_no) AS valid_to, polls_listed
FROM periods"""

STATION_COUNT_SQL = f"""WITH {LANDED_CTES}, boxed AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY location_id) AS station_rank FROM cur
  WHERE lon BETWEEN 80.1 AND 80.35 AND lat BETWEEN 12.8 AND 13.2
)
SELECT poll_id, count(*) AS stations FROM boxed WHERE station_rank <= 5 GROUP BY poll_id"""

RESPONSE_VALIDATION_SQL = """WITH landed AS (
  SELECT 'locations' AS source, poll_id, CAST(NULL AS BIGINT) AS location_id, http_status, body
  FROM location_responses
  UNION ALL
  SELECT 'latest', poll_id, location_id, http_status, body FROM latest_responses
), judged AS (
  SELECT source, poll_id, location_id, http_status,
    CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
         WHEN json_type(json_extract(body, '$.results')) IS DISTINCT FROM 'ARRAY' THEN 'no_results'
         WHEN json_array_length(json_extract(body, '$.results')) = 0 THEN 'empty'
         ELSE 'ok' END AS verdict,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
         THEN CAST(json_array_length(json_extract(body, '$.results')) AS INTEGER) END AS result_count
  FROM landed
)
SELECT source, poll_id, location_id, any_value(http_status) AS http_status, any_value(verdict) AS verdict,
  any_value(result_count) AS result_count, CAST(count(*) AS INTEGER) AS copies
FROM judged GROUP BY source, poll_id, location_id"""
