"""Structured Streaming: incremental ingest and live zone tables.

Ingest stream. Both landed tables are read as one stream of poll ids. For the
polls that a micro-batch names, the landed rows are read again and ingested
exactly as in batch, and the measurement rows that the table lacks are appended.
A poll is therefore complete whatever the order and the delay in which its
listing and its latest calls land, repeated landings add nothing, and a
micro-batch that is run again after a stop adds only what is missing.

Zone tables. After each micro-batch, the measurement batches committed since are reduced
to sums per zone with the batch join and added to the totals so far. Totals, the zone table
(or the ward layer of the risk map) and the names of the batches in them form one numbered
state, which counts when the names are written. Readers take the newest, so they always see
a whole table. Given the work folder of an earlier run, all go on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.operators import ingest as ig
from aqzone.operators import alerts, zones
from aqzone.session import broadcast_if_small, materialize, new_work_dir, read_table, store
from aqzone.sources import boundaries, sinks, tables

LOCATION_RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LATEST_RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


ZONE_SUMS = "zone_name string, pollutant string, s double, n long, rows long"


def table_glob(root: str, name: str) -> str:
    """Stream path of a stored table: a glob matching exactly ``<name>.parquet``.

    A file stream source lists a folder or a glob; the glob form accepts a table
    stored as one file as well as a folder of files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def run_ingest_stream(spark: SparkSession, locations_path: str, latest_path: str, table: str,
                      checkpoint: str, then: Callable[[], None] = lambda: None) -> None:
    """Ingest every landed row available now into ``table``; resumes from ``checkpoint``.

    ``then`` is called after each micro-batch is committed.
    """

    def ingest(batch: DataFrame, number: int) -> None:
        polls = materialize(batch.distinct())
        first, last = polls.agg(F.min("poll_id"), F.max("poll_id")).first()
        polls = broadcast_if_small(polls)
        listings, calls = (
            spark.read.schema(schema).parquet(path).where(F.col("poll_id").between(first, last))
            .join(polls, on="poll_id", how="left_semi")
            for schema, path in ((LOCATION_RESPONSES, locations_path), (LATEST_RESPONSES, latest_path)))
        sinks.append_missing(spark, ig.ingest_polls(listings, calls), table)
        then()

    listed, called = (spark.readStream.schema(schema).parquet(path).select("poll_id")
                      for schema, path in ((LOCATION_RESPONSES, locations_path), (LATEST_RESPONSES, latest_path)))
    (listed.union(called).writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def incremental_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the landed polls into a measurements table and return its rows.

    ``work`` is the folder of an earlier run to go on with; without it a new one is taken.
    """
    work = work or new_work_dir(spark, "incremental-ingest")
    table = f"{work}/measurements"
    run_ingest_stream(spark, table_glob(root, "location_responses"), table_glob(root, "latest_responses"),
                      table, f"{work}/checkpoint-ingest")
    return tables.read_batches(spark, table, ig.MEASUREMENTS)


def _live_table(spark: SparkSession, root: str, work: str, start: Callable[[], DataFrame],
                report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Ingest what has landed, add it to the zone sums and return the newest ``report`` of them.

    ``start`` gives the zone sums to begin with; it is called in the first run in ``work`` only.
    """
    table, state = f"{work}/measurements", f"{work}/state"
    ward_zones = boundaries.scan_zones(read_table(spark, root, "wards"))

    def newest() -> int | None:
        done = tables.finished_folders(spark, f"{state}/*/names")
        return max((int(folder.split("/")[-2]) for folder in done), default=None)

    def publish(sums: DataFrame, names: list[str], number: int) -> None:
        # A state whose writing stopped is written anew under its number.
        folder = f"{state}/{number}"
        sums.write.mode("overwrite").parquet(f"{folder}/sums")
        report(spark.read.parquet(f"{folder}/sums")).write.mode("overwrite").parquet(f"{folder}/report")
        spark.createDataFrame([(n,) for n in names], "name string").write.mode("overwrite").parquet(f"{folder}/names")

    def catch_up() -> None:
        last = newest()
        added = spark.read.schema("name string").parquet(*tables.finished_folders(spark, f"{state}/*/names")).collect()
        names = sorted({*tables.batch_names(spark, table)} - {r["name"] for r in added})
        if names:
            new = zones.zone_pollutant_sums(tables.read_batches(spark, table, ig.MEASUREMENTS, names), ward_zones)
            publish(zones.add_sums(spark.read.parquet(f"{state}/{last}/sums"), new), names, last + 1)

    if newest() is None:
        publish(start(), [], 0)
    run_ingest_stream(spark, table_glob(root, "location_responses"), table_glob(root, "latest_responses"),
                      table, f"{work}/checkpoint-ingest", catch_up)
    catch_up()  # what an earlier run committed before it stopped
    return spark.read.parquet(f"{state}/{newest()}/report")


def streaming_zone_means(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-zone mean PM2.5 and wind speed over the readings ingested from the stream."""
    return _live_table(spark, root, work or new_work_dir(spark, "streaming-zone-means"),
                       lambda: spark.createDataFrame([], ZONE_SUMS), zones.zone_conditional_means)


def streaming_risk_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Live risk map: every ward's risk row over stored history plus readings ingested from the stream."""
    wards = read_table(spark, root, "wards")
    return _live_table(
        spark, root, work or new_work_dir(spark, "streaming-risk"),
        lambda: zones.zone_pollutant_sums(read_table(spark, root, "reading_history"), boundaries.scan_zones(wards)),
        lambda sums: zones.risk_layer(wards, zones.zone_risk_levels(zones.zone_conditional_means(sums))))


def pm25_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Alerts of stations whose PM2.5 over the last 24 hours rose above the daily limit, kept up to date as polls land.

    After each micro-batch, the alerts of the locations with new readings are worked out from all
    their readings, in the order of the polls. The log is therefore the same however polls land,
    and a poll changes no alert of the polls before it. ``work`` is the folder of an earlier run to go on with.
    """
    work = work or new_work_dir(spark, "pm25-alerts")
    table, log, logged = f"{work}/measurements", f"{work}/alerts", f"{work}/logged"
    name = T.StructType([T.StructField("name", T.StringType())])

    def catch_up() -> None:
        known = {r["name"] for r in tables.read_batches(spark, logged, name).collect()}
        names = [n for n in tables.batch_names(spark, table) if n not in known]
        if not names:
            return
        changed = materialize(tables.read_batches(spark, table, ig.MEASUREMENTS, names).select("location_id").distinct())
        rows = tables.read_batches(spark, table, ig.MEASUREMENTS).join(changed, "location_id", "left_semi")
        polls = read_table(spark, root, "location_responses").select("poll_id", "requested_at").distinct()
        found = alerts.level_alerts(alerts.poll_levels(store(alerts.valid_values(rows)), polls))
        before, after = tables.newest_snapshot(spark, log), tables.next_snapshot(spark, log)
        if before:
            found = found.unionByName(spark.read.schema(alerts.ALERTS).parquet(before).join(changed, "location_id", "left_anti"))
        found.write.mode("overwrite").parquet(after)
        # Batches count as logged once their alerts are written, so a run that stops is made up for by the next.
        tables.commit_batch(spark.createDataFrame([(n,) for n in names], name).coalesce(1), logged)

    run_ingest_stream(spark, table_glob(root, "location_responses"), table_glob(root, "latest_responses"),
                      table, f"{work}/checkpoint-ingest", catch_up)
    catch_up()  # what an earlier run committed before it stopped
    newest = tables.newest_snapshot(spark, log)
    return spark.read.schema(alerts.ALERTS).parquet(newest) if newest else spark.createDataFrame([], alerts.ALERTS)


# DuckDB statements of what the streams hold once all input is processed:
# the batch results over the same landed tables.

def _stream_sql():
    from aqzone.plans import ingest as ingest_jobs
    from aqzone.plans import maps, refresh

    ingested_only = """ingested_readings AS (
  SELECT CAST(NULL AS BIGINT) AS reading_id, station_name, pollutant, value, measured_at, lon, lat FROM ingested
)"""
    zone_body = maps.ZONE_PM25_WIND_MEANS_SQL.strip()[len("WITH "):].replace("reading_history", "ingested_readings")
    alerted = f"""WITH {ingest_jobs.LANDED_CTES}, valid AS (
  SELECT i.*, l.requested_at, (l.requested_at, poll_id) AS seen FROM ingested i JOIN listing l USING (poll_id)
  WHERE pollutant = 'pm25' AND measured_at IS NOT NULL AND value <> -999
), polled AS (
  SELECT location_id, seen, requested_at, any_value(station_name) AS station_name FROM valid GROUP BY ALL
), known AS (
  SELECT p.*, v.value FROM polled p JOIN valid v ON v.location_id = p.location_id AND v.seen <= p.seen
    AND v.measured_at > p.requested_at - INTERVAL 24 HOUR AND v.measured_at <= p.requested_at
  QUALIFY row_number() OVER (PARTITION BY p.location_id, p.seen, v.sensor_id, v.measured_at ORDER BY v.seen DESC, v.result_pos DESC) = 1
), levels AS (
  SELECT location_id, seen, requested_at, station_name, round(avg(value), 6) AS level FROM known GROUP BY ALL
), spells AS (
  SELECT *, count(*) FILTER (level <= 60) OVER (PARTITION BY location_id ORDER BY seen) AS spell,
    lead(requested_at) OVER (PARTITION BY location_id ORDER BY seen) AS next_at FROM levels
), found AS (
  SELECT location_id, spell, arg_min(station_name, seen) AS station_name, min(requested_at) AS raised_at,
    arg_max_null(next_at, seen) AS cleared_at, max(level) AS peak_pm25 FROM spells WHERE level > 60 GROUP BY location_id, spell
)
SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY spell) AS INTEGER) AS alert_no,
  station_name, raised_at, cleared_at, peak_pm25 FROM found"""
    return (ingest_jobs.INGEST_POLLS_SQL,
            f"WITH {ingest_jobs.LANDED_CTES}, {ingested_only}, {zone_body}",
            refresh.RISK_AFTER_INGEST_SQL, alerted)


INCREMENTAL_INGEST_SQL, STREAMING_ZONE_MEANS_SQL, STREAMING_RISK_REPORT_SQL, PM25_ALERTS_SQL = _stream_sql()
