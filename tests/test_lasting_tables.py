"""Tables that last between runs: whole batches only, and second runs that give the documented result."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from aqzone.operators import ingest as ig
from aqzone.plans import ingest as jobs
from aqzone.plans import refresh
from aqzone.sources import boundaries, tables

from conftest import assert_matches_sql, assert_same_rows, data_dir, duck_for, rows_of_spark
from test_ingest_cases import T0, landed_schema, loc


def new_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_readers_see_finished_batches_only(spark):
    """A batch whose write has not finished has files already, but belongs to no reader's table."""
    rows = ig.ingest_polls(*(spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet")
                             for t in ("location_responses", "latest_responses")))
    table = new_dir()
    first = tables.commit_batch(rows, table, ["measured_date"])
    second = tables.commit_batch(rows, table, ["measured_date"])
    n = rows.count()
    assert tables.read_batches(spark, table, ig.MEASUREMENTS).count() == 2 * n
    os.rename(f"{table}/batch={second}/_SUCCESS", f"{table}/batch={second}/_unfinished")
    assert tables.batch_names(spark, table) == [first]
    got = tables.read_batches(spark, table, ig.MEASUREMENTS)
    assert got.schema == ig.MEASUREMENTS
    assert_same_rows(rows_of_spark(got), rows_of_spark(rows))


def test_second_ingest_into_a_table_adds_nothing(spark):
    root, table = data_dir("sf0.001"), new_dir()
    once = rows_of_spark(jobs.ingest_polls(spark, root, table))
    assert_same_rows(rows_of_spark(jobs.ingest_polls(spark, root, table)), once)
    assert len(tables.batch_names(spark, table)) == 1


def landing(spark, listings, root=None):
    root = root or new_dir()
    spark.createDataFrame(listings, landed_schema(location=False)).write.mode("append").parquet(f"{root}/location_responses.parquet")
    return root


def test_station_tables_follow_changes(spark):
    """Made-up listings that land in three loads: a rename, a return to the old name, and a late poll in between."""
    day = lambda d: T0.replace(day=d)
    poll = lambda i, d, name, lon=80.2: (i, day(d), 200, json.dumps({"results": [loc(1, name, lon, 13.0), loc(i + 10, "Once", 80.2, 13.0)]}))
    root, table = landing(spark, [poll(1, 1, "A"), poll(2, 5, "B")]), new_dir()

    def history():
        rows = jobs.station_history(spark, root, table).where("location_id = 1").orderBy("period_no").collect()
        return [(r["station_name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["polls_listed"]) for r in rows]

    assert history() == history() == [("A", 1, 5, 1), ("B", 5, None, 1)]
    landing(spark, [poll(3, 9, "A"), poll(3, 9, "A"), (4, day(7), 200, '{"results": []}')], root)
    assert history() == [("A", 1, 5, 1), ("B", 5, 9, 1), ("A", 9, None, 1)]
    landing(spark, [poll(5, 3, "C"), poll(6, 10, "A")], root)
    assert history() == history() == [("A", 1, 3, 1), ("C", 3, 5, 1), ("B", 5, 9, 1), ("A", 9, None, 2)]
    directory = jobs.station_directory(spark, root, table).where("location_id = 1").first()
    again = jobs.station_directory(spark, root, table)
    assert (directory["station_name"], directory["first_listed"].day, directory["last_listed"].day, directory["polls_listed"]) == ("A", 1, 10, 5)
    assert again.count() == 6 and again.where("location_id = 1").first() == directory


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_history_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_matches_sql(jobs.station_history(spark, root), duck_for(root), jobs.STATION_HISTORY_SQL)


def test_polls_without_readings_give_empty_results(spark):
    """An outage: made-up responses of which no reading is kept."""
    root = landing(spark, [(1, T0, 500, "Internal Server Error")])
    spark.createDataFrame([(1, 1, T0, 502, "<html>")], landed_schema(location=True)).write.parquet(f"{root}/latest_responses.parquet")
    for name in ("reading_history", "wards"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")
    for job in (jobs.ingest_polls, jobs.idempotent_reingest, jobs.load_stations, jobs.station_directory, jobs.station_history):
        assert job(spark, root).collect() == [], job
    for job in (refresh.risk_after_ingest, refresh.pollution_after_ingest):
        assert job(spark, root, side_outputs=False).count() == 201
    assert refresh.weather_after_ingest(spark, root).count() == 6


def test_boundary_file_as_delivered(spark):
    """Made-up file: spacing, key order, other properties and odd features don't disturb the rest."""
    ring = [[80.123456789012345, 13.0], [80.3, 13.0], [80.3, 13.1], [80.123456789012345, 13.0]]
    features = [{"geometry": {"coordinates": [ring], "type": "Polygon"}, "id": 7, "properties": {"Zone_No": "01", "x": [1], "Zone Name": " Ü "}},
                {"type": "Feature", "properties": {"Zone Name": " Ü "}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring]]}},
                {"type": "Feature", "properties": None, "geometry": None}, 5, {"properties": {"Zone Name": None}, "geometry": {"type": "Point"}}]
    path = f"{new_dir()}/zones.geojson"
    with open(path, "w", encoding="utf-8") as file:
        json.dump({"name": "x", "features": features, "type": "FeatureCollection"}, file, indent=3, ensure_ascii=False)
    got = [tuple(r) for r in boundaries.read_boundary_file(spark, path).orderBy("feature_no").collect()]
    assert got == [(1, " Ü ", "01", "Polygon", [[ring]]), (2, " Ü ", None, "MultiPolygon", [[ring], [ring]]),
                   (3, None, None, None, None), (4, None, None, None, None), (5, None, None, None, None)]


@pytest.mark.parametrize("text", ['{"type": "FeatureCollection", "features": [', '{"type": "Feature"}'])
def test_broken_boundary_files_stop_the_load(spark, text):
    path = f"{new_dir()}/zones.geojson"
    with open(path, "w") as file:
        file.write(text)
    with pytest.raises(Exception):
        boundaries.read_boundary_file(spark, path).collect()
