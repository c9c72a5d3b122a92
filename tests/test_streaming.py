"""Streaming ingest: equal to batch, and restarts neither drop nor repeat rows."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from aqzone.operators import ingest as ig
from aqzone.plans import maps
from aqzone.streaming import live

from conftest import assert_same_rows, data_dir, rows_of_spark

KEY = ["poll_id", "location_id", "result_pos"]


def _land(df, folder):
    # Each call adds new files to a landing folder, as the poller would.
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_matches_batch_across_restarts(spark):
    root = data_dir("sf0.01")
    locs = spark.read.parquet(f"{root}/location_responses.parquet")
    lats = spark.read.parquet(f"{root}/latest_responses.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_loc, land_lat = f"{work}/land/locations", f"{work}/land/latest"
    table, ck = f"{work}/measurements", f"{work}/checkpoint"
    cut = 20

    _land(locs.where(F.col("poll_id") <= cut), land_loc)
    _land(lats.where(F.col("poll_id") <= cut), land_lat)
    live.run_ingest_stream(spark, land_loc, land_lat, table, ck)
    first = spark.read.parquet(table).count()
    assert first > 0

    # Restart with nothing new: no rows added.
    live.run_ingest_stream(spark, land_loc, land_lat, table, ck)
    assert spark.read.parquet(table).count() == first

    # The rest lands, together with a repeated landing of an earlier poll.
    _land(locs.where(F.col("poll_id") > cut), land_loc)
    _land(lats.where(F.col("poll_id") > cut).unionByName(lats.where(F.col("poll_id") == cut)), land_lat)
    live.run_ingest_stream(spark, land_loc, land_lat, table, ck)

    streamed = spark.read.parquet(table).select(*ig.MEASUREMENT_COLUMNS)
    batch = ig.ingest_polls(locs, lats)
    assert streamed.groupBy(*KEY).count().where("count > 1").count() == 0
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch.select(*ig.MEASUREMENT_COLUMNS)))


def test_streaming_zone_means_match_batch(spark):
    root = data_dir("sf0.01")
    streamed = live.streaming_zone_means(spark, root)
    locs = spark.read.parquet(f"{root}/location_responses.parquet")
    lats = spark.read.parquet(f"{root}/latest_responses.parquet")
    rows = ig.ingest_polls(locs, lats)
    wards = spark.read.parquet(f"{root}/wards.parquet")
    from aqzone.operators import zones

    batch = zones.zone_conditional_means(maps.zone_sums_from(rows, wards))
    assert_same_rows(rows_of_spark(streamed.select("zone_name", "avg_pm25", "avg_wind")),
                     rows_of_spark(batch), rel=1e-9)


def test_streaming_risk_report_matches_batch(spark):
    root = data_dir("sf0.01")
    from aqzone.plans import refresh

    streamed = live.streaming_risk_report(spark, root)
    batch = refresh.risk_after_ingest(spark, root, side_outputs=False)
    assert streamed.columns == batch.columns
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch), rel=1e-9)


def test_stream_writes_few_files_per_date(spark):
    """One micro-batch merges a small date's rows into few files, however many tasks made them."""
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{work}/measurements"
    live.run_ingest_stream(spark, live.table_glob(root, "location_responses"),
                           live.table_glob(root, "latest_responses"), table, f"{work}/checkpoint")
    (batch,) = (f"{table}/{b}" for b in os.listdir(table))
    per_date = {d: [f for f in os.listdir(f"{batch}/{d}") if f.endswith(".parquet")]
                for d in os.listdir(batch) if d.startswith("measured_date=")}
    assert per_date and all(1 <= len(files) <= 2 for files in per_date.values())
    batch = ig.ingest_polls(spark.read.parquet(f"{root}/location_responses.parquet"),
                            spark.read.parquet(f"{root}/latest_responses.parquet"))
    assert spark.read.parquet(table).count() == batch.count()


# A made-up poll: its listing and the latest call of its one station.
def _poll(poll_id, listed_at, called_at, value):
    listing = {"results": [{"id": 7, "name": "A", "coordinates": {"latitude": 13.0, "longitude": 80.2},
                            "sensors": [{"id": 70, "parameter": {"name": "pm25", "units": "µg/m³"}}]}]}
    latest = {"results": [{"sensorsId": 70, "value": value, "datetime": {"utc": called_at.isoformat() + "Z"}}]}
    return (poll_id, listed_at, 200, json.dumps(listing)), (poll_id, 7, called_at, 200, json.dumps(latest))


def test_polls_landing_in_any_order_are_all_stored(spark):
    """Weeks late, a listing after its calls, landed twice, and across a clock change of the session's zone."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = lambda *when: datetime(2026, *when)
    polls = {1: _poll(1, day(3, 8, 2, 58), day(3, 8, 3, 1), 10.0), 2: _poll(2, day(3, 1), day(3, 1), 20.0),
             3: _poll(3, day(4, 20), day(4, 22), 30.0)}
    land = lambda part, rows, schema: _land(spark.createDataFrame(rows, schema), f"{work}/{part}")
    run = lambda: live.run_ingest_stream(spark, f"{work}/listings", f"{work}/calls", f"{work}/table", f"{work}/state")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for listings, calls in (([3], [3]), ([1], [1, 2]), ([2, 3], [3])):
            land("listings", [polls[p][0] for p in listings], live.LOCATION_RESPONSES)
            land("calls", [polls[p][1] for p in calls], live.LATEST_RESPONSES)
            run()
        stored = spark.read.parquet(f"{work}/table").select("poll_id", "value").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, stored)) == [(1, 10.0), (2, 20.0), (3, 30.0)]


def test_live_zone_means_go_on_in_a_given_folder(spark):
    """A second run adds what has landed since to the stored sums; a ward with an empty ring does no harm."""
    work, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    square = [[80.1, 12.9], [80.3, 12.9], [80.3, 13.1], [80.1, 13.1], [80.1, 12.9]]
    wards = [(i, f"w{i}", "1", zone, json.dumps({"type": "Polygon", "coordinates": [ring]}))
             for i, zone, ring in ((1, "North", square), (2, "South", []))]
    spark.createDataFrame(wards, "ward_id long, ward_name string, zone_no string, zone_name string, geometry string") \
        .write.parquet(f"{root}/wards.parquet")
    means = []
    for poll, value in ((1, 10.0), (2, 40.0), (None, None)):
        if poll:
            listing, call = _poll(poll, datetime(2026, 3, poll), datetime(2026, 3, poll), value)
            _land(spark.createDataFrame([listing], live.LOCATION_RESPONSES), f"{root}/location_responses.parquet")
            _land(spark.createDataFrame([call], live.LATEST_RESPONSES), f"{root}/latest_responses.parquet")
        means.append([tuple(r) for r in live.streaming_zone_means(spark, root, work).collect()])
    assert means == [[("North", 10.0, None)], [("North", 25.0, None)], [("North", 25.0, None)]]
