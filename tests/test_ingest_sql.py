"""Ingest jobs against their DuckDB statements, on clean and dirty tables."""

from __future__ import annotations

import pytest

from aqzone.plans import ingest as jobs

from conftest import assert_matches_sql, data_dir, duck_for

CASES = [
    ("scan_locations", jobs.scan_locations, jobs.SCAN_LOCATIONS_SQL),
    ("scan_latest", jobs.scan_latest, jobs.SCAN_LATEST_SQL),
    ("bbox_filter", jobs.bbox_filter, jobs.BBOX_FILTER_SQL),
    ("sensor_catalog", jobs.sensor_catalog, jobs.SENSOR_CATALOG_SQL),
    ("location_readings", jobs.location_readings, jobs.LOCATION_READINGS_SQL),
    ("readings_with_parameters", jobs.readings_with_parameters, jobs.READINGS_WITH_PARAMETERS_SQL),
    ("unmatched_readings", jobs.unmatched_readings, jobs.UNMATCHED_READINGS_SQL),
    ("assign_ids", jobs.assign_ids, jobs.ASSIGN_IDS_SQL),
    ("ingest_polls", jobs.ingest_polls, jobs.INGEST_POLLS_SQL),
    ("station_directory", jobs.station_directory, jobs.STATION_DIRECTORY_SQL),
    ("load_stations", jobs.load_stations, jobs.LOAD_STATIONS_SQL),
    ("station_count", jobs.station_count, jobs.STATION_COUNT_SQL),
    ("response_validation", jobs.response_validation, jobs.RESPONSE_VALIDATION_SQL),
    ("idempotent_reingest", jobs.idempotent_reingest, jobs.INGEST_POLLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), duck_for(root), sql)
