"""Map jobs against their DuckDB statements, on clean and dirty tables."""

from __future__ import annotations

import pytest

from aqzone.plans import maps as jobs

from conftest import assert_matches_sql, data_dir, duck_for


def _no_side_outputs(job):
    return lambda spark, root: job(spark, root, side_outputs=False)


CASES = [
    ("readings_in_wards", jobs.readings_in_wards, jobs.READINGS_IN_WARDS_SQL),
    ("station_wards", jobs.station_wards, jobs.STATION_WARDS_SQL),
    ("zone_pm25_mean", jobs.zone_pm25_mean, jobs.ZONE_PM25_MEAN_SQL),
    ("zone_pm25_wind_means", jobs.zone_pm25_wind_means, jobs.ZONE_PM25_WIND_MEANS_SQL),
    ("zone_risk_levels", jobs.zone_risk_levels, jobs.ZONE_RISK_LEVELS_SQL),
    ("zone_value_classes", jobs.zone_value_classes, jobs.ZONE_VALUE_CLASSES_SQL),
    ("pollution_report", _no_side_outputs(jobs.pollution_report), jobs.POLLUTION_REPORT_SQL),
    ("risk_report", _no_side_outputs(jobs.risk_report), jobs.RISK_REPORT_SQL),
    ("pm25_markers", jobs.pm25_markers, jobs.PM25_MARKERS_SQL),
    ("marker_clusters", jobs.marker_clusters, jobs.MARKER_CLUSTERS_SQL),
    ("ward_geometry_validation", lambda s, r: jobs.ward_geometry_validation(s, r, quarantine=False),
     jobs.WARD_GEOMETRY_VALIDATION_SQL),
    ("scan_zones", lambda s, r: jobs.scan_zones(s, r).drop("polygons"), jobs.SCAN_ZONES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), duck_for(root), sql)
