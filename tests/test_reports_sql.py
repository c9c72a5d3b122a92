"""Weather and refresh jobs against their DuckDB statements, on clean and dirty tables."""

from __future__ import annotations

import pytest

from aqzone.plans import refresh
from aqzone.plans import weather as jobs

from conftest import assert_matches_sql, data_dir, duck_for


def _quiet(job):
    return lambda spark, root: job(spark, root, side_outputs=False)


CASES = [
    ("wide_readings", jobs.wide_readings, jobs.WIDE_READINGS_SQL),
    ("paired_series", jobs.paired_series, jobs.PAIRED_SERIES_SQL),
    ("pm25_weather_fit", jobs.pm25_weather_fit, jobs.PM25_WEATHER_FIT_SQL),
    ("weather_report", _quiet(jobs.weather_report), jobs.WEATHER_REPORT_SQL),
    ("humidity_impact_report", _quiet(jobs.humidity_impact_report), jobs.HUMIDITY_IMPACT_REPORT_SQL),
    ("risk_after_ingest", _quiet(refresh.risk_after_ingest), refresh.RISK_AFTER_INGEST_SQL),
    ("pollution_after_ingest", _quiet(refresh.pollution_after_ingest), refresh.POLLUTION_AFTER_INGEST_SQL),
    ("weather_after_ingest", refresh.weather_after_ingest, refresh.WEATHER_AFTER_INGEST_SQL),
    ("append_measurements", refresh.append_measurements, refresh.APPEND_MEASUREMENTS_SQL),
    ("data_readiness", refresh.data_readiness, refresh.DATA_READINESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), duck_for(root), sql, rel=1e-7, abs_tol=1e-7)
