"""Coverage jobs against their DuckDB statements, on clean and dirty tables."""

from __future__ import annotations

import pytest

from aqzone.operators import coverage
from aqzone.plans import coverage as jobs

from conftest import assert_matches_sql, data_dir, duck_for

CASES = [
    (jobs.station_freshness, jobs.STATION_FRESHNESS_SQL),
    (jobs.monitoring_gaps, jobs.MONITORING_GAPS_SQL),
    (jobs.clean_history, jobs.CLEAN_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_matches_sql(job(spark, root), duck_for(root), sql)


def test_history_is_cleaned_in_one_shuffle(spark):
    """Readings are by far the largest table, so they move between tasks once, and only those of the pollutants in use."""
    readings = spark.read.parquet(data_dir("sf0.001") + "/reading_history.parquet")
    judged = coverage.judged_history(readings)
    plan = judged.where("pollutant = 'pm25'")._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert plan.index("Window ") < plan.index("Filter ")
