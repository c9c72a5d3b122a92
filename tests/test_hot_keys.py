"""Zone sums when one station holds most readings: exact results and map-side aggregation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from aqzone.operators import zones as zn
from aqzone.plans import maps

from test_geometry import POINTS, WARDS, wards_df

HOT = (3.0, 3.0)          # inside ward 1 only
ZONE_OF = {wid: zone for wid, zone, _ in WARDS}
WARDS_OF = {p: ws for p, ws in POINTS}


def made_up_readings(seed: int = 3):
    """Invented readings: the hot station holds over a third of the rows; odd rows included."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(4000):
        rows.append((HOT, "pm25", float(rnd.randint(1, 300))))
    for _ in range(3000):
        p, _ = POINTS[rnd.randrange(len(POINTS))]
        rows.append((p, rnd.choice(["pm25", "wind_speed"]), float(rnd.randint(0, 50))))
    rows += [(HOT, "pm25", None), ((None, None), "pm25", 10.0), ((3.0, None), "pm25", 10.0)]
    return [(i + 1, "st", pol, v, "u", None, lon, lat) for i, ((lon, lat), pol, v) in enumerate(rows)]


def brute_force_means(rows, pollutant):
    """Mean per zone over (reading, containing ward) pairs, as the ward join counts them."""
    s, n = defaultdict(float), defaultdict(int)
    for _, _, pol, v, _, _, lon, lat in rows:
        if pol != pollutant or v is None or lon is None or lat is None:
            continue
        for w in WARDS_OF[(lon, lat)]:
            s[ZONE_OF[w]] += v
            n[ZONE_OF[w]] += 1
    return {z: s[z] / n[z] for z in n}


@pytest.fixture(scope="module")
def hot_readings(spark):
    rows = made_up_readings()
    df = spark.createDataFrame(rows, "reading_id BIGINT, station_name STRING, pollutant STRING, value DOUBLE, "
                                     "unit STRING, measured_at TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE")
    return rows, df


@pytest.mark.parametrize("pollutant", ["pm25", "wind_speed"])
def test_zone_means_with_a_hot_station(spark, hot_readings, pollutant):
    rows, df = hot_readings
    sums = maps.zone_sums_from(df.repartition(8), wards_df(spark))
    got = {r.zone_name: r.avg_value for r in zn.zone_mean(sums, pollutant).collect()}
    want = brute_force_means(rows, pollutant)
    assert got.keys() == want.keys()
    for z in want:
        assert got[z] == pytest.approx(want[z], rel=1e-12)


def test_readings_are_summed_per_task_before_the_shuffle(spark, hot_readings):
    _, df = hot_readings
    plan = zn.position_sums(df)._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_sum(value")
    assert partial > plan.rindex("Exchange hashpartitioning(lon"), plan


def test_zone_means_without_broadcast_joins(spark, hot_readings, monkeypatch):
    """Past the broadcast size limit the joins are shuffled; the means do not change."""
    from aqzone.operators import spatial
    from aqzone.sources import boundaries

    rows, df = hot_readings
    monkeypatch.setattr(spatial, "broadcast_if_small", lambda d, limit=0: d)
    monkeypatch.setattr(zn, "broadcast_if_small", lambda d, limit=0: d)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sums = zn.zone_pollutant_sums(df, boundaries.scan_zones(wards_df(spark)))
        assert "BroadcastHashJoin" not in sums._jdf.queryExecution().executedPlan().toString()
        got = {r.zone_name: r.avg_value for r in zn.zone_mean(sums, "pm25").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    want = brute_force_means(rows, "pm25")
    assert got.keys() == want.keys()
    for z in want:
        assert got[z] == pytest.approx(want[z], rel=1e-12)
