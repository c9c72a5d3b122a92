"""Zone means, risk levels, labels and classes on a hand-worked case."""

from __future__ import annotations

import datetime as dt

import pytest

from aqzone.functions.columns import fixed_decimals, parse_utc
from aqzone.operators import weather as wx
from aqzone.operators import zones as zn
from aqzone.plans import maps

from test_geometry import wards_df

T1 = dt.datetime(2026, 1, 1, 0, 0)
T2 = dt.datetime(2026, 1, 2, 0, 0)

# (station, lon, lat, time, {parameter: values}); st1's first PM2.5 reading was stored twice.
STATIONS = [
    ("st1", 3.0, 3.0, T1, {"pm25": [50.0, 50.0], "no2": [20.0], "temperature": [30.0], "humidity": [60.0],
                            "wind_speed": [2.0]}),
    ("st1", 3.0, 3.0, T2, {"pm25": [80.0], "temperature": [28.0], "humidity": [80.0], "wind_speed": [4.0]}),
    ("st2", 11.0, 1.0, T1, {"pm25": [90.0], "no2": [40.0], "temperature": [26.0], "humidity": [70.0],
                             "wind_speed": [0.0]}),
    ("st3", 1.0, 12.0, T1, {"pm25": [30.0], "humidity": [50.0]}),
    ("st4", 8.5, 4.5, T1, {"wind_speed": [3.0]}),
    ("st5", 4.0, 2.0, T1, {"pm25": [500.0]}),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = []
    for name, lon, lat, t, params in STATIONS:
        for p, vals in params.items():
            for v in vals:
                rows.append((len(rows) + 1, name, p, v, "u", t, lon, lat))
    return spark.createDataFrame(rows, "reading_id BIGINT, station_name STRING, pollutant STRING, value DOUBLE, "
                                       "unit STRING, measured_at TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE")


def test_risk_layer(spark, readings):
    wards = wards_df(spark)
    sums = maps.zone_sums_from(readings, wards)
    layer = {r.ward_id: r for r in maps.risk_layer_from(sums, wards).collect()}
    assert len(layer) == 7
    a = layer[1]
    assert (a.avg_pm25, a.avg_wind, a.risk_score) == (60.0, 3.0, 100.0)
    assert (a.level, a.risk_label, a.pm25_label, a.wind_label) == ("Moderate", "Moderate (100.0%)",
                                                                   "60.0 µg/m³", "3.0 m/s")
    assert layer[2].risk_label == "Moderate (100.0%)"
    b = layer[3]
    assert (b.level, b.risk_label, b.wind_label, b.risk_class) == ("High", "High (150.0%)", "No Data", 5)
    c = layer[4]
    assert (c.level, c.risk_label, c.wind_label, c.risk_class) == ("Low", "Low (50.0%)", "No Data", 0)
    d = layer[5]
    assert d.risk_score is None and d.level == "Low" and d.risk_label == "Low (N/A)"
    assert d.pm25_label == "N/A" and d.wind_label == "3.0 m/s" and d.risk_class is None
    e = layer[6]
    assert e.level is None and e.risk_label == "Unknown (No Sensors)" and e.pm25_label == "N/A"
    assert e.wind_label == "No Data" and e.action == "Monitor installation recommended." and e.risk_class is None
    assert layer[1].risk_class == 3
    assert layer[7].risk_label == "Unknown (No Sensors)"


def test_pollution_layer(spark, readings):
    wards = wards_df(spark)
    sums = maps.zone_sums_from(readings, wards)
    means = {r.zone_name: r.avg_value for r in zn.zone_mean(sums).collect()}
    assert means == {"Zone A": 60.0, "Zone B": 90.0, "Zone C": 30.0}
    layer = {r.ward_id: r for r in maps.pollution_layer_from(sums, wards).collect()}
    assert layer[1].current_pm25 == "60.00 µg/m³" and layer[5].current_pm25 == "No Data"
    assert layer[3].pm25_class == 5 and layer[4].pm25_class == 0 and layer[5].pm25_class is None


def test_equal_values_take_the_middle_class(spark):
    values = spark.createDataFrame([("m", "a", 7.0), ("m", "b", 7.0), ("m", "c", None)],
                                   "measure STRING, zone_name STRING, value DOUBLE")
    got = {r.zone_name: r["class"] for r in zn.value_classes(values).collect()}
    assert got == {"a": 3, "b": 3, "c": None}


def test_inner_edges_take_the_upper_class(spark):
    values = spark.createDataFrame([("m", str(i), float(i)) for i in range(7)],
                                   "measure STRING, zone_name STRING, value DOUBLE")
    got = {r.zone_name: r["class"] for r in zn.value_classes(values).collect()}
    assert got == {"0": 0, "1": 1, "2": 2, "3": 3, "4": 4, "5": 5, "6": 5}


def test_thresholds_are_strict_and_nan_is_low(spark):
    means = spark.createDataFrame(
        [("a", 60.0, None), ("b", 30.0, 0.0), ("c", 60.000001, 1.0), ("d", float("nan"), None), ("e", None, 2.0)],
        "zone_name STRING, avg_pm25 DOUBLE, avg_wind DOUBLE")
    got = {r.zone_name: r for r in zn.zone_risk_levels(means).collect()}
    assert got["a"].level == "Moderate" and got["b"].level == "Low" and got["c"].level == "High"
    assert got["d"].level == "Low" and got["d"].risk_score is None
    assert got["e"].level == "Low" and got["b"].wind_value is None and got["c"].wind_value == 1.0


def test_decimal_labels_round_the_binary_value(spark):
    df = spark.createDataFrame([(0.25,), (45.25,), (2.675,), (-999.0,), (1234567.891,)], "x DOUBLE")
    got = [r[0] for r in df.select(fixed_decimals(df.x, 1)).collect()]
    assert got == ["0.2", "45.2", "2.7", "-999.0", "1234567.9"]
    assert df.select(fixed_decimals(df.x, 2)).collect()[2][0] == "2.67"


def test_utc_text_ignores_zone_designators(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2024-01-01T05:30:00Z",), ("2024-01-01T05:30:00.000Z",),
                                    ("2024-01-01T05:30:00",), ("garbage",), (None,)], "t STRING")
        got = [r[0] for r in df.select(parse_utc(df.t)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[:3] == [dt.datetime(2024, 1, 1, 5, 30)] * 3 and got[3:] == [None, None]


def test_weather_summary_and_fits(spark, readings):
    wide = wx.wide_readings(readings)
    assert wide.count() == 6
    s = {r.statistic: r for r in wx.summary_stats(wide).collect()}
    assert (s["mean"].pm25, s["max"].pm25) == (150.0, 500.0)
    assert (s["mean"].no2, s["max"].no2) == (30.0, 40.0)
    assert (s["mean"].temperature, s["max"].temperature) == (28.0, 30.0)
    assert (s["mean"].wind_speed, s["max"].wind_speed) == (2.25, 4.0)
    fits = {r.x_param: r for r in wx.pm25_weather_fit(wide).collect()}
    assert fits["humidity"].n == 4
    assert fits["humidity"].slope == pytest.approx(1.9) and fits["humidity"].intercept == pytest.approx(-61.0)
    assert fits["temperature"].n == 3
    assert fits["temperature"].slope == pytest.approx(-10.0)
    assert fits["temperature"].intercept == pytest.approx(353.333333, abs=1e-5)


def test_constant_x_gives_no_line(spark):
    wide = spark.createDataFrame([("s", T1, 1.0, 5.0), ("s", T2, 2.0, 5.0)],
                                 "station_name STRING, measured_at TIMESTAMP_NTZ, pm25 DOUBLE, humidity DOUBLE")
    r = wx.fit_report(wide, "humidity").collect()[0]
    assert (r.n, r.slope, r.intercept) == (2, None, None)
    empty = wide.where("pm25 > 100")
    assert wx.fit_report(empty, "humidity").count() == 0
