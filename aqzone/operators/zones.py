"""Per-zone pollution means, health risk, colour classes and ward map layers.

Zone means are computed without shipping readings through the spatial join:
readings are first reduced to sums and counts per position and pollutant
(partial aggregation, so a station holding a large share of all rows costs
no skew), the distinct positions are located in wards, and the small
per-position table is joined to the position-to-ward table and summed per
zone name. A reading counts once per containing ward, as in
``readings_in_wards``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqzone import settings
from aqzone.functions.columns import fixed_decimals, is_json, risk_meta, risk_score, wind_value
from aqzone.operators.spatial import BAND_DEG, locate_positions
from aqzone.session import broadcast_if_small, materialize


def position_sums(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum and count of values, and row count, per position and pollutant."""
    return (
        readings.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("lon", "lat", "pollutant", *by)
        .agg(F.sum("value").alias("s"), F.count("value").alias("n"), F.count(F.lit(1)).alias("rows"))
    )


def add_sums(*sums: DataFrame) -> DataFrame:
    """Tables of ``zone_pollutant_sums`` added up."""
    columns = ["zone_name", "pollutant", "s", "n", "rows"]
    return reduce(DataFrame.unionByName, (x.select(*columns) for x in sums)).groupBy("zone_name", "pollutant").agg(
        *(F.sum(c).alias(c) for c in columns[2:]))


def zone_pollutant_sums(readings: DataFrame, zones: DataFrame, band_deg: float = BAND_DEG,
                        by: tuple[str, ...] = ()) -> DataFrame:
    """``zone_name, pollutant, s, n, rows`` over all readings inside the zone's wards, split further ``by`` columns."""
    per_pos = materialize(position_sums(readings, by))
    located = locate_positions(per_pos.select("lon", "lat").distinct(), zones, band_deg)
    located = broadcast_if_small(materialize(located))
    return (
        per_pos.join(located, on=["lon", "lat"], how="inner")
        .groupBy("zone_name", "pollutant", *by)
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    )


def _mean(s, n):
    return F.when(n > 0, s / n)


def zone_mean(sums: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Mean of one pollutant per zone; zones without that pollutant are absent."""
    return sums.where(F.col("pollutant") == pollutant).select(
        "zone_name", _mean(F.col("s"), F.col("n")).alias("avg_value"))


def zone_daily_mean(readings: DataFrame, zones: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Mean and number of a pollutant's values per zone and day; days without a reading are absent.

    Readings are summed up per position and day before they meet the wards.
    """
    daily = materialize(
        readings.where((F.col("pollutant") == pollutant) & F.col("measured_at").isNotNull()
                       & F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("lon", "lat", F.to_date("measured_at").alias("measured_date"))
        .agg(F.sum("value").alias("s"), F.count("value").alias("n")))
    located = broadcast_if_small(materialize(locate_positions(daily.select("lon", "lat").distinct(), zones)))
    return daily.join(located, on=["lon", "lat"]).groupBy("zone_name", "measured_date").agg(
        _mean(F.sum("s"), F.sum("n")).alias("avg_pm25"), F.sum("n").alias("reading_count"))


def next_day_forecast(daily: DataFrame, days: int = settings.FORECAST_DAYS) -> DataFrame:
    """Expected PM2.5 and risk level of every zone for each measured day after its first, and for the coming day.

    The forecast is the mean of the zone's last ``days`` measured days before it: long enough to even
    out single days, short enough to follow the season. The coming day follows the last measured day of any zone.
    """
    measured = materialize(daily.where("avg_pm25 IS NOT NULL").select(
        "zone_name", F.col("measured_date").alias("forecast_date"), F.col("avg_pm25").alias("actual_pm25")))
    last = measured.agg(F.date_add(F.max("forecast_date"), 1)).first()[0]
    coming = measured.select("zone_name").distinct().select(
        "zone_name", F.lit(last).cast("date").alias("forecast_date"), F.lit(None).cast("double").alias("actual_pm25"))
    before = Window.partitionBy("zone_name").orderBy("forecast_date").rowsBetween(-days, -1)
    return (measured.unionByName(coming).withColumn("expected_pm25", F.avg("actual_pm25").over(before))
            .where("expected_pm25 IS NOT NULL").select(
                "zone_name", "forecast_date", "expected_pm25",
                risk_meta(risk_score(F.col("expected_pm25")))["level"].alias("level"), "actual_pm25"))


def limit_days(daily: DataFrame, limit: float = settings.PM25_DAILY_LIMIT) -> DataFrame:
    """Per zone: measured days, days over the limit, the longest spell of them, and the worst day.

    Means are compared after rounding to six decimals. Days without a mean are not
    measured and end a spell.
    """
    mean = F.round("avg_pm25", 6)
    days = daily.where(F.col("avg_pm25").isNotNull()).select(
        "zone_name", "measured_date", mean.alias("mean"), (mean > limit).alias("over"))
    # Days of one spell have the same distance to their place among all days over the limit.
    place = F.row_number().over(Window.partitionBy("zone_name").orderBy("measured_date"))
    spells = days.where("over").select("zone_name", F.date_sub("measured_date", place).alias("spell")).groupBy(
        "zone_name", "spell").count().groupBy("zone_name").agg(F.max("count").alias("longest"))
    worst = F.min_by(F.struct("measured_date", "mean"), F.struct(-F.col("mean"), F.col("measured_date")))
    zones = days.groupBy("zone_name").agg(
        F.count("*").alias("days_measured"), F.count_if("over").alias("days_over"), worst.alias("worst"))
    same = zones["zone_name"].eqNullSafe(spells["zone_name"])
    return zones.join(spells, same, "left").select(
        zones["zone_name"], "days_measured", "days_over", F.coalesce("longest", F.lit(0)).alias("longest_spell"),
        F.col("worst.measured_date").alias("worst_date"), F.col("worst.mean").alias("worst_pm25"))


def zone_conditional_means(sums: DataFrame, by: tuple[str, ...] = ("zone_name",)) -> DataFrame:
    """Mean PM2.5 and wind speed per zone with any reading, NULL where absent."""
    def part(p, c):
        return F.sum(F.when(F.col("pollutant") == p, F.col(c)))

    g = sums.groupBy(*by).agg(
        part("pm25", "s").alias("s25"), part("pm25", "n").alias("n25"),
        part("wind_speed", "s").alias("sw"), part("wind_speed", "n").alias("nw"),
    )
    return g.select(
        *by,
        _mean(F.col("s25"), F.col("n25")).alias("avg_pm25"),
        _mean(F.col("sw"), F.col("nw")).alias("avg_wind"),
    )


def zone_risk_levels(means: DataFrame, limit: float = settings.PM25_DAILY_LIMIT) -> DataFrame:
    """Risk score (percent of the daily limit), level, colour and advice per zone."""
    scored = means.withColumn("risk_score", risk_score(F.col("avg_pm25"), limit))
    meta = risk_meta(F.col("risk_score"))
    return scored.select(
        "zone_name", "avg_pm25", "avg_wind", "risk_score",
        meta.getField("level").alias("level"), meta.getField("color").alias("color"),
        meta.getField("advice").alias("advice"),
        wind_value(F.col("avg_wind")).alias("wind_value"),
    )


def value_classes(values: DataFrame, bins: int = settings.COLOUR_CLASSES) -> DataFrame:
    """Equal-width classes 0..bins-1 of ``value`` per ``measure`` between its least and greatest value.

    The top edge is inclusive, an inner edge belongs to the upper class, equal
    bounds are widened by 0.5 each way, and a NULL value has no class. Input and
    output are zone tables, whose size is bounded by the number of zones.
    """
    by_measure = Window.partitionBy("measure")
    lo, hi = F.min("value").over(by_measure), F.max("value").over(by_measure)
    bounded = values.select(
        "measure", "zone_name", "value",
        F.when(lo == hi, lo - 0.5).otherwise(lo).alias("lo"),
        F.when(lo == hi, hi + 0.5).otherwise(hi).alias("hi"),
    )
    k = F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return bounded.select(
        "measure", "zone_name", "value",
        F.when(F.col("value").isNotNull(), F.least(k, F.lit(bins - 1))).cast("int").alias("class"),
    )


def zone_value_classes(pm25_means: DataFrame, risk: DataFrame, bins: int = settings.COLOUR_CLASSES) -> DataFrame:
    """Colour classes of the PM2.5 map (``avg_pm25``) and of the risk map (``risk_score``)."""
    values = pm25_means.select(F.lit("avg_pm25").alias("measure"), "zone_name",
                               F.col("avg_value").alias("value")).unionByName(
        risk.select(F.lit("risk_score").alias("measure"), "zone_name", F.col("risk_score").alias("value")))
    return value_classes(values, bins)


def pollution_layer(wards: DataFrame, pm25_means: DataFrame, bins: int = settings.COLOUR_CLASSES) -> DataFrame:
    """Every ward with its zone's mean PM2.5, a display label and a colour class."""
    classes = value_classes(
        pm25_means.select(F.lit("avg_pm25").alias("measure"), "zone_name", F.col("avg_value").alias("value")),
        bins,
    ).select("zone_name", F.col("value").alias("avg_value"), F.col("class").alias("pm25_class"))
    joined = wards.join(classes, on="zone_name", how="left")
    label = F.when(
        F.col("avg_value").isNotNull(),
        F.concat(fixed_decimals(F.col("avg_value"), 2), F.lit(settings.PM25_UNIT_SUFFIX)),
    ).otherwise(F.lit(settings.NO_DATA_LABEL))
    return joined.select(
        "ward_id", "ward_name", "zone_name", "avg_value", label.alias("current_pm25"), "pm25_class")


def risk_layer(wards: DataFrame, risk: DataFrame, bins: int = settings.COLOUR_CLASSES) -> DataFrame:
    """Every ward with its zone's risk score, level, labels, advice and colour class."""
    classes = value_classes(
        risk.select(F.lit("risk_score").alias("measure"), "zone_name", F.col("risk_score").alias("value")), bins,
    ).select("zone_name", F.col("class").alias("risk_class"))
    r = risk.select("zone_name", "avg_pm25", "avg_wind", "risk_score", "level", "advice",
                    F.lit(True).alias("_matched"))
    joined = wards.join(r, on="zone_name", how="left").join(classes, on="zone_name", how="left")
    matched = F.col("_matched").isNotNull()
    risk_label = F.when(~matched, F.lit(settings.UNKNOWN_RISK_LABEL)).when(
        F.col("risk_score").isNull(), F.concat(F.col("level"), F.lit(f" ({settings.NO_VALUE_LABEL})"))
    ).otherwise(F.concat(F.col("level"), F.lit(" ("), fixed_decimals(F.col("risk_score"), 1), F.lit("%)")))
    pm25_label = F.when(
        F.col("avg_pm25").isNotNull(),
        F.concat(fixed_decimals(F.col("avg_pm25"), 1), F.lit(settings.PM25_UNIT_SUFFIX)),
    ).otherwise(F.lit(settings.NO_VALUE_LABEL))
    wind = wind_value(F.col("avg_wind"))
    wind_label = F.when(wind.isNotNull(), F.concat(fixed_decimals(wind, 1), F.lit(settings.WIND_UNIT_SUFFIX))) \
        .otherwise(F.lit(settings.NO_DATA_LABEL))
    action = F.when(matched, F.col("advice")).otherwise(F.lit(settings.NO_SENSOR_ACTION))
    return joined.select(
        "ward_id", "zone_name", "avg_pm25", "avg_wind", "risk_score", "level",
        risk_label.alias("risk_label"), pm25_label.alias("pm25_label"), wind_label.alias("wind_label"),
        action.alias("action"), "risk_class",
    )


def _feature_base(wards: DataFrame) -> DataFrame:
    # Rewritten on one line, since features are stored one per line; a missing
    # or unparsable geometry becomes JSON null.
    geom = F.coalesce(F.when(is_json(F.col("geometry")), F.get_json_object("geometry", "$")), F.lit("null"))
    return wards.select("ward_id", "zone_no", geom.alias("geom"))


def _feature(props):
    return F.concat(F.lit('{"type":"Feature","geometry":'), F.col("geom"),
                    F.lit(',"properties":'), F.to_json(props), F.lit("}"))


def pollution_features(wards: DataFrame, pollution: DataFrame) -> DataFrame:
    """One GeoJSON Feature per ward of the PM2.5 layer."""
    return pollution.join(_feature_base(wards), on="ward_id").select(
        F.lit("pollution").alias("layer"), "ward_id",
        _feature(F.create_map(F.lit("Zone Name"), F.col("zone_name"), F.lit("Zone_No"), F.col("zone_no"),
                              F.lit("current_pm25"), F.col("current_pm25"))).alias("feature"))


def risk_features(wards: DataFrame, risk: DataFrame) -> DataFrame:
    """One GeoJSON Feature per ward of the risk layer."""
    return risk.join(_feature_base(wards), on="ward_id").select(
        F.lit("risk").alias("layer"), "ward_id",
        _feature(F.create_map(F.lit("Zone Name"), F.col("zone_name"), F.lit("Zone_No"), F.col("zone_no"),
                              F.lit("Risk"), F.col("risk_label"), F.lit("PM25"), F.col("pm25_label"),
                              F.lit("Wind"), F.col("wind_label"), F.lit("Action"), F.col("action"))).alias("feature"))


def zone_features(wards: DataFrame, pollution: DataFrame, risk: DataFrame) -> DataFrame:
    """Features of both layers: ``layer, ward_id, feature``."""
    return pollution_features(wards, pollution).unionByName(risk_features(wards, risk))
