"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqzone import settings


def parse_utc(text: Column) -> Column:
    """ISO-8601 text to a wall-clock ``TIMESTAMP_NTZ``.

    A trailing zone designator (``Z`` or an offset) and fractional zeros are
    ignored, not applied, so the session time zone never shifts the result.
    Unreadable text gives NULL.
    """
    return text.try_cast("TIMESTAMP_NTZ")


def is_json(text: Column) -> Column:
    """Whether ``text`` is one complete JSON document; false for NULL.

    Spark's JSON functions stop reading at the end of the first value and accept
    single quotes and NaN. Here the text must be the only element of an array
    and the only value of an object, which leaves no room for anything after it.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    value = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(element) == 1) & (F.size(value) == 1), F.lit(False))


def fixed_decimals(x: Column, decimals: int) -> Column:
    """``x`` as text with a fixed number of decimals and no grouping.

    Rounds the exact binary value half to even, as Python's ``format(x, '.2f')``
    does: 2.675 gives ``2.67`` and 0.25 gives ``0.2``.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", x, F.lit(pattern))


def nan_to_null(x: Column) -> Column:
    """NULL for NaN; Spark orders NaN above every number, so ``NaN > 100`` is true."""
    return F.when(~F.isnan(x), x)


def risk_score(avg_pm25: Column, limit: float = settings.PM25_DAILY_LIMIT) -> Column:
    """Mean PM2.5 as a percent of the daily limit, not capped."""
    return nan_to_null(avg_pm25) / F.lit(float(limit)) * F.lit(100.0)


def risk_meta(score: Column, bands=settings.RISK_BANDS, low=settings.LOW_RISK) -> Column:
    """Level, colour and advice of a score as a struct; NULL scores are ``Low``."""
    def pick(i: int) -> Column:
        out = F.lit(low[i])
        for bound, *meta in reversed(bands):
            out = F.when(score > F.lit(bound), F.lit(meta[i])).otherwise(out)
        return out

    return F.struct(pick(0).alias("level"), pick(1).alias("color"), pick(2).alias("advice"))


def wind_value(avg_wind: Column) -> Column:
    """Mean wind speed with 0 treated as missing (a calm reading is shown as no data)."""
    return F.when(avg_wind != F.lit(0.0), avg_wind)


def web_mercator_px(lon: Column, lat: Column, zoom: int = settings.MARKER_ZOOM,
                    tile: int = settings.TILE_SIZE_PX) -> tuple[Column, Column]:
    """Global pixel position of a WGS84 point on a web map at ``zoom``."""
    world = float(tile * (2 ** zoom))
    r = F.radians(lat)
    px = (lon + F.lit(180.0)) / F.lit(360.0) * F.lit(world)
    py = (F.lit(1.0) - F.log(F.tan(r) + F.lit(1.0) / F.cos(r)) / F.lit(math.pi)) / F.lit(2.0) * F.lit(world)
    return px, py
