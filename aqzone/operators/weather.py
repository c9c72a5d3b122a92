"""Weather impact: long readings pivoted to station-time rows, PM2.5 fits and summaries.

Everything here aggregates in one pass with partial (map-side) aggregation:
the pivot shuffles on ``(station_name, measured_at)``, a key with many
values even for a station holding a large share of all rows, and the fits and
summaries are global aggregates whose shuffle carries one row per task.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqzone import settings
from aqzone.session import materialize


def wide_readings(readings: DataFrame, parameters=settings.ALLOWED_PARAMETERS) -> DataFrame:
    """One row per ``(station_name, measured_at)`` with the mean value of each parameter.

    Rows with a NULL station, time, pollutant or value add nothing; other
    pollutants add nothing; the column set is always ``parameters``.
    """
    usable = readings.where(
        F.col("station_name").isNotNull() & F.col("measured_at").isNotNull()
        & F.col("pollutant").isin(*parameters) & F.col("value").isNotNull()
    )
    # One mean per parameter instead of pivot(), which would shuffle a second time.
    return usable.groupBy("station_name", "measured_at").agg(
        *[F.avg(F.when(F.col("pollutant") == p, F.col("value"))).cast("double").alias(p) for p in parameters])


def ordered_wide(wide: DataFrame) -> DataFrame:
    """Wide rows in order of station and time, with their ``position`` from 0.

    Ranges of rows are sorted in parallel; a row's position is its place in its
    range plus the sizes of the ranges before, of which there are as many as
    shuffle partitions.
    """
    in_ranges = wide.repartitionByRange("station_name", "measured_at").sortWithinPartitions("station_name", "measured_at")
    # The id holds the number of the range above its 33 low bits and the place in the range below.
    rows = materialize(in_ranges.select(F.monotonically_increasing_id().alias("_id"), "*"))
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = sorted((r["part"], r["count"]) for r in rows.groupBy(part.alias("part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    offsets = wide.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "part long, before long")
    return rows.join(F.broadcast(offsets), part == F.col("part")).select(
        (place + F.col("before")).alias("position"), *(rows[c] for c in wide.columns))


def paired_series(wide: DataFrame, x_params=settings.PAIRED_PARAMETERS, y: str = "pm25") -> DataFrame:
    """Station-time pairs of each ``x_param`` and PM2.5 where both exist."""
    stacked = wide.select(
        "station_name", "measured_at", F.col(y).alias("pm25"),
        F.explode(F.array(*[F.struct(F.lit(p).alias("x_param"), F.col(p).alias("x")) for p in x_params])).alias("k"),
    )
    return stacked.where(F.col("k.x").isNotNull() & F.col("pm25").isNotNull()).select(
        F.col("k.x_param").alias("x_param"), "station_name", "measured_at", F.col("k.x").alias("x"), "pm25")


def _fit_aggs(p: str, y: str):
    return [
        F.regr_count(F.col(y), F.col(p)).alias(f"{p}__n"),
        F.regr_slope(F.col(y), F.col(p)).alias(f"{p}__slope"),
        F.regr_intercept(F.col(y), F.col(p)).alias(f"{p}__intercept"),
        F.min(F.when(F.col(y).isNotNull(), F.col(p))).alias(f"{p}__lo"),
        F.max(F.when(F.col(y).isNotNull(), F.col(p))).alias(f"{p}__hi"),
    ]


def pm25_weather_fit(wide: DataFrame, x_params=settings.FIT_PARAMETERS, y: str = "pm25") -> DataFrame:
    """Least-squares line of PM2.5 on each ``x_param`` over complete station-time pairs.

    One global aggregate over the wide rows, one output row per parameter.
    The line is NULL unless the pairs hold two distinct x values.
    """
    aggs = [a for p in x_params for a in _fit_aggs(p, y)]
    g = wide.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(p).alias("x_param"), F.col(f"{p}__n").cast("bigint").alias("n"),
            F.when(F.col(f"{p}__lo") < F.col(f"{p}__hi"), F.col(f"{p}__slope")).alias("slope"),
            F.when(F.col(f"{p}__lo") < F.col(f"{p}__hi"), F.col(f"{p}__intercept")).alias("intercept"),
        ) for p in x_params
    ]))
    return g.select(rows.alias("r")).select("r.*")


def fit_report(wide: DataFrame, x: str = "humidity", y: str = "pm25") -> DataFrame:
    """The PM2.5 line on one parameter as ``n, slope, intercept``.

    No row at all when no wide row has an ``x`` value or none has a ``y``
    value, since then the analysis cannot run.
    """
    g = wide.agg(*_fit_aggs(x, y), F.count(x).alias("_nx"), F.count(y).alias("_ny"))
    line = F.col(f"{x}__lo") < F.col(f"{x}__hi")
    return g.where((F.col("_nx") > 0) & (F.col("_ny") > 0)).select(
        F.col(f"{x}__n").cast("bigint").alias("n"),
        F.when(line, F.col(f"{x}__slope")).alias("slope"),
        F.when(line, F.col(f"{x}__intercept")).alias("intercept"),
    )


def weather_adjusted(wide: DataFrame, weather=settings.ADJUSTED_FOR, y: str = "pm25") -> DataFrame:
    """Monthly mean PM2.5 of each station, as measured and with the effect of the weather taken out.

    PM2.5 is fitted on the ``weather`` parameters with a level of its own for every station and
    month, and each month is moved to the overall mean weather. The fit needs only sums within
    stations and months, so rows are read once and one row of sums reaches the driver. Where the
    data don't determine the fit, the adjusted mean is NULL.
    """
    names = [y, *weather]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    months = materialize(
        wide.where(" AND ".join(f"{c} IS NOT NULL" for c in names))
        .groupBy("station_name", F.trunc(F.to_date("measured_at"), "month").alias("month"))
        .agg(F.count("*").alias("readings"), *(F.avg(c).alias(c) for c in names),
             *(F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs)))
    n = F.col("readings")
    total = months.agg(*((F.sum(n * F.col(c)) / F.sum(n)).alias(c) for c in names),
                       *(F.sum(n * F.col(f"`{a}*{b}`")).alias(f"{a}*{b}") for a, b in pairs),
                       *(F.sum(n * F.col(c) * F.col(c)).alias(f"size of {c}") for c in names)).first()
    slopes = _slopes([[total[f"{a}*{b}" if (a, b) in pairs else f"{b}*{a}"] for b in names] for a in names],
                     [total[f"size of {c}"] for c in names]) if total[y] is not None else None
    adjusted = F.lit(None).cast("double") if slopes is None else F.col(y) - sum(
        F.lit(b) * (F.col(c) - F.lit(total[c])) for b, c in zip(slopes, weather))
    return months.select("station_name", "month", "readings", F.col(y).alias(f"avg_{y}"), adjusted.alias(f"adjusted_{y}"))


def _slopes(products: list[list[float]], sizes: list[float]) -> list[float] | None:
    """Slopes of the first variable on the others from their centred products; None if not unique.

    A spread beyond rounding of the values (``sizes``: sums of their squares) counts as none.
    """
    s = np.array(products)
    spread = np.diag(s)[1:]
    if (spread <= 1e-20 * np.array(sizes)[1:]).any():
        return None
    scale = np.sqrt(spread)
    alike = s[1:, 1:] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < 1e-12:
        return None
    return (np.linalg.solve(alike, s[1:, 0] / scale) / scale).tolist()


def summary_stats(wide: DataFrame, columns=settings.SUMMARY_PARAMETERS) -> DataFrame:
    """Mean and maximum of each column over the wide rows' non-NULL values, one row per statistic."""
    g = wide.agg(*[a for c in columns for a in (F.avg(c).alias(f"{c}__mean"), F.max(c).alias(f"{c}__max"))])
    rows = F.explode(F.array(
        F.struct(F.lit("mean").alias("statistic"), *[F.col(f"{c}__mean").alias(c) for c in columns]),
        F.struct(F.lit("max").alias("statistic"), *[F.col(f"{c}__max").alias(c) for c in columns]),
    ))
    return g.select(rows.alias("r")).select("r.*")


def parameter_summary(wide: DataFrame, columns=settings.SUMMARY_PARAMETERS) -> DataFrame:
    """``name, n, mean, max`` of each column over the wide rows' non-NULL values."""
    g = wide.agg(*[a for c in columns for a in (
        F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.max(c).alias(f"{c}__max"))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"{c}__n").cast("bigint").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ]))
    return g.select(rows.alias("r")).select("r.*")


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..11; a uniform draw
# below entry k gives weight k, above all of them weight 12.
_POISSON1_CDF = [math.exp(-1.0) * sum(1.0 / math.factorial(j) for j in range(k + 1)) for k in range(12)]


def _poisson_weight(u):
    w = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        w = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w


def pm25_fit_band(pairs: DataFrame, fits: DataFrame, resamples: int = settings.BAND_RESAMPLES,
                  points: int = settings.BAND_GRID_POINTS, level: float = settings.BAND_LEVEL,
                  seed: int = settings.BAND_SEED, blocks: int = settings.BAND_BLOCKS) -> DataFrame:
    """Fitted line with a bootstrap percentile band on an even grid over the x range.

    Resampling with replacement is done as a Poisson bootstrap over blocks. Pairs
    are dealt to at most ``blocks`` blocks by a hash of their key and summed up
    there; every block then gets an independent Poisson(1) weight per replicate,
    drawn from a hash of block, replicate and ``seed``. Since blocks are random
    sets of pairs, the spread of the weighted sums is that of resampled pairs, to
    about ``sqrt(2 / blocks)`` of it, while the work no longer grows with pairs
    times replicates. Each replicate is refitted and evaluated on the grid;
    ``lower`` and ``upper`` are the percentiles of the refitted values at each grid
    point. Sums are centred on the full-data means for stability. Replicates whose
    x is constant are skipped.
    """
    f = fits.where(F.col("slope").isNotNull())
    stats = pairs.groupBy("x_param").agg(
        F.avg("x").alias("mx"), F.avg("pm25").alias("my"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    base = f.join(stats, on="x_param")
    dx, dy = F.col("x") - F.col("mx"), F.col("pm25") - F.col("my")
    summed = pairs.join(F.broadcast(base.select("x_param", "mx", "my")), on="x_param").groupBy(
        "x_param", F.pmod(F.xxhash64("station_name", "measured_at"), F.lit(blocks)).alias("block")).agg(
        F.count("*").alias("n"), F.sum(dx).alias("x"), F.sum(dy).alias("y"), F.sum(dx * dx).alias("xx"), F.sum(dx * dy).alias("xy"))
    reps = summed.select("*", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("rep"))
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "x_param", "block", "rep"), 11).cast("double") / F.lit(float(2 ** 53))
    w = F.col("w")
    sums = reps.withColumn("w", _poisson_weight(u).cast("double")).where(w > 0).groupBy("x_param", "rep").agg(
        *(F.sum(w * F.col(c)).alias(name) for c, name in (("n", "sw"), ("x", "sx"), ("y", "sy"), ("xx", "sxx"), ("xy", "sxy"))))
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw")
    refit = sums.where(sxx_c > 0).select(
        "x_param", "rep", (sxy_c / sxx_c).alias("b"),
        (F.col("sx") / F.col("sw")).alias("ax"), (F.col("sy") / F.col("sw")).alias("ay"))
    grid = base.select(
        "x_param", "slope", "intercept", "mx", "my",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda i: F.col("lo") + (F.col("hi") - F.col("lo")) * i / F.lit(float(points - 1)),
        )).alias("grid_pos", "x"),
    )
    # Refitted value at x: centred intercept plus slope times centred x.
    curves = refit.join(F.broadcast(grid), on="x_param").select(
        "x_param", "grid_pos", "x",
        (F.col("my") + F.col("ay") + F.col("b") * (F.col("x") - F.col("mx") - F.col("ax"))).alias("v"))
    tail = (100.0 - level) / 200.0
    band = curves.groupBy("x_param", "grid_pos").agg(
        F.percentile(F.col("v"), F.array(F.lit(tail), F.lit(1.0 - tail))).alias("q"))
    return grid.join(band, on=["x_param", "grid_pos"]).select(
        "x_param", F.col("grid_pos").cast("int").alias("grid_pos"), "x",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
        F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"))
