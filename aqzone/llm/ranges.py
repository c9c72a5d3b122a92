"""Split a table into ranges of a number column at sampled quantiles."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 4096


def _constant(value: list, kind: str) -> Column:
    """A constant array; long ones are built much faster from text than number by number."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def quantiles(values: DataFrame, name: str, ranges: int) -> list[int]:
    """Sorted lower bounds of ranges 1 to ``ranges`` - 1 that hold about equal shares of ``values``.

    A value that fills more than one range is returned once, and its successor after
    it, so that it gets a range of its own.
    """
    if ranges < 2:
        return []
    shares = _constant([i / ranges for i in range(1, ranges)], "array<double>")
    found = values.agg(F.percentile_approx(name, shares, 50 * ranges)).first()[0]
    bounds = set()
    for before, bound in zip([None, *(found or [])], found or []):
        bounds.add(bound + 1 if bound == before and bound < (1 << 63) - 1 else bound)
    return sorted(bounds)


def range_of(value: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` at or below ``value``, found among every n-th bound first and then between two."""
    step = max(1, int(len(bounds) ** 0.5))
    blocks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    if not blocks:
        return F.lit(0)
    reached = lambda numbers: F.size(F.filter(numbers, lambda b: b <= value))
    block = reached(_constant([b[0] for b in blocks], "array<long>"))
    return F.when(block == 0, 0).otherwise(
        (block - 1) * step + reached(F.get(_constant(blocks, "array<array<long>>"), block - 1)))
