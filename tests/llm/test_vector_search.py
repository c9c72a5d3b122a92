"""Nearest neighbours against a comparison of every pair. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqzone.llm import vector_search
from aqzone.llm.vector_search import nearest_neighbours, rotate

SCHEMA = "vec_id long, embedding array<float>, query string"


def brute(rows, k):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if i is not None and v
              and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for q, a in usable:
        if q % 5:
            continue
        near = {}
        for i, b in usable:
            if i != q and len(a) == len(b):
                d = float(np.sqrt(((a - b) ** 2).sum()))
                near[i] = min(d, near.get(i, math.inf))
        best = sorted((d, i) for i, d in near.items())
        have = out.setdefault(q, {})
        for d, i in best:
            have[i] = min(d, have.get(i, math.inf))
    return {(q, r): (i, d) for q, near in out.items()
            for r, (d, i) in enumerate(sorted((d, i) for i, d in near.items())[:k], 1)}


def found(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA)
    return {(r["query"], r["rank"]): (r["neighbour"], r["distance"])
            for r in nearest_neighbours(df, F.col("vec_id") % 5 == 0, **options).collect()}


def same(got, want):
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(math.isclose(got[k][1], want[k][1], rel_tol=1e-12, abs_tol=1e-15) for k in want)


def test_every_bucket_gives_the_exact_result_also_for_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=12).tolist(), "x") for i in range(80)]
    rows += [(100 + i, rows[3][1], None) for i in range(30)]  # copies of one vector
    rows += [(200, None, ""), (205, [], ""), (210, [0.0] * 12, ""), (215, [None] * 12, ""), (220, [math.nan] * 12, ""),
             (225, [math.inf] + [1.0] * 11, ""), (None, [1.0] * 12, ""), (230, [1.0, 2.0], ""), (231, [2.0, 1.0], ""),
             (5, rows[5][1], "x"), (10, rng.normal(size=12).tolist(), "x"), (235, [7.0], "")]
    same(found(spark, rows, k=10, recall=1.0, sample=1000), brute(rows, 10))


def test_chunks_of_a_bucket_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=8)
    rows = [(i, (base + rng.normal(size=8) * 0.01).tolist(), "x") for i in range(120)]  # all in one bucket
    monkeypatch.setattr(vector_search, "CHUNK_VECTORS", 17)
    monkeypatch.setattr(vector_search, "CHUNK_QUERIES", 5)
    same(found(spark, rows, k=4, recall=1.0), brute(rows, 4))


def test_empty_and_too_few(spark):
    assert found(spark, []) == {}
    assert found(spark, [(5, [1.0, 0.0], "")]) == {}
    assert found(spark, [(5, [1.0, 0.0], ""), (6, [0.0, 1.0], "")]) == {(5, 1): (6, math.sqrt(2))}


def test_recall_on_vectors_without_structure(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), "") for i, v in enumerate(rng.normal(size=(3000, 32)))]
    want, got = brute(rows, 10), found(spark, rows)
    hits = {(q, i) for (q, _), (i, _) in want.items()} & {(q, i) for (q, _), (i, _) in got.items()}
    assert len(hits) >= 0.9 * len(want)


@pytest.mark.parametrize("dims", [1, 5, 64])
def test_rotations_keep_lengths_and_angles(dims):
    x = np.random.default_rng(4).normal(size=(20, dims))
    turned = rotate(x, 1)
    assert np.allclose(turned @ turned.T, x @ x.T)
