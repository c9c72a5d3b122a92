"""Nearest neighbours of vectors by cross-polytope hashing, with an exact rerank.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) turns each
unit vector, and the nearest signed axis is its bucket. Several such tables are kept. A
query looks into the buckets of its nearest axes in every table, and all vectors found
there are compared exactly.

How many buckets a query needs depends on the data, so it is measured: for a bounded
sample of queries the true neighbours among all vectors are found first, and every query
then looks into as many buckets as ``recall`` of those neighbours needed. Buckets are cut
into chunks of bounded size, so no bucket becomes the work of one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.rows import column
from aqzone.session import broadcast_if_small, ship_package

TABLES = 2
RECALL = 0.96
SAMPLE_QUERIES = 256
SEED = 20
# Most vectors and most queries that one task compares with each other.
CHUNK_VECTORS = 32_768
CHUNK_QUERIES = 8_192
# Distances held at a time by a worker.
BLOCK = 1 << 21

_BUCKET = ["dims", "table", "bucket"]


def rotate(unit: np.ndarray, table: int, seed: int = SEED) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows; their length grows to a power of two."""
    n, dims = unit.shape
    size = 1 << max(0, dims - 1).bit_length()
    x = np.zeros((n, size))
    x[:, :dims] = unit
    signs = np.random.default_rng([seed, table, dims]).choice([-1.0, 1.0], (3, size))
    for s in signs:
        x *= s
        half = 1
        while half < size:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
        x /= np.sqrt(size)
    return x


def axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each row is to every signed axis of a table: positive axes first, then negative ones."""
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    turned = rotate(scaled / np.linalg.norm(scaled, axis=1, keepdims=True), table)
    return np.concatenate([turned, -turned], axis=1)


def _matrices(batch: pa.RecordBatch, vector: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors (double precision) of the batch, for each length of vectors."""
    lists = batch[vector]
    lengths = np.asarray(lists.value_lengths())
    for dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == dims)
        values = np.asarray(lists.take(pa.array(rows)).flatten(), np.float64)
        yield rows, values.reshape(len(rows), dims)


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    v = column(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(column(key).alias("key"), v.alias("vector")).where(
        F.col("key").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _in_buckets(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """``rows`` once for each of the ``probes`` nearest buckets in every table."""
    names = [*_BUCKET, "key", "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A query is repeated for each of its buckets, so blocks are small.
            for at in range(0, batch.num_rows, 4096):
                block = batch.slice(at, 4096)
                for rows, matrix in _matrices(block, "vector"):
                    for table in range(tables):
                        near = axes(matrix, table)
                        count = min(probes, near.shape[1])
                        best = (near.argmax(axis=1)[:, None] if count == 1
                                else np.argsort(-near, axis=1, kind="stable")[:, :count])
                        taken = block.take(pa.array(np.repeat(rows, count)))
                        size = taken.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(size, matrix.shape[1], np.int32)), pa.array(np.full(size, table, np.int32)),
                             pa.array(best.ravel().astype(np.int32)), taken["key"], taken["vector"]], names)

    schema = T.StructType([*(T.StructField(n, T.IntegerType()) for n in _BUCKET), *rows.schema.fields])
    return rows.mapInArrow(run, schema)


def _nearest(q_key: np.ndarray, q: np.ndarray, x_key: np.ndarray, x: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``x`` for each row of ``q``, without those of its own key: places and distances.

    Products of matrices preselect; distances are those of the plain formula. Equal
    distances go to the smaller key.
    """
    found = []
    x_norm = np.einsum("ij,ij->i", x, x)
    step = max(1, BLOCK // max(1, len(x)))
    for at in range(0, len(q), step):
        part = q[at:at + step]
        norm = np.einsum("ij,ij->i", part, part)[:, None]
        rough = norm + x_norm - 2 * (part @ x.T)
        rough[q_key[at:at + step, None] == x_key] = np.inf
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1:k] if k < len(x) else np.full((len(part), 1), np.inf)
        # The products are off by a few rounding errors of the squared lengths.
        slack = 1e-12 * (norm + x_norm.max())
        i, j = np.nonzero((rough <= limit + slack) & (rough < np.inf))
        distance = np.concatenate([np.sqrt(((part[i[b:b + 65536]] - x[j[b:b + 65536]]) ** 2).sum(axis=1))
                                   for b in range(0, len(i), 65536)] or [np.empty(0)])
        order = np.lexsort((x_key[j], distance, i))
        i, j, distance = i[order], j[order], distance[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        kept = place < k
        found.append((i[kept] + at, j[kept], distance[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _without_copies(key: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``x`` without those that have more than ``k`` equal rows of smaller key: they are never among ``k`` nearest."""
    order = np.argsort(key, kind="stable")
    as_bytes = np.ascontiguousarray(x[order]).view(np.dtype((np.void, x.shape[1] * 8))).ravel()
    _, group = np.unique(as_bytes, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    place = np.arange(len(group)) - np.searchsorted(group[by_group], group[by_group])
    return np.sort(order[by_group[place <= k]])


def _probes_needed(rows: DataFrame, queries: DataFrame, k: int, tables: int, recall: float, sample: int) -> int:
    """Buckets a query must look into, in each table, to find ``recall`` of its ``k`` nearest vectors.

    Measured against the true neighbours of at most ``sample`` queries among all rows.
    """
    chosen = queries.orderBy(F.xxhash64("key"), "key").limit(sample).toArrow()
    if not chosen.num_rows:
        return 1
    by_dims = [(np.asarray(chosen["key"])[i], m, i) for b in chosen.combine_chunks().to_batches()
               for i, m in _matrices(b, "vector")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The nearest so far of each sampled query; one small result for each partition.
        best: dict[int, list[np.ndarray]] = {}
        ranks = {m.shape[1]: [np.argsort(np.argsort(-axes(m, t), axis=1, kind="stable"), axis=1) for t in range(tables)]
                 for _, m, _ in by_dims}
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                block = batch.slice(at, 8192)
                for rows_, x in _matrices(block, "vector"):
                    for q_key, q, place in by_dims:
                        if q.shape[1] != x.shape[1]:
                            continue
                        x_key = np.asarray(block["key"])[rows_]
                        i, j, distance = _nearest(q_key, q, x_key, x, k)
                        need = np.min([r[i, axes(x, t).argmax(axis=1)[j]] for t, r in enumerate(ranks[x.shape[1]])], axis=0)
                        new = np.stack([place[i], distance, need.astype(float)])
                        old = best.get(x.shape[1])
                        all_ = new if old is None else np.concatenate([old, new], axis=1)
                        all_ = all_[:, np.lexsort((all_[1], all_[0]))]
                        first = np.arange(all_.shape[1]) - np.searchsorted(all_[0], all_[0]) < k
                        best[x.shape[1]] = all_[:, first]
        for query, distance, need in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(distance),
                                              pa.array(need.astype(np.int32))], ["query", "distance", "need"])

    true = rows.mapInArrow(run, "query int, distance double, need int").withColumn(
        "place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "need"))).where(F.col("place") <= k)
    needed = true.agg(F.percentile("need", F.lit(recall))).first()[0]
    return 1 if needed is None else int(np.ceil(needed)) + 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                       tables: int = TABLES, recall: float = RECALL, sample: int = SAMPLE_QUERIES) -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``is_query`` holds, by Euclidean distance.

    Returns ``query``, ``rank`` (from 1), ``neighbour`` and ``distance``; equal distances
    go to the smaller key. ``recall`` is the share of true neighbours to be found.

    Rows without a key take no part, nor do vectors that are null, empty, zero or hold
    null, NaN or infinite components. Vectors of different lengths are never neighbours.
    Rows that share a key count as one item, as near as the nearest of them, and aren't
    neighbours of each other. An empty table gives no rows. Keys are whole numbers.
    """
    ship_package(vectors.sparkSession)
    rows, queries = _usable(vectors, key, vector), _usable(vectors.where(is_query), key, vector)
    probes = _probes_needed(rows, queries, k, tables, recall, sample)
    stored, asked = _in_buckets(rows, tables, 1), _in_buckets(queries, tables, probes)
    # Buckets are few (two for each dimension and table); their sizes give the number of chunks.
    size = lambda df, n, most: df.groupBy(*_BUCKET).agg(F.ceil(F.count("*") / most).cast("int").alias(n))
    chunks = broadcast_if_small(size(stored, "parts", CHUNK_VECTORS).join(size(asked, "query_parts", CHUNK_QUERIES), _BUCKET))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = [*_BUCKET, "part", "query_part"]
    stored = stored.join(chunks, _BUCKET).select(*_BUCKET, own("parts").alias("part"),
                                                 every("query_parts").alias("query_part"), "key", "vector")
    asked = asked.join(chunks, _BUCKET).select(*_BUCKET, every("parts").alias("part"),
                                               own("query_parts").alias("query_part"), "key", "vector")

    def compare(questions: pa.Table, answers: pa.Table) -> pa.Table:
        out = {"query": pa.array([], pa.int64()), "neighbour": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())}
        if questions.num_rows and answers.num_rows:
            (q_key, q), (x_key, x) = ((np.asarray(t["key"]).astype(np.int64), np.asarray(
                t["vector"].combine_chunks().flatten(), np.float64).reshape(t.num_rows, -1)) for t in (questions, answers))
            kept = _without_copies(x_key, x, k)
            i, j, distance = _nearest(q_key, q, x_key[kept], x[kept], k)
            out = {"query": q_key[i], "neighbour": x_key[kept][j], "distance": distance}
        return pa.table(out)

    found = asked.groupBy(*dealt).cogroup(stored.groupBy(*dealt)).applyInArrow(
        compare, "query long, neighbour long, distance double")
    best = found.groupBy("query", "neighbour").agg(F.min("distance").alias("distance"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "neighbour", "distance")
