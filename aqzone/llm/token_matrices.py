"""Write documents as packed matrices of token ids for training.

Documents longer than a row are cut without loss. Pieces go, longest first, into the
row with the smallest gap that holds them; a segment tree over gap sizes finds it.
Each task packs its own documents in bounded buffers, so nothing is shuffled, and a
lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.rows import column
from aqzone.llm.tokenizer import END_ID, cut, default_ranks, token_ids
from aqzone.llm.words import text_blocks
from aqzone.session import ship_package

ROW_TOKENS = 2048
MATRIX_ROWS = 64
BUFFER_TOKENS = 4 << 20


class GapTree:
    """Open rows by gap, with a segment tree that counts them to find the smallest gap of at least some size."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, gap: int, change: int) -> None:
        node = gap + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, gap: int, row: int) -> None:
        self.rows[gap].append(row)
        self._add(gap, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (gap, row) with the smallest gap of at least ``least``."""
        node = least + self.size
        if not self.count[node]:
            # Up to the first right-hand neighbour with open rows, then down to its smallest gap.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        gap = node - self.size
        self._add(gap, -1)
        return gap, self.rows[gap].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each piece; lengths are 1 to ``capacity``."""
    tree, used = GapTree(capacity), 0
    row, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = tree.take(size)
        if found is None:
            found, used = (capacity, used), used + 1
        gap, row[i] = found
        offset[i] = capacity - gap
        if gap > size:
            tree.put(gap - size, int(row[i]))
    return row, offset


def matrices(docs: DataFrame, key: str = "doc_id", text: str = "text", row_tokens: int = ROW_TOKENS,
             matrix_rows: int = MATRIX_ROWS, ranks: str | None = None, end_id: int = END_ID, pad_id: int = 0,
             buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Pack all documents into matrices of up to ``matrix_rows`` rows of ``row_tokens`` ids.

    One row per matrix:

    - ``matrix_id``, ``n_rows``
    - ``ids``: the matrix, row after row, as little-endian 32-bit numbers
    - ``positions``: of the same shape; restarts at 0 with every segment
    - ``segment_ends``: cumulative segment lengths over the flattened matrix, from 0.
      The unused end of a row is a segment of its own, filled with ``pad_id``
    - ``segments``: key, start in the document and length of each segment; start is
      -1 and the key null for unused ends

    Every document ends with ``end_id``; a null or empty text is that id alone.
    """
    ranks = ranks or default_ranks()
    key_type = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("n_rows", T.IntegerType()), T.StructField("ids", T.BinaryType()),
        T.StructField("positions", T.BinaryType()), T.StructField("segment_ends", T.ArrayType(T.IntegerType())),
        T.StructField("segments", T.ArrayType(T.StructType([
            T.StructField("key", key_type), T.StructField("start", T.LongType()),
            T.StructField("length", T.IntegerType())])))])

    def packed(ids: np.ndarray, lengths: np.ndarray, keys: pa.Array) -> Iterator[pa.RecordBatch]:
        doc, _, start, length = cut(lengths, row_tokens)
        at = (np.cumsum(lengths) - lengths)[doc] + start
        row, offset = best_fit_decreasing(length, row_tokens)
        # Unused ends become segments, so that segments cover every row.
        free = row_tokens - np.bincount(row, length).astype(np.int64)
        open_rows = np.flatnonzero(free)
        row = np.concatenate([row, open_rows])
        offset = np.concatenate([offset, row_tokens - free[open_rows]])
        length = np.concatenate([length, free[open_rows]])
        none = np.full(len(open_rows), -1)
        doc, start, at = np.concatenate([doc, none]), np.concatenate([start, none]), np.concatenate([at, none])
        order = np.lexsort((offset, row))
        row, offset, length, doc, start, at = (x[order] for x in (row, offset, length, doc, start, at))
        edges = np.searchsorted(row, np.arange(0, row[-1] + 1 + matrix_rows, matrix_rows))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if a == b:
                continue
            source = np.repeat(at[a:b], length[a:b])
            position = np.arange(len(source)) - np.repeat(np.cumsum(length[a:b]) - length[a:b], length[a:b])
            matrix = np.where(source < 0, pad_id, ids[np.maximum(source + position, 0) * (source >= 0)])
            who = keys.take(pa.array(np.where(doc[a:b] < 0, 0, doc[a:b]), mask=doc[a:b] < 0))
            parts = pa.StructArray.from_arrays(
                [who, pa.array(start[a:b]), pa.array(length[a:b], pa.int32())], ["key", "start", "length"])
            yield pa.RecordBatch.from_arrays([
                pa.array([len(source) // row_tokens], pa.int32()), pa.array([matrix.astype("<u4").tobytes()]),
                pa.array([position.astype("<u4").tobytes()]),
                pa.ListArray.from_arrays(pa.array([0, b - a + 1], pa.int32()),
                                         pa.array(np.concatenate([[0], np.cumsum(length[a:b])]), pa.int32())),
                pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), parts)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            ids, lengths, keys = zip(*held)
            held.clear()
            return packed(np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(keys))

        for batch in text_blocks(batches, text):
            held.append((*token_ids(batch[text], ranks, end_id), batch[key]))
            if sum(len(h[0]) for h in held) >= buffer_tokens:
                yield from flush()
        if held:
            yield from flush()

    ship_package(docs.sparkSession)
    packed_rows = docs.select(column(key), column(text)).mapInArrow(run, schema)
    return packed_rows.select(F.monotonically_increasing_id().alias("matrix_id"), "*")
