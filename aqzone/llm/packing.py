"""Pack tokenized documents into sequences of fixed capacity by the sum-of-squares rule.

Each piece goes where the sum, over all gap sizes, of the squared number of open
sequences with that gap becomes smallest. This keeps the gaps varied, so that later
pieces find one they fill. Pieces are dealt into groups of bounded size that are
packed apart from each other; longer pieces come first, in classes of an eighth of the
capacity, which leaves the short ones for the last gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.rows import column, free_name
from aqzone.llm.tokenizer import END_ID, cut, default_ranks, token_ids
from aqzone.llm.words import text_blocks
from aqzone.session import new_work_dir, ship_package

CAPACITY = 1024
GROUP_PIECES = 65_536
# Token ids returned at a time, so that one very long document doesn't make one huge batch.
BATCH_IDS = 4 << 20


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed in the given order; lengths are 1 to ``capacity``."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; none are kept for gap 0
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum if a sequence with gap size, size + 1, ... takes the piece.
        change = 2 * (count[:capacity - size + 1] - count[size:]) + 2
        change[0] -= 1
        change[count[size:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if change[best] <= (2 * count[capacity - size] + 1 if size < capacity else 0):
            gap = size + best
            at = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(at)
            count[gap - size] += 1
    return sequence, offset


def document_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                    ranks: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and cut those over ``capacity``: one row per piece.

    Returns ``key``, ``piece``, ``start`` (ids of the document before it), ``length``
    and ``ids`` (the piece's token ids as little-endian 32-bit numbers). A null or
    empty text is a single end token.
    """
    ranks = ranks or default_ranks()
    names = [key, "piece", "start", "length", "ids"]
    step = max(1, BATCH_IDS // capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text):
            ids, lengths = token_ids(batch[text], ranks, end_id)
            doc, piece, start, length = cut(lengths, capacity)
            ends = np.cumsum(length)  # pieces follow each other as their ids do
            for k in range(0, len(doc), step):
                part = slice(k, k + step)
                spans = zip((ends[part] - length[part]).tolist(), ends[part].tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(doc[part])), pa.array(piece[part], pa.int32()), pa.array(start[part]),
                     pa.array(length[part]), pa.array([ids[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary())],
                    names)

    schema = T.StructType([docs.schema[key], T.StructField("piece", T.IntegerType()),
                           *(T.StructField(n, T.LongType()) for n in ("start", "length")),
                           T.StructField("ids", T.BinaryType())])
    ship_package(docs.sparkSession)
    return docs.select(column(key), column(text)).mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` of at most ``capacity``) plus ``sequence_id`` and ``offset``.

    Sequences are filled from offset 0 without gaps. Rows are dealt to groups by a
    hash of their place in the table, so repeated keys don't meet in one group. Only
    places and lengths are packed; the other columns are joined to the result.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    # Parquet rather than a checkpoint: packing reads two narrow columns of it.
    folder = new_work_dir(spark, "pieces")
    place = free_name(pieces, "place")
    pieces.withColumn(place, F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    pieces = spark.read.parquet(folder)
    groups = 1 + pieces.count() // group_pieces
    schema = "place long, sequence_id long, offset long"
    step = max(1, capacity // 8)

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        length = np.asarray(group["length"])
        shuffled = np.random.default_rng(len(length)).permutation(len(length))
        order = shuffled[np.argsort(-(length[shuffled] // step), kind="stable")]
        sequence, offset = sum_of_squares(length[order], capacity)
        back = np.argsort(order)
        return pa.table({"place": group["place"], "sequence_id": sequence[back] + (key[0].as_py() << 32),
                         "offset": offset[back]})

    packed = (pieces.select(column(place).alias("place"), "length")
              .withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
              .groupBy("group").applyInArrow(pack, schema).withColumnRenamed("place", place))
    return pieces.join(packed, place).drop(place)


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   ranks: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its token ids, sequence and offset."""
    return pack_pieces(document_pieces(docs, key, text, capacity, ranks, end_id), capacity)
