"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the text's shingle
hashes. Two 64-bit fingerprints that differ in at most d bits agree in all but d of
any b blocks, so each fingerprint is sent to every choice of b-d blocks (the
pigeonhole principle), and only fingerprints that agree there are compared.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.components import connected_components
from aqzone.llm.rows import column, free_name, with_struct
from aqzone.llm.words import WHITESPACE_WORDS, text_bytes
from aqzone.session import materialize, new_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def shingle_hashes(raw: bytes, size: int, seed: int) -> list[int]:
    """XXH64 of each run of ``size`` words joined by spaces; of the whole sequence if it is shorter."""
    words = raw.split()
    if not words:
        return []
    joined, n = b" ".join(words), max(1, len(words) - size + 1)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends[:n - 1])]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], seed) for a, b in zip(starts, ends[min(size, len(words)) - 1:])]


def fingerprints(column: pa.Array, size: int = SHINGLE_WORDS, seed: int = SEED) -> np.ndarray:
    """64-bit fingerprint of every text; zero for a text without words."""
    raw, offsets = text_bytes(column, WHITESPACE_WORDS)
    out = np.zeros(len(column), np.uint64)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if hashes := shingle_hashes(raw[a:b], size, seed):
            h = np.array(hashes, ">u8")
            # Each number as 8 bytes, most significant first; summed in pieces to bound the unpacked bits.
            ones = sum(np.unpackbits(h[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
                       for k in range(0, len(h), 65536))
            out[i] = np.packbits(ones * 2 > len(h)).view(">u8")[0]
    return out


def block_masks(count: int, bits: int = MAX_BITS) -> list[int]:
    """A mask for every choice of blocks in which two close fingerprints may agree, as signed numbers.

    The number of blocks follows the number of fingerprints, so that unrelated ones
    seldom meet; any number finds the same pairs.
    """
    if bits >= 32:
        raise ValueError("at most 31 differing bits")
    blocks = bits + 1
    while blocks < 2 * bits + 2 and comb(blocks, bits) * count > 2 ** (64 * (blocks - bits) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    whole = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(whole, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``node`` > ``to``) of different fingerprints with at most ``bits`` differing bits."""
    masks = block_masks(distinct.count(), bits)
    keyed = distinct.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))))
    a, b = keyed.alias("a"), keyed.alias("b")
    return (a.join(b, (F.col("a.pos") == F.col("b.pos")) & (F.col("a.col") == F.col("b.col"))
                   & (F.col("a.fp") > F.col("b.fp"))
                   & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= bits))
            .select(F.col("a.fp").alias("node"), F.col("b.fp").alias("to")))


_RESULT = T.StructType([T.StructField("fp", T.LongType())])


def _fingerprinted(docs: DataFrame, text: str, into: str, shingle: int, keep: list[str] | None = None) -> DataFrame:
    return with_struct(docs, text, into, _RESULT,
                       lambda b: {"fp": pa.array(fingerprints(b[text], shingle).view(np.int64))}, keep=keep)


def _with_least(rows: DataFrame, value: str, bits: int) -> DataFrame:
    """``fp`` and ``least``, the smallest ``value`` among all rows whose fingerprints chains of close ones connect."""
    distinct = materialize(rows.groupBy("fp").agg(F.min(value).alias("own")))
    roots = connected_components(close_pairs(distinct.select("fp"), bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    return rooted.join(rooted.groupBy("root").agg(F.min("own").alias("least")), "root").select("fp", "least")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                          bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (bigint) and ``group``, the smallest key of its group.

    A group holds all documents that chains of fingerprints at most ``bits`` apart
    connect. Texts without words (null ones too) have fingerprint zero. Equal
    fingerprints are compared once, so copies add no work to the comparison.
    Repeated rows stay; a group whose keys are all null has a null ``group``.
    """
    into = free_name(docs, "simhash")
    rows = materialize(_fingerprinted(docs.select(column(key), column(text)), text, into, shingle, [key])
                       .select(column(key).alias("key"), column(into)["fp"].alias("fp")))
    return rows.join(_with_least(rows, "key", bits), "fp").select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), F.col("least").alias("group"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                         bits: int = MAX_BITS) -> DataFrame:
    """One document of every group, with its columns as they were: that of the smallest ``key``.

    Documents without a key are kept only where no other of their group has one. Of
    rows with the same key, or of several without one, the first stays.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprinted")
    into, number = free_name(docs, "simhash"), free_name(docs, "row_number")
    # Stored with numbers, so that every row can be told from its copies.
    (_fingerprinted(docs, text, into, shingle).withColumn(number, F.monotonically_increasing_id())
     .write.parquet(folder, compression="zstd"))
    stored = spark.read.parquet(folder)
    rank = F.struct(column(key).isNull(), column(key), column(number).alias("number"))
    first = _with_least(stored.select(column(into)["fp"].alias("fp"), rank.alias("rank")), "rank", bits)
    kept = first.select(F.col("least.number").alias(number)).distinct()
    return stored.join(kept, number, "left_semi").select(*(column(c) for c in docs.columns))
