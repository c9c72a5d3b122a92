"""How far the sources of a language differ in the words they use.

Every source has a smoothed share of each kept term of its language, in whole billionths,
so that all results are exact. Two shares p and q differ by (p-q)^2 / (p+q), rounded down;
the distance of two sources is the sum over all kept terms. A source holds few of them, so
sources are kept as sorted lists of (term number, share). A pair task merges the lists of
two sources: a galloping search for the shorter list's terms in the longer one finds the
terms of both, and all others get the share of a term that is absent.

Terms are dealt to blocks and sources to tiles of bounded size. A task merges the pairs of
two tiles in one block, so neither a large vocabulary nor a large source meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqzone.llm.rows import column
from aqzone.llm.words import split_words, text_blocks, translation
from aqzone.session import materialize, new_work_dir, ship_package

# Words of letters and non-ASCII characters.
LETTER_WORDS = translation(bytes(b for b in range(128) if not chr(b).isalpha()))
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
BLOCK_TERMS = 65_536
TILE_SOURCES = 16
# Text whose words are counted together before they are shuffled.
COUNTED_TEXT = 16 << 20
# Counted terms that are sent on together.
SENT_TERMS = 65_536


def _strings(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given pieces of a UTF-8 buffer as an Arrow column."""
    size = end - start
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(buffer[at].tobytes())).cast(
        pa.string())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each source's terms, counted in blocks of text."""
    for batch in text_blocks(batches, "text", COUNTED_TEXT):
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        words = split_words(batch["text"], LETTER_WORDS)
        if not len(words.start):
            continue
        codes = [np.asarray(batch[c].dictionary_encode().indices) for c in ("lang", "source")]
        changed = np.any([np.diff(c) != 0 for c in codes], axis=0)
        group = np.concatenate([[0], np.cumsum(changed)])  # documents of one source follow each other
        order = np.argsort(words.hash, kind="stable")
        hashes, doc = words.hash[order], words.doc[order]
        first = np.ones(len(order), bool)  # first of its term in its document, then in its source
        first[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (group[doc[1:]] != group[doc[:-1]])
        at = np.flatnonzero(new)
        n, docs = np.diff(np.append(at, len(order))), np.add.reduceat(first, at, dtype=np.int64)
        one, doc = order[at], doc[at]
        del hashes, order, first, new
        # Cutting out the terms takes many times their size, so it goes by slices.
        for k in range(0, len(at), SENT_TERMS):
            part = slice(k, k + SENT_TERMS)
            rows = pa.array(doc[part])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(rows), batch["source"].take(rows),
                 _strings(words.buffer, words.start[one[part]], words.end[one[part]]), pa.array(n[part]), pa.array(docs[part])],
                ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents holding the term)."""
    ship_package(docs.sparkSession)
    part = (_labelled(docs, lang, source, text)
            .mapInArrow(_count, "lang string, source string, term string, n long, docs long"))
    return part.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _labelled(docs: DataFrame, lang: str, source: str, *text: str) -> DataFrame:
    filled = zip(("lang", "source", "text"), (lang, source, *text))
    return docs.select(*(F.coalesce(column(c).cast("string"), F.lit("")).alias(name) for name, c in filled))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths; NULL where a language keeps no terms."""
    exact = lambda c: c.cast("decimal(27,0)")
    part = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * exact(count + 2),
                           F.nullif(exact(total + 2 * terms), F.lit(0)))
    return part + 1


def difference(p, q):
    """How much two shares (columns or arrays) add to the distance of their sources."""
    return (p - q) * (p - q) // (p + q)


def _merge(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """Distance of two sources over ``terms`` terms, from sorted ids, shares, and the share of absent terms."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (ids, p, p0), (others, q, q0) = a, b
    at = np.searchsorted(others, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(others)
    both[inside] = others[at[inside]] == ids[inside]
    at = at[both]
    only = np.ones(len(others), bool)
    only[at] = False
    absent = terms - len(ids) - int(only.sum())
    return int(difference(p[both], q[at]).sum() + difference(p[~both], q0).sum() + difference(p0, q[only]).sum()
               + absent * difference(p0, q0))


def _pair_distances(lists: DataFrame) -> DataFrame:
    """Distances between all sources of each language, both ways, from their lists in each block of terms."""
    tiles = F.max("tile").over(Window.partitionBy("lang"))
    tasks = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles")), lambda other: F.struct(
        F.least("tile", other).alias("a"), F.greatest("tile", other).alias("b"))))
    dealt = lists.withColumn("tiles", tiles).select("*", tasks.alias("pair")).select(
        "lang", "block", "pair.a", "pair.b", "tile", "source", "terms", "absent", "ids", "shares")

    def merge(group: pa.Table) -> pa.Table:
        numbers = lambda c, i: np.asarray(c[i].values if c[i].values is not None else [], np.int64)
        source, tile = group["source"].to_pylist(), group["tile"].to_pylist()
        lists = [(numbers(group["ids"], i), numbers(group["shares"], i), group["absent"][i].as_py())
                 for i in range(group.num_rows)]
        a, b, terms = group["a"][0].as_py(), group["b"][0].as_py(), group["terms"][0].as_py()
        out = []
        for i in range(len(source)):
            for j in range(i):
                if a == b or tile[i] != tile[j]:
                    value = _merge(lists[i], lists[j], terms) if terms else 0
                    out += [(source[i], source[j], value), (source[j], source[i], value)]
        s, item, value = zip(*out) if out else ((), (), ())
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(s), pa.string()), "source": pa.array(s, pa.string()),
                         "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})

    found = dealt.groupBy("lang", "block", "a", "b").applyInArrow(merge, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    every other source of the language, the most different first. Part ``term`` has the
    ``top`` terms that the source uses more than its language does. Equal values are ranked
    by item. Terms are runs of letters and non-ASCII characters with A-Z in lower case, kept
    if at least ``least_documents`` documents of the language hold them.

    Null text, language and source count as empty ones. Sources without any kept term have
    distances too (0 if the language keeps none). An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "divergence")
    term_counts(docs, text, lang, source).write.parquet(f"{folder}/counts", compression="zstd")
    counts = spark.read.parquet(f"{folder}/counts")
    (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
     .where(F.col("docs") >= least_documents).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id"))
     .write.parquet(f"{folder}/kept", compression="zstd"))
    kept = spark.read.parquet(f"{folder}/kept")
    blocks = 1 + kept.count() // BLOCK_TERMS
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    used = counts.join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = materialize(
        _labelled(docs, lang, source).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", F.floor(number / TILE_SOURCES).cast("int").alias("tile"),
                *(F.coalesce(c, F.lit(0)).alias(c) for c in ("v", "total", "lang_total"))))
    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "id", share(F.col("n"), F.col("total"), F.col("v")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("v")).alias("q"))

    # Every source has a list in every block of its language, if only an empty one.
    listed = shares.groupBy("lang", "source", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "p"))).alias("l"))
    in_block = kept.groupBy("lang", block.alias("block")).agg(F.count("*").alias("terms"))
    lists = (
        sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .join(in_block, ["lang", "block"], "left").join(listed, ["lang", "source", "block"], "left")
        .select("lang", "source", "block", "tile", F.coalesce("terms", F.lit(0)).alias("terms"),
                F.coalesce(share(F.lit(0), F.col("total"), F.col("v")), F.lit(1)).alias("absent"),
                F.coalesce("l.id", F.array().cast("array<long>")).alias("ids"),
                F.coalesce("l.p", F.array().cast("array<long>")).alias("shares")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_distances(lists).withColumn("rank", F.row_number().over(by_value))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    terms = (shares.where("p > q").select("lang", "source", F.col("term").alias("item"), value.alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(terms, "term"))
