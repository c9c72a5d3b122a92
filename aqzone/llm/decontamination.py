"""Find benchmark passages in documents by Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an item
with fewer words is one pattern). The search works on blocks of up to three words:
a shift table tells how far the search may move on from a block, because no pattern
has it closer to its end; only blocks that end a pattern (shift zero) select the
patterns of their suffix bucket, and those are compared with the text. Many
positions are advanced together with numpy.

Patterns are broadcast in blocks of a fixed size of benchmark text; a larger
benchmark takes more passes over the documents, each adding to what was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.rows import column, free_name, with_struct
from aqzone.llm.words import ALPHANUMERIC_WORDS, Words, mix, split_words
from aqzone.session import materialize

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 4 << 20
_BLOCK_WORDS = 3
_LANE = 512  # positions that one search lane covers

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _block_hash(hashes: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    h = hashes[last]
    for back in range(1, size):
        h = mix(h) + hashes[last - back]
    return mix(h)


@dataclass
class Patterns:
    """All patterns of one length with their shift table and suffix buckets."""

    length: int
    block: int
    shift: np.ndarray
    suffix: np.ndarray
    hashes: np.ndarray
    texts: list[bytes]
    items: list[list[str]]


def build_patterns(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Patterns of the (id, text) items, one group for each pattern length."""
    words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC_WORDS)
    first = np.cumsum(words.per_doc) - words.per_doc
    by_length: dict[int, dict[bytes, tuple[int, set[str]]]] = {}
    for (name, _), at, n in zip(items, first.tolist(), words.per_doc.tolist()):
        if not n:
            continue
        length = min(n, window)
        group = by_length.setdefault(length, {})
        own = [words.text(i) for i in range(at, at + n)]
        for i in range(n - length + 1):
            names = group.setdefault(b" ".join(own[i:i + length]), (at + i, set()))[1]
            if name is not None:
                names.add(name)
    out = []
    for length, group in sorted(by_length.items()):
        starts = np.array([s for s, _ in group.values()])
        hashes = words.hash[starts[:, None] + np.arange(length)]
        block = min(_BLOCK_WORDS, length)
        bits = max(12, int(np.ceil(np.log2(len(starts) * 16))))
        shift = np.full(1 << bits, length - block + 1, np.uint8 if length < 256 else np.int64)
        for last in range(block - 1, length):
            h = _block_hash(words.hash, starts + last, block)
            np.minimum.at(shift, h & np.uint64(len(shift) - 1), length - 1 - last)
        suffix = _block_hash(words.hash, starts + length - 1, block)
        order = np.argsort(suffix, kind="stable")
        texts, names = list(group), [sorted(n) for _, n in group.values()]
        out.append(Patterns(length, block, shift, suffix[order], hashes[order],
                            [texts[i] for i in order], [names[i] for i in order]))
    return out


def _candidates(words: Words, p: Patterns) -> np.ndarray:
    """Last words of the places where the shift table can't rule a pattern out."""
    end = np.cumsum(words.per_doc)
    lo, hi = end - words.per_doc + p.length - 1, end
    lanes = np.maximum(0, -(-(hi - lo) // _LANE))
    at = np.repeat(lo, lanes) + _LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    to = np.minimum(at + _LANE, np.repeat(hi, lanes))
    mask, found = np.uint64(len(p.shift) - 1), []
    while len(at):
        step = p.shift[_block_hash(words.hash, at, p.block) & mask].astype(np.int64)
        found.append(at[step == 0])
        at = at + np.maximum(step, 1)
        more = at < to
        at, to = at[more], to[more]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def find_patterns(words: Words, p: Patterns) -> Iterator[tuple[int, int]]:
    """(first word, pattern) of every occurrence."""
    at = _candidates(words, p)
    suffix = _block_hash(words.hash, at, p.block)
    lo, hi = np.searchsorted(p.suffix, suffix), np.searchsorted(p.suffix, suffix, side="right")
    while len(at):
        # The next pattern of each place's bucket, as long as the bucket has one.
        more = lo < hi
        at, lo, hi = at[more], lo[more], hi[more]
        same = np.ones(len(at), bool)
        for i in range(p.length):
            same[same] = words.hash[at[same] - p.length + 1 + i] == p.hashes[lo[same], i]
        for first, k in zip((at[same] - p.length + 1).tolist(), lo[same].tolist()):
            if b" ".join([words.text(i) for i in range(first, first + p.length)]) == p.texts[k]:
                yield first, k
        lo = lo + 1


def _search(batch: pa.RecordBatch, text: str, into: str, groups: list[Patterns]) -> dict[str, pa.Array]:
    words = split_words(batch[text], ALPHANUMERIC_WORDS)
    n = len(words.per_doc)
    first = np.cumsum(words.per_doc) - words.per_doc
    change = np.zeros(len(words.start) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(n)]
    if into in batch.schema.names:  # found by an earlier pass
        for d, old in enumerate(batch[into].to_pylist()):
            items[d].update(old["items"])
            for h in old["hits"]:
                change[first[d] + h["start"]] += 1
                change[first[d] + h["end"]] -= 1
    for p in groups:
        for at, k in find_patterns(words, p):
            change[at] += 1
            change[at + p.length] -= 1
            items[words.doc[at]].update(p.items[k])
    hit = np.cumsum(change[:-1]) > 0
    # Runs of hit words; a run ends with its document.
    before = np.concatenate([[False], hit[:-1]]) if len(hit) else hit
    after = np.concatenate([hit[1:], [False]]) if len(hit) else hit
    opens, closes = hit & ~before, hit & ~after
    edges = first[(first > 0) & (first < len(hit))]
    opens[edges], closes[edges - 1] = hit[edges], hit[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    doc = words.doc[start]
    runs = pa.StructArray.from_arrays([pa.array(start - first[doc]), pa.array(end - first[doc])], ["start", "end"])
    offsets = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
    return {"n_words": pa.array(words.per_doc, pa.int64()),
            "hits": pa.ListArray.from_arrays(pa.array(offsets), runs),
            "items": pa.array([sorted(i) for i in items], pa.list_(pa.string()))}


def _blocks(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[list[tuple[str, str]]]:
    rows, held = [], 0
    for r in benchmark.select(column(item).cast("string"), column(text).cast("string")).toLocalIterator():
        rows.append((r[0], r[1]))
        held += len(r[1] or "")
        if held >= size:
            yield rows
            rows, held = [], 0
    yield rows


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "contamination",
                        item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                        keep: list[str] | None = None, block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``into``: word count, hit word ranges and ids of the items found.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    A word is hit if it lies in any occurrence of a pattern; ``hits`` holds maximal
    ranges of hit words, end exclusive. Null texts have no words; items without
    words never match; an item without an id marks words but isn't listed. An
    empty benchmark leaves every document clean.
    """
    spark = docs.sparkSession
    blocks = _blocks(benchmark, item, item_text, block_bytes)
    rows, passes = next(blocks), 0
    while rows is not None:
        following = next(blocks, None)
        table = spark.sparkContext.broadcast(build_patterns(rows, window))
        last = following is None
        docs = with_struct(docs, text, into, FOUND,
                           lambda b, t=table, old=into if passes else "": _search(b, text, old, t.value),
                           keep if last else None)
        if not last:
            docs = materialize(docs)
            table.unpersist()
        rows, passes = following, passes + 1
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were."""
    into = free_name(docs, "contamination")
    found = find_benchmark_text(docs, benchmark, into=into, **options)
    return found.where(F.size(column(into)["hits"]) == 0).select(*(column(c) for c in docs.columns))
