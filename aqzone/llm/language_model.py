"""Bigram language model in a log-frequency Bloom filter.

Counts of words and word pairs are quantised to growing levels. An n-gram of level q
is put into a Bloom filter q times, as (n-gram, 1) to (n-gram, q); its level is read
back by probing (n-gram, 1), (n-gram, 2), ... until a probe fails, so rare n-grams,
which are most of them, take least room.

N-grams are hashed to blocks. Each block of the filter is built by one task from
counts added up before the shuffle; blocks are grouped into slices of bounded size,
and one slice at a time is broadcast and probed for every document. The levels found
so far travel with the documents, so a corpus of any size is scored exactly as if
its whole filter were in memory, with one pass over the documents for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.rows import column, free_name, with_struct
from aqzone.llm.words import WHITESPACE_WORDS, Words, mix, split_words, text_blocks
from aqzone.session import materialize, ship_package

BITS_PER_ENTRY = 10
PROBES = 5
LEVEL_GROWTH = 1.2
MAX_LEVELS = 250
PAIR_WEIGHT = 0.15
BLOCK_TEXT_BYTES = 8 << 20   # training text for each block of the filter
SLICE_BYTES = 192 << 20      # most that is broadcast at once
_FLUSH_TOKENS = 2_000_000

_END = np.uint64(0x5DEECE66D1234567)
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def level_counts(growth: float = LEVEL_GROWTH) -> np.ndarray:
    """Smallest count of each level: every whole number first, then steps by ``growth``."""
    levels = [1]
    while levels[-1] < 1 << 62:
        levels.append(max(levels[-1] + 1, int(levels[-1] * growth)))
    return np.array(levels[:MAX_LEVELS], np.int64)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and of the pairs they end; every text ends with an end token.

    The first word of a text is paired with an end token, as if another text came before.
    """
    n = words.per_doc + 1
    all_tokens = np.full(int(n.sum()), _END, np.uint64)
    all_tokens[np.arange(len(words.hash)) + words.doc] = words.hash
    before = np.concatenate([[_END], all_tokens[:-1]])
    return all_tokens, before


def _pairs(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + token)


def _count(hashes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        hashes.sort()  # in place, since these are the largest arrays of a task
        first = np.flatnonzero(np.concatenate([[len(hashes) > 0], hashes[1:] != hashes[:-1]]))
        return hashes[first], np.diff(first, append=len(hashes))
    order = np.argsort(hashes, kind="stable")
    hashes, weights = hashes[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else []
    return hashes[first], np.add.reduceat(weights, first) if len(hashes) else weights


def _block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)).astype(np.int64)


def _pieces(kind: int, hashes: np.ndarray, blocks: int) -> pa.RecordBatch:
    """A row for each block that has any of ``hashes``, with its sorted hashes and their counts; sorts ``hashes``."""
    h, c = _count(hashes)
    edges = np.searchsorted(_block_of(h, blocks), np.arange(blocks + 1))
    block = np.flatnonzero(np.diff(edges))
    ends = np.append(edges[block], len(h))
    # The blocks' hashes lie one after the other, so the columns can use them where they are.
    binary = lambda x: pa.Array.from_buffers(pa.binary(), len(block), [
        None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x)])
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(np.full(len(block), kind), pa.int32()),
                                       binary(h), binary(c.astype(np.uint32))], ["block", "kind", "hashes", "counts"])


def _counted(batches: Iterator[pa.RecordBatch], text: str, blocks: int) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams of one task: for each flush and block, a row of sorted hashes and counts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        # One kind after the other, and no copies of the counts, so that little is in memory at once.
        pairs = np.concatenate([_pairs(before, token) for token, before in held])
        all_tokens = np.concatenate([token for token, _ in held])
        held.clear()
        yield _pieces(0, all_tokens, blocks)
        del all_tokens
        yield _pieces(1, pairs, blocks)

    size = 0
    for batch in text_blocks(batches, text):
        held.append(tokens(split_words(batch[text], WHITESPACE_WORDS)))
        size += len(held[-1][0])
        if size >= _FLUSH_TOKENS:
            yield from flush()
            size = 0
    if held:
        yield from flush()


def _first_bit(hashes: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's first bit within a block of ``bits`` bits, and the step to its next ones.

    An n-gram's bits follow each other at its own step: the first ``PROBES`` belong to
    level 1, the next ones to level 2 and so on. The step grows by 1 with each level, so
    that a frequent n-gram doesn't come back to its own bits.
    """
    a = mix(hashes + _PAIR)
    return (a % bits).astype(np.int64), (mix(a) % bits | np.uint64(1)).astype(np.int64)


def _next_bit(bit: np.ndarray, step: np.ndarray | int, bits: np.ndarray | int) -> np.ndarray:
    bit = bit + step
    return bit - bits * (bit >= bits)


def _built(pieces: pa.Table, growth: float) -> pa.Table:
    """The filter block and the exact word counts of the n-grams of one block."""
    levels, entries, words = level_counts(growth), [], (np.empty(0, np.uint64), np.empty(0, np.int64))
    for kind in (0, 1):
        part = pieces.filter(pc.equal(pieces["kind"], kind))
        h, c = (np.frombuffer(b"".join(part[name].to_pylist()), t)
                for name, t in (("hashes", np.uint64), ("counts", np.uint32)))
        h, c = _count(h, c.astype(np.int64))
        if kind == 0:
            words = h, c
        entries.append((h, np.searchsorted(levels, c, side="right")))
    total = sum(int(q.sum()) for _, q in entries)
    size = -(-total * BITS_PER_ENTRY // 64) * 8
    bits = np.zeros(size * 8, bool)
    for h, left in entries:
        bit, step = _first_bit(h, np.uint64(len(bits)))
        while len(left):
            for _ in range(PROBES):
                bits[bit] = True
                bit = _next_bit(bit, step, len(bits))
            more = left > 1
            bit, step, left = bit[more], _next_bit(step[more], 1, len(bits)), left[more] - 1
    return pa.table({"block": pieces["block"][:1], "filter": pa.array([np.packbits(bits, bitorder="little").tobytes()]),
                     "words": pa.array([words[0].tobytes()]), "word_counts": pa.array([words[1].tobytes()]),
                     "n_words": pa.array([len(words[0])]), "n_tokens": pa.array([int(words[1].sum())])})


@dataclass
class Slice:
    """Some consecutive blocks of a model: filter bits one after the other, and exact word counts."""

    blocks: int
    first: int
    offsets: np.ndarray
    bits: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def has(self, block: np.ndarray) -> np.ndarray:
        return (block >= self.first) & (block < self.first + len(self.offsets) - 1)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Level of each n-gram; 0 if it isn't in the filter or belongs to another slice."""
        out = np.zeros(len(hashes), np.uint8)
        block = _block_of(hashes, self.blocks)
        at = np.flatnonzero(self.has(block))
        start = self.offsets[block[at] - self.first] * 8
        size = self.offsets[block[at] - self.first + 1] * 8 - start
        at, start, size = at[size > 0], start[size > 0], size[size > 0]
        bit, step = _first_bit(hashes[at], size.astype(np.uint64))
        for _ in range(MAX_LEVELS):
            there = np.ones(len(at), np.uint8)
            for _ in range(PROBES):
                place = start + bit
                there &= self.bits[place >> 3] >> (place & 7).astype(np.uint8)
                bit = _next_bit(bit, step, size)
            more = there == 1
            at, start, size, bit, step = at[more], start[more], size[more], bit[more], step[more]
            if not len(at):
                break
            out[at] += 1
            step = _next_bit(step, 1, size)
        return out

    def exact(self, hashes: np.ndarray) -> np.ndarray:
        """Exact count of each word; 0 if it is unknown or belongs to another slice."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.counts[at], 0)


@dataclass
class Model:
    """A trained model: the table of its blocks, their number, and the training corpus's totals."""

    table: DataFrame
    blocks: int
    n_tokens: int
    n_words: int
    growth: float

    def slices(self, most: int) -> Iterator[Slice]:
        """The model in slices of at most ``most`` bytes (one block at least), in the order of the blocks."""
        sizes = {r[0]: r[1] for r in self.table.select(
            "block", F.length("filter") + F.length("words") + F.length("word_counts")).toLocalIterator()}
        first = 0
        while first < self.blocks:
            last, held = first, 0
            while last < self.blocks and (last == first or held + sizes.get(last, 0) <= most):
                held += sizes.get(last, 0)
                last += 1
            rows = {r["block"]: r for r in self.table.where(F.col("block").between(first, last - 1)).toLocalIterator()}
            join = lambda name, kind: np.frombuffer(
                b"".join(bytes(rows[b][name]) for b in range(first, last) if b in rows), kind)
            filters = [len(rows[b]["filter"]) if b in rows else 0 for b in range(first, last)]
            yield Slice(self.blocks, first, np.concatenate([[0], np.cumsum(filters, dtype=np.int64)]),
                        join("filter", np.uint8), join("words", np.uint64), join("word_counts", np.int64))
            first = last


def train(docs: DataFrame, text: str = "text", growth: float = LEVEL_GROWTH,
          block_text_bytes: int = BLOCK_TEXT_BYTES) -> Model:
    """Count all words and word pairs of ``docs`` and build the filter blocks.

    Words are runs of non-white-space characters, A-Z in lower case; each text,
    a null or empty one too, adds one end token.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(column(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_text_bytes
    pieces = docs.mapInArrow(lambda b: _counted(b, "text", blocks),
                             "block long, kind int, hashes binary, counts binary")
    table = materialize(pieces.groupBy("block").applyInArrow(
        lambda t: _built(t, growth),
        "block long, filter binary, words binary, word_counts binary, n_words long, n_tokens long"))
    n_tokens, n_words = table.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return Model(table, blocks, n_tokens or 0, n_words or 0, growth)


STATE = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
    T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
    T.StructField("levels", T.BinaryType()),
])


def _per_doc(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(n) - n)


def _probe(batch: pa.RecordBatch, text: str, into: str, part: Slice, model: dict, last: bool) -> dict[str, pa.Array]:
    """Add one slice's levels and word counts to each document; after the last slice, its scores."""
    words = split_words(batch[text], WHITESPACE_WORDS)
    token, before = tokens(words)
    n = words.per_doc + 1
    del words  # larger than the text itself
    mine = part.has(_block_of(token, part.blocks))
    # Frequent n-grams have the highest levels, so each distinct one is looked up once.
    pair, pair_at = np.unique(_pairs(before, token), return_inverse=True)
    token, token_at = np.unique(token, return_inverse=True)
    levels = np.stack([part.levels(token)[token_at], part.levels(pair)[pair_at]], axis=1)
    count = part.exact(token)[token_at]
    total, kinds = model["n_tokens"], model["n_words"]
    base = np.where(mine, np.log10((count + 0.5) / (total + 0.5 * (kinds + 1))), 0.0)
    known, base = _per_doc((count > 0).astype(np.int64), n), _per_doc(base, n)
    if into in batch.schema.names:
        old = batch[into]
        levels |= np.frombuffer(b"".join(old.field("levels").to_pylist()), np.uint8).reshape(-1, 2)
        known, base = known + np.asarray(old.field("n_known")), base + np.asarray(old.field("base_score"))
    score, kept = np.zeros(len(n)), [None] * len(n)
    if last:
        # Each level stands for the middle of its counts.
        low = level_counts(model["growth"])
        middle = np.concatenate([[0.0], (low[:-1] + low[1:] - 1) / 2])
        one, two = middle[levels[:, 0]], middle[levels[:, 1]]
        context = np.concatenate([[0.0], one[:-1]])
        context[np.cumsum(n) - n] = one[np.cumsum(n) - 1]  # a text's first word follows an end token
        word = (one + 0.5) / (total + 0.5 * (kinds + 1))
        pair = np.minimum(1.0, two / np.maximum(context, 1.0))
        weight = np.where(context > 0, model["pair_weight"], 0.0)
        score = _per_doc(np.log10((1 - weight) * word + weight * pair), n)
    else:
        edges = np.cumsum(n) - n
        kept = [levels[a:a + k].tobytes() for a, k in zip(edges.tolist(), n.tolist())]
    return {"n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(known, pa.int64()), "base_score": pa.array(base),
            "score": pa.array(score), "levels": pa.array(kept, pa.binary())}


def score_texts(docs: DataFrame, model: Model, text: str = "text", into: str = "lm", keep: list[str] | None = None,
                pair_weight: float = PAIR_WEIGHT, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with a struct ``into`` of log10 probabilities.

    ``score`` is the text's log10 probability by the model: a word's smoothed
    frequency, mixed with how often it follows the word before it. ``base_score``
    takes exact word frequencies alone. ``n_tokens`` counts the words and the end
    token, ``n_known`` those seen in training. A null text is an empty one. With an
    empty training set every token has the same probability.
    """
    known = {"n_tokens": model.n_tokens, "n_words": model.n_words, "growth": model.growth, "pair_weight": pair_weight}
    parts, passes = model.slices(slice_bytes), 0
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        shared, last = docs.sparkSession.sparkContext.broadcast(part), following is None
        docs = with_struct(docs, text, into, STATE, lambda b, s=shared, old=into if passes else "", end=last:
                           _probe(b, text, old, s.value, known, end), keep if last else None)
        if not last:
            docs = materialize(docs)
            shared.unpersist()
        part, passes = following, passes + 1
    return docs


def held_out_scores(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                    **options) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all rows.

    Returns ``key``, ``held_out``, the counts and scores of :func:`score_texts`, and
    the number of training tokens.
    """
    flag, into = free_name(docs, "held_out"), free_name(docs, "lm")
    docs = docs.select(column(key), column(text), held_out.alias(flag))
    model = train(docs.where(~column(flag)), text)
    found = score_texts(docs, model, text, into, keep=[key, flag], **options)
    lm = column(into)
    return found.select(column(key), column(flag).alias("held_out"), lm["n_tokens"].alias("n_tokens"),
                        lm["n_known"].alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                        lm["base_score"].alias("base_score"), lm["score"].alias("score"))
