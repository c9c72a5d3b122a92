"""Filter levels, exact word scores and slices of the language model."""

import bisect
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aqzone.llm import language_model as lm


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["The", "né"]
    pick = lambda: vocabulary[min(int(rng.expovariate(0.02)), len(vocabulary) - 1)]
    texts = [" ".join(pick() for _ in range(rng.randrange(0, 300))) for _ in range(200)]
    texts += [None, "", "unseen words only", texts[5], "long " * 30000]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def test_base_scores_are_exact_and_pairs_help(docs):
    rows = {r.doc_id: r for r in docs.collect()}
    found = lm.held_out_scores(docs, F.col("doc_id") % 5 == 1).collect()
    count = Counter(t for r in rows.values() if r.doc_id % 5 != 1 for t in tokens(r.text))
    total = sum(count.values())
    assert {r.doc_id for r in found} == set(rows) and len(found) == len(rows)
    for r in found:
        t = tokens(rows[r.doc_id].text)
        base = sum(math.log10((count[x] + 0.5) / (total + 0.5 * (len(count) + 1))) for x in t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 5 == 1, len(t), sum(x in count for x in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    copied = next(r for r in found if r.doc_id == 5)
    assert copied.score > copied.base_score


def test_slices_give_the_same_scores(docs):
    held = F.col("doc_id") % 5 == 1
    model = lm.train(docs.where(~held), block_text_bytes=20000)
    assert model.blocks > 3
    whole = lm.score_texts(docs, model, keep=["doc_id"]).select("doc_id", "lm.n_known", "lm.base_score", "lm.score")
    parts = lm.score_texts(docs, model, keep=["doc_id"], slice_bytes=6000).select(*whole.columns[:1], "lm.n_known",
                                                                                  "lm.base_score", "lm.score")
    for a, b in zip(sorted(whole.collect()), sorted(parts.collect()), strict=True):
        assert a[:2] == b[:2] and np.allclose(a[2:], b[2:], rtol=1e-9)


def test_levels_never_fall_short_and_seldom_exceed(docs):
    model = lm.train(docs)
    part = next(model.slices(1 << 40))
    floor = lm.level_counts()
    true = np.searchsorted(floor, part.counts, side="right")
    read = part.levels(part.words)
    assert (read >= true).all() and (read == true).mean() > 0.95
    unseen = lm.mix(np.arange(1, 20000, dtype=np.uint64))
    assert (part.levels(unseen) > 0).mean() < 0.03


def test_empty_tables(docs):
    model = lm.train(docs.limit(0))
    rows = lm.score_texts(docs.where("doc_id < 3"), model).select("lm.*").collect()
    assert len(rows) == 3 and all(math.isfinite(r.score) and r.n_known == 0 for r in rows)
    assert lm.score_texts(docs.limit(0), lm.train(docs)).count() == 0


def test_scores_equal_a_plain_recomputation(docs):
    """Probabilities from exact counts, each replaced by the middle of its level; false hits of the filter are rare."""
    held = F.col("doc_id") % 5 == 1
    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    words, pairs = Counter(), Counter()
    for i, t in texts.items():
        if i % 5 != 1:
            words.update(t)
            pairs.update(zip([None, *t], t))
    low = lm.level_counts().tolist()

    def middle(count):
        at = bisect.bisect_right(low, count)
        return (low[at - 1] + low[at] - 1) / 2 if at else 0

    def probability(before, word):
        frequency = (middle(words[word]) + 0.5) / (words.total() + 0.5 * (len(words) + 1))
        if not words[before]:
            return frequency
        following = min(1, middle(pairs[before, word]) / middle(words[before]))
        return (1 - lm.PAIR_WEIGHT) * frequency + lm.PAIR_WEIGHT * following

    for r in lm.held_out_scores(docs, held).collect():
        t = texts[r.doc_id]
        plain = sum(math.log10(probability(*x)) for x in zip([None, *t], t))
        assert r.score == pytest.approx(plain, rel=0.02, abs=0.5)


def test_counting_takes_little_memory():
    numbers = np.random.default_rng(1)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(map(str, numbers.integers(0, 1 << 20, 1000))) for _ in range(1900)]})
    tracemalloc.start()
    for _ in lm._counted(iter([batch]), "text", 8):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 * 1900 * 1001
