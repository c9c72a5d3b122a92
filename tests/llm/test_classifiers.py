"""Held-out accuracy of the quality vote and the toxicity chain on made-up documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aqzone.llm import quality, toxicity

WORDS = "river stone house morning letter garden winter paper window bridge quiet market".split()


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: every fourth is shouting, every fifth holds insults in several forms."""
    rng, docs, labels = random.Random(8), [], []
    for i in range(800):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(rng.randrange(20, 80))]
        if i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "stupid", "zorblat", "zorblaten", "zorblats"]))
        text = " ".join(words).capitalize() + "."
        if i % 4 == 0:
            text = " ".join(w.upper() + "!!" for w in words)
        docs.append((i, text, "x", 1.0))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    docs += [(800, None, "x", 0.0), (801, "", "x", 0.0), (802, "the " * 50000, None, None), docs[1]]
    labels += [(900, 1, 1), (901, None, None), labels[0]]
    return (spark.createDataFrame(docs, "doc_id long, text string, toxicity string, score double").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_of_unseen_documents(tables):
    docs, labels = tables
    rows = quality.held_out_quality(docs, labels, F.col("doc_id") % 3 == 0, 0.3).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 800]
    assert sum(r.predicted == (r.doc_id % 4 != 0) for r in unseen) >= 0.97 * len(unseen)


def test_quality_by_words_alone(spark):
    """Made-up texts of one style: nonsense words as long as the real ones mark the bad ones."""
    rng, docs = random.Random(9), []
    nonsense = [w[::-1].translate(str.maketrans("aeiou", "uoiea")) for w in WORDS]
    for i in range(600):
        docs.append((i, " ".join(rng.choice(nonsense if i % 3 == 0 else WORDS) for _ in range(rng.randrange(30, 90))).capitalize() + "."))
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i, _ in docs], "doc_id long, quality int")
    rows = quality.held_out_quality(spark.createDataFrame(docs, "doc_id long, text string"), labels, F.col("doc_id") % 5 == 0, 0.3).collect()
    unseen = [r for r in rows if r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 != 0) for r in unseen) >= 0.97 * len(unseen)


def test_votes_equal_a_plain_recomputation():
    """The score of a text is the weighted share of good ones among its nearest labelled texts."""
    rng = random.Random(4)
    texts = pa.array([" ".join(rng.choice(WORDS) for _ in range(rng.randrange(5, 40))) for _ in range(60)] + ["", None])
    terms, labels = quality.document_terms(texts), np.array([i % 3 != 0 for i in range(62)], int)
    voters = quality.fit(terms[:40], labels[:40], 8)
    for text, row, score in zip(texts.to_pylist(), terms, voters.score(texts, 5)):
        place = row.astype(float) @ voters.projection
        cosine = [float(place @ v / np.linalg.norm(place)) if text else 0.0 for v in voters.vectors]
        near = sorted(range(40), key=lambda i: -cosine[i])[:5]
        weight = [max(cosine[i], 0.0) ** 8 for i in near]
        plain = sum(w * labels[i] for w, i in zip(weight, near)) / sum(weight) if text else labels[:40].mean()
        assert score == pytest.approx(plain, abs=1e-4)


def test_toxicity_of_unseen_documents(tables):
    docs, labels = tables
    rows = toxicity.document_toxicity(docs, labels.where("doc_id % 3 != 0")).collect()
    unseen = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 800]
    assert len(rows) == docs.count()
    assert sum(r.rejected == (r.doc_id % 5 == 0) for r in unseen) >= 0.97 * len(unseen)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {800, 801, 1} <= {r.doc_id for r in kept.collect()}


def test_kinds_are_learned_from_shared_words():
    """Toxic rows use one of two sets of words; three other rows are clean or have no word."""
    rng = np.random.default_rng(2)
    x = np.zeros((103, 12))
    for i in range(100):
        x[i, rng.choice(6, 4, replace=False) + 6 * (i < 30)] = 1
    x[100] = 1
    kinds = toxicity.learned_kinds(x, np.arange(103) != 100, 2)
    assert kinds[:30].tolist() == [[0, 1]] * 30 and kinds[30:100].tolist() == [[1, 0]] * 70
    assert not kinds[100:].any()
    assert toxicity.learned_kinds(x[:2], np.array([True, False]), 3).sum() == 1
    assert not toxicity.learned_kinds(np.zeros((4, 0)), np.ones(4, bool)).any()


def test_without_labels_or_documents(tables):
    docs, labels = tables
    none = labels.limit(0)
    assert {r.score for r in quality.held_out_quality(docs.limit(5), none, F.lit(True), 0.3).collect()} == {0.5}
    assert not any(r.rejected for r in toxicity.document_toxicity(docs.limit(5), none).collect())
    assert quality.held_out_quality(docs.limit(0), labels, F.lit(False), 0.3).count() == 0
    assert toxicity.document_toxicity(docs.limit(0), labels).count() == 0
