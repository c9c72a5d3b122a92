"""Toxicity categories by a chain of linear classifiers.

Each category has a logistic model over the presence of telling words and word
beginnings (so that inflected forms count together) and the probabilities of the
categories before it. Later models are trained with
out-of-fold probabilities, so that they see earlier ones as wrong as they will be on
new documents. Words are chosen by document counts over all labelled documents.

Labels often say only that a document is toxic. Its category is then learned: toxic
documents are grouped by the telling words they share, so that each language or manner
of abuse gets a model of its own ahead of the one for toxicity as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.rows import column, free_name, with_struct
from aqzone.llm.words import ALPHANUMERIC_WORDS, Words, split_words, text_blocks
from aqzone.session import ship_package

MAX_LABELLED = 16_384
MAX_WORDS = 256
BEGINNINGS = (4, 5, 6, 7)  # bytes
FOLDS = 5
PENALTY = 1.0
THRESHOLD = 0.5
KINDS = 3


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every word and word beginning."""
    doc, h = zip((words.doc, words.hash), *(words.beginnings(n) for n in BEGINNINGS))
    return np.concatenate(doc), np.concatenate(h)


def _distinct(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once per document."""
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])])[:len(h)]
    return doc[new], h[new]


def presence(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Which terms of the sorted ``vocabulary`` (hashes) each text has."""
    out = np.zeros((len(texts), len(vocabulary)), np.uint8)
    if len(vocabulary):
        doc, h = _terms(split_words(texts, ALPHANUMERIC_WORDS))
        at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
        there = vocabulary[at] == h
        out[doc[there], at[there]] = 1
    return out


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights, intercept last, of a ridge-penalised logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    if not y.any():  # nothing to learn from: the category is never likely
        w[-1] = -30.0
        return w
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def learned_kinds(x: np.ndarray, toxic: np.ndarray, kinds: int = KINDS) -> np.ndarray:
    """A 0/1 column for each kind of toxic row, the most frequent kind first.

    Rows of word presence are grouped by cosine to the mean of their group; the first
    means are rows far from each other, so the result depends on the rows alone. Rows
    without a telling word belong to no kind, and there may be fewer kinds than asked for.
    """
    out = np.zeros((len(x), kinds))
    rows = np.flatnonzero(toxic & x.any(axis=1))
    if not len(rows):
        return out
    unit = x[rows] / np.linalg.norm(x[rows], axis=1, keepdims=True)
    means = unit[[np.argmax(unit @ unit.mean(0))]]
    while len(means) < kinds:
        means = np.vstack([means, unit[np.argmin((unit @ means.T).max(axis=1))]])
    for _ in range(25):
        group = np.argmax(unit @ means.T, axis=1)
        means = np.stack([unit[group == k].sum(0) if (group == k).any() else means[k] for k in range(kinds)])
        means /= np.linalg.norm(means, axis=1, keepdims=True)
    place = np.argsort(np.argsort(-np.bincount(group, minlength=kinds), kind="stable"))
    out[rows, place[group]] = 1
    return out


@dataclass
class Chain:
    """Word hashes and, for each category in order, the weights of its model."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category."""
        out = np.zeros((len(x), 0))
        for w in self.weights:
            z = x @ w[:x.shape[1]] + out @ w[x.shape[1]:-1] + w[-1]
            out = np.column_stack([out, 1 / (1 + np.exp(-np.clip(z, -30, 30)))])
        return out


def fit_chain(categories: Sequence[str], vocabulary: np.ndarray, x: np.ndarray, y: np.ndarray,
              folds: int = FOLDS, penalty: float = PENALTY) -> Chain:
    """Train the models one after the other on word presence ``x`` and labels ``y`` (a column per category)."""
    x, weights, earlier = x.astype(np.float64), [], np.zeros((len(x), 0))
    fold = np.arange(len(x)) % folds
    for j in range(len(categories)):
        inputs = np.column_stack([x, earlier])
        weights.append(_logistic(inputs, y[:, j], penalty))
        unseen = np.zeros(len(x))
        for f in range(folds):
            w = _logistic(inputs[fold != f], y[fold != f, j], penalty)
            unseen[fold == f] = 1 / (1 + np.exp(-np.clip(inputs[fold == f] @ w[:-1] + w[-1], -30, 30)))
        earlier = np.column_stack([earlier, unseen])
    return Chain(tuple(categories), vocabulary, weights)


def telling_words(labelled: DataFrame, categories: Sequence[str], text: str, most: int) -> np.ndarray:
    """Sorted hashes of the ``most`` words whose presence tells most about a category.

    Words are ranked by how many standard deviations their count in documents of a
    category lies above what their overall count leads to expect.
    """
    names = [f"c{i}" for i in range(len(categories))]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text):
            doc, h = _distinct(*_terms(split_words(batch[text], ALPHANUMERIC_WORDS)))
            kinds, at = np.unique(h, return_inverse=True)
            flags = [np.asarray(batch[c]).astype(np.float64)[doc] for c in categories]
            counts = [np.bincount(at, f, len(kinds)).astype(np.int64) for f in (np.ones(len(doc)), *flags)]
            yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), *map(pa.array, counts)],
                                             ["word", "n", *names])

    ship_package(labelled.sparkSession)
    total = labelled.agg(F.count("*"), *(F.sum(column(c)) for c in categories)).first()
    if not total[0]:
        return np.empty(0, np.uint64)
    schema = ", ".join(f"{c} long" for c in ("word", "n", *names))
    counts = (labelled.mapInArrow(counted, schema).groupBy("word")
              .agg(*(F.sum(c).alias(c) for c in ("n", *names))).where("n >= 3"))
    excess = [(F.col(c) - F.col("n") * (t or 0) / total[0]) / F.sqrt(F.col("n") * max(t or 0, 1) / total[0])
              for c, t in zip(names, total[1:])]
    best = counts.orderBy(F.greatest(*excess, F.lit(0.0)).desc(), "word").limit(most)
    return np.sort(np.array([r[0] for r in best.select("word").collect()], np.int64).view(np.uint64))


def train(labelled: DataFrame, categories: Sequence[str], key: str = "doc_id", text: str = "text",
          most_words: int = MAX_WORDS, kinds: int = 0) -> Chain:
    """Train a chain on ``labelled``: key, text and a 0/1 column for each category, in the order of the chain.

    The caller bounds the number of rows; they are reduced to word presence before
    they reach the driver. A category without any positive row gets low probabilities.
    With ``kinds``, the last category's rows are first split into so many learned ones,
    ``kind_1`` and so on, which come first in the chain.
    """
    vocabulary = telling_words(labelled, categories, text, most_words)
    result = T.StructType([T.StructField("x", T.BinaryType())])
    rows = with_struct(labelled, text, free_name(labelled, "words"), result, lambda b: {
        "x": pa.array([r.tobytes() for r in presence(b[text], vocabulary)], pa.binary())}, keep=[key, *categories])
    found = rows.toArrow().sort_by(key)
    x = np.frombuffer(b"".join(r["x"] for r in found.column(found.num_columns - 1).to_pylist()), np.uint8)
    y = np.column_stack([np.asarray(found[c]).astype(np.float64) for c in categories])
    x = x.reshape(len(y), len(vocabulary))
    if kinds:
        categories = (*(f"kind_{k + 1}" for k in range(kinds)), *categories)
        y = np.column_stack([learned_kinds(x, y[:, -1] > 0, kinds), y])
    return fit_chain(categories, vocabulary, x, y)


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text", into: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``into`` of each category's probability. A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = np.concatenate([shared.value.probabilities(presence(batch[text].slice(a, 4096), chain.vocabulary))
                                for a in range(0, batch.num_rows, 4096)])
        return {c: pa.array(found[:, j]) for j, c in enumerate(chain.categories)}

    return with_struct(docs, text, into, T.StructType([T.StructField(c, T.DoubleType()) for c in chain.categories]),
                       compute, keep)


def labelled_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "toxic", most: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the documents to learn from.

    At most ``most`` labelled documents, chosen by a hash of their keys. Null labels are left out.
    """
    chosen = (labels.select(column(key).alias("label_key"), column(label).cast("int").alias("toxic")).dropna()
              .dropDuplicates(["label_key"]).orderBy(F.xxhash64("label_key"), "label_key").limit(most))
    texts = docs.select(column(key).alias("doc_id"), F.coalesce(column(text), F.lit("")).alias("text"))
    return (texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_key"))
            .select("doc_id", "text", "toxic"))


def document_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      threshold: float = THRESHOLD) -> DataFrame:
    """Train on the labelled documents and rate all: ``key``, each category's probability, and ``rejected``.

    A document is rejected if its probability of being toxic, the last of the chain, reaches ``threshold``.
    """
    chain = train(labelled_documents(docs, labels, key, text), ["toxic"], kinds=KINDS)
    into = free_name(docs, "toxicity")
    scores = column(into)
    return (score_toxicity(docs, chain, text, into, keep=[key])
            .select(column(key), *(scores[c].alias(c) for c in chain.categories),
                    (scores["toxic"] >= threshold).alias("rejected")))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The documents that aren't rejected, with their columns as they were."""
    chain = train(labelled_documents(docs, labels, key, text), ["toxic"], kinds=KINDS)
    into = free_name(docs, "toxicity")
    return (score_toxicity(docs, chain, text, into).where(column(into)["toxic"] < threshold)
            .select(*(column(c) for c in docs.columns)))
