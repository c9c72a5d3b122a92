"""Quality scores by a similarity-weighted vote of labelled neighbours.

Texts become vectors of what they say and how they are written: frequencies of words (hashed
to a fixed number of terms) and of runs of three character classes, and shares of repeated
words. Latent semantic analysis of the labelled
texts (idf weights and a truncated singular value decomposition) reduces them to a few
dimensions. The labelled vectors, bounded in number, are broadcast; every document is
compared with all of them in blocks, and its nearest ones vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqzone.llm.rows import column, free_name, with_struct
from aqzone.llm.words import WHITESPACE_WORDS, split_words, text_bytes

MAX_LABELLED = 8192
DIMENSIONS = 96
NEIGHBOURS = 25
_DOCS_AT_ONCE = 512

# Character classes: lower case, upper case, digit, part of a non-ASCII character, blank, line end,
# sentence sign, bar, exclamation mark, any other sign.
_CLASSES = np.full(256, 9, np.uint16)
_CLASSES[[*range(0x61, 0x7B)]] = 0
_CLASSES[[*range(0x41, 0x5B)]] = 1
_CLASSES[[*range(0x30, 0x3A)]] = 2
_CLASSES[128:] = 3
_CLASSES[[0x20, 0x09]] = 4
_CLASSES[[0x0A, 0x0D]] = 5
_CLASSES[[ord(c) for c in ".,;:?'\"-"]] = 6
_CLASSES[ord("|")] = 7
_CLASSES[ord("!")] = 8
WORD_TERMS = 512
WORD_WEIGHT = 0.6  # of words beside style
N_TERMS = 1000 + 4 + WORD_TERMS


def document_terms(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the relative frequencies of its terms; zeros for an empty text."""
    raw, offsets = text_bytes(texts)
    kind = _CLASSES[np.frombuffer(raw, np.uint8)]
    out = np.zeros((len(texts), N_TERMS), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b > a:
            k = np.concatenate([[5], kind[a:b], [5]]).astype(np.int64)
            runs = np.bincount(k[:-2] * 100 + k[1:-1] * 10 + k[2:], minlength=1000)
            out[i, :1000] = np.sqrt(runs / (b - a))
    words = split_words(texts, WHITESPACE_WORDS)
    n = np.maximum(words.per_doc, 1)
    again = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])])
    next_to = np.bincount(words.doc, again[:len(words.doc)], len(texts)) / n
    order = np.lexsort((words.hash, words.doc))
    h, d = words.hash[order], words.doc[order]
    seen = np.bincount(d[1:], (h[1:] == h[:-1]) & (d[1:] == d[:-1]), len(texts)) / n
    some = words.per_doc > 0
    for at, share in ((1000, next_to), (1002, seen)):
        out[some, at], out[some, at + 1] = np.sqrt(share[some]), np.sqrt(1 - share[some])
    term = words.doc.astype(np.int64) * WORD_TERMS + (words.hash % np.uint64(WORD_TERMS)).astype(np.int64)
    counts = np.bincount(term, minlength=len(texts) * WORD_TERMS).reshape(-1, WORD_TERMS)
    out[:, 1004:] = WORD_WEIGHT * np.sqrt(counts / n[:, None])
    return out


@dataclass
class Voters:
    """Labelled documents in the latent space, and how to get there."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def latent(self, terms: np.ndarray) -> np.ndarray:
        v = terms @ self.projection
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)

    def score(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by similarity."""
        out = np.full(len(texts), self.prior)
        k = min(neighbours, len(self.labels))
        for a in range(0, len(texts) if k else 0, _DOCS_AT_ONCE):
            terms = document_terms(texts.slice(a, _DOCS_AT_ONCE))
            cosine = self.latent(terms) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0.0).astype(np.float64) ** 8
            total = weight.sum(axis=1)
            vote = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-300)
            out[a:a + len(terms)] = np.where(terms.any(axis=1) & (total > 0), np.clip(vote, 0, 1), self.prior)
        return out


def fit(terms: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Voters:
    """Latent space and voters from the labelled documents' terms. Without any label the prior is a half."""
    if not len(labels):
        return Voters(np.zeros((N_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    idf = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 1
    weighted = (terms * idf).astype(np.float64)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)  # right singular vectors, largest last
    projection = (idf[:, None] * vectors[:, ::-1][:, :dimensions]).astype(np.float32)
    voters = Voters(projection, np.empty(0), labels.astype(np.float64), float(labels.mean()))
    voters.vectors = voters.latent(terms)
    return voters


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int) -> DataFrame:
    """Text and label of at most ``most`` labelled documents, chosen by a hash of their keys."""
    chosen = (labels.select(column(key).alias("label_key"), column(label).cast("int").alias("label")).dropna()
              .dropDuplicates(["label_key"]).orderBy(F.xxhash64("label_key"), "label_key").limit(most))
    texts = docs.select(column(key).alias("key"), column(text).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("key") == F.col("label_key")).select("key", "text", "label")


def train_voters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "quality", most: int = MAX_LABELLED) -> Voters:
    """Learn from at most ``most`` labelled documents; rows with a null label are left out."""
    sample = labelled_sample(docs, labels, key, text, label, most)
    result = T.StructType([T.StructField("terms", T.BinaryType())])
    rows = with_struct(sample, "text", "found", result, lambda b: {
        "terms": pa.array([r.tobytes() for r in document_terms(b["text"])], pa.binary())}, keep=["key", "label"])
    found = rows.select("key", "label", "found.terms").toArrow().sort_by("key")
    terms = np.frombuffer(b"".join(found["terms"].to_pylist()), np.float32).reshape(-1, N_TERMS)
    return fit(terms, np.asarray(found["label"]))


def score_quality(docs: DataFrame, voters: Voters, text: str = "text", into: str = "quality_vote",
                  neighbours: int = NEIGHBOURS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``into`` whose ``score`` is 0 to 1, higher where label 1 is likelier.

    A null or empty text gets the share of label 1 among all labelled documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    return with_struct(docs, text, into, T.StructType([T.StructField("score", T.DoubleType())]),
                       lambda b: {"score": pa.array(shared.value.score(b[text], neighbours))}, keep)


def held_out_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float, key: str = "doc_id",
                     text: str = "text", label: str = "quality") -> DataFrame:
    """Score every document with labels of those alone whose ``held_out`` (of ``key``) is false."""
    voters = train_voters(docs, labels.where(~held_out), key, text, label)
    flag, into = free_name(docs, "held_out"), free_name(docs, "quality_vote")
    docs = docs.select(column(key), column(text), held_out.alias(flag))
    score = column(into)["score"]
    return (score_quality(docs, voters, text, into, keep=[key, flag])
            .select(column(key), column(flag).alias("held_out"), score.alias("score"),
                    (score >= threshold).cast("int").alias("predicted")))
