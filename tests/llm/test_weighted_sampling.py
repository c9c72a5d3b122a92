"""Edited texts exactly, and collision rates against the generalised Jaccard similarity."""

import hashlib
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from aqzone.llm import weighted_sampling as ws


def jaccard(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return (a & b).total() / (a | b).total() if a or b else 1.0


@pytest.mark.parametrize("bytes_per_range", [1 << 22, 3000])
def test_edits_and_likeness(spark, bytes_per_range):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("the of and né Zeta kappa x1 lorem ipsum".split()) + rng.choice(["", "", "s"])
                      for _ in range(rng.randrange(0, 60))) for _ in range(120)]
    texts += [None, "", texts[3], texts[3], "tail 🙂 end", "long " * 20000]
    keys = rng.sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in ws.edited_fingerprints(docs, bytes_per_range=bytes_per_range).collect()}
    assert set(found) == set(keys)
    by_key = sorted((k, t or "") for k, t in zip(keys, texts))
    errors, by_text = [], {}
    for (k, t), (_, after) in zip(by_key, by_key[1:] + by_key[:1]):
        half = len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        r = found[k]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(t, r.fingerprint) == r.fingerprint
        errors += [r.near_edited - jaccard(t, edited), r.near_next - jaccard(t, after)]
    assert abs(mean(errors)) < 0.03 and max(map(abs, errors)) < 0.45


def test_rate_is_the_weighted_similarity(spark):
    pairs = [("a a a b b c d d d d e", "a b b b c c d d f f"), ("x y", "x z z z"), ("k " * 9, "k k k")]
    # Renamed words give independent samples of one pair.
    rows = [(i * 3 + p, side, " ".join(f"{w}{i}" for w in text.split()))
            for i in range(60) for p, pair in enumerate(pairs) for side, text in enumerate(pair)]
    found = defaultdict(dict)
    for r in ws.signatures(spark.createDataFrame(rows, "k int, side int, text string"), ["k", "side"]).collect():
        found[r.k][r.side] = r.samples
    for p, (a, b) in enumerate(pairs):
        rate = mean(x == y for k, s in found.items() if k % 3 == p for x, y in zip(s[0], s[1]))
        assert abs(rate - jaccard(a, b)) < 0.05


def test_one_and_no_document(spark):
    docs = spark.createDataFrame([(3, "alone here")], "doc_id long, text string")
    row = ws.edited_fingerprints(docs).first()
    assert row.near_next == 1.0 and row.edited_sha256 == hashlib.sha256(b"alonealone").hexdigest()
    assert ws.edited_fingerprints(docs.limit(0)).count() == 0
