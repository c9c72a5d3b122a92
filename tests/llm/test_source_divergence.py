"""Source distances against a plain computation over every term. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from aqzone.llm import source_divergence
from aqzone.llm.source_divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute(rows, least=10, top=10):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        key = lang or "", source or ""
        groups.add(key)
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        counts[key].update(words)
        docs[key[0]].update(set(words))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = sorted(s for g, s in groups if g == lang)
        by_source = {s: counts[lang, s] for s in sources}
        whole = Counter()
        for c in by_source.values():
            whole.update(c)

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(c) for s, c in by_source.items()}
        q = shares(whole)
        for s in sources:
            pairs = sorted((-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            out |= {(lang, s, "pair", o.decode(), -v, r) for r, (v, o) in enumerate(pairs, 1)}
            terms = sorted((-f(p[s][t], q[t]), t.encode()) for t in kept if by_source[s][t] and p[s][t] > q[t])
            out |= {(lang, s, "term", t.decode(), -v, r) for r, (v, t) in enumerate(terms[:top], 1)}
    return out


def made_up(seed, n=600, sources=9):
    rng = random.Random(seed)
    words = [w + x for w in ("Wind", "rain", "öl", "SEA", "日本", "don't", "a1b") for x in ("", "s", "er", "é", "Zed")]
    rows = []
    for i in range(n):
        source = rng.choice([f"s{min(rng.randrange(sources), rng.randrange(sources))}", "ü", ""])
        at = sum(map(ord, source)) % 20
        text = " ".join(rng.choice(words[at:at + 15] + words[:3]) for _ in range(rng.randrange(12)))
        rows.append((i, text, rng.choice(["en", "en", "de"]), source, "clash"))
    return rows


@pytest.mark.parametrize("tile, block", [(16, 65_536), (2, 7)])
def test_equals_plain_computation(spark, monkeypatch, tile, block):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    rows = made_up(tile)
    rows += [(1000, None, "en", None, None), (1001, "wind", None, "s1", None), (1002, "", "xx", "a", None),
             (1003, "once only", "xx", "b", None), (1004, "1 2 3", "en", "wordless", None),
             (None, "wind " * 5000, "de", "s1", None), (1005, "rains", "de", "s1", None), (1005, "rains", "de", "s1", None)]
    got = divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute(rows)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counted_terms_are_sent_in_slices():
    """The terms of a whole block at once would take many times the memory of its text."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters[:6] for b in letters for c in letters for d in letters]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "source": ["web"], "text": [" ".join(words)]})
    sent = list(source_divergence._count(iter([batch])))
    assert max(b.num_rows for b in sent) <= 65_536
    assert sorted(w for b in sent for w in b["term"].to_pylist()) == words
