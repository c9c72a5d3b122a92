"""Benchmark passages found by the shift-table search against plain comparison of all windows."""

import random
import re

import pytest

from aqzone.llm.decontamination import find_benchmark_text, remove_contaminated

DOCS = "doc_id long, text string, lang string, contamination string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    w, hit, names = words(text), set(), set()
    for name, item in items:
        i = words(item)
        n = min(len(i), window)
        for p in {tuple(i[k:k + n]) for k in range(len(i) - n + 1)} if n else ():
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) == p:
                    hit.update(range(at, at + n))
                    if name is not None:
                        names.add(name)
    return len(w), hit, sorted(names)


@pytest.mark.parametrize("window, block_bytes", [(4, 1 << 20), (10, 1 << 20), (4, 60)])
def test_equals_comparison_of_all_windows(spark, window, block_bytes):
    rng = random.Random(window)
    vocabulary = ["a", "of", "the", "Und", "né", "x1", "zeta", "中文"]
    text = lambda n: rng.choice([" ", ", ", "--"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(str(i % 9), text(rng.randrange(1, 16))) for i in range(12)] + [("n", None), ("e", ""), (None, "q r s t u")]
    items.append(("long", text(40)))
    docs = [(i, text(rng.randrange(1, 60)), "en", "kept?") for i in range(60)]
    docs += [(60, None, None, None), (61, "", "en", None), (62, "...", "en", None), (63, "Q r S, t u", None, None),
             (64, "pure " * 700 + items[-1][1] + " pure" * 900, "en", None), docs[3]]
    table = spark.createDataFrame(docs, DOCS).repartition(3)
    found = find_benchmark_text(table, spark.createDataFrame(items, "item_id string, text string"), window=window,
                                keep=["doc_id", "text"], block_bytes=block_bytes).collect()
    assert len(found) == len(docs)
    for r in found:
        hit = {i for h in r.contamination["hits"] for i in range(h["start"], h["end"])}
        assert (r.contamination["n_words"], hit, r.contamination["items"]) == brute(r.text, items, window), r


def test_clean_documents_keep_all_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", "en", "x"), (2, "four", None, None), (3, None, "de", "y")], DOCS)
    benchmark = spark.createDataFrame([(7, "TWO three")], "item_id long, text string")
    assert sorted(remove_contaminated(docs, benchmark).collect()) == sorted(docs.where("doc_id != 1").collect())
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 3
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
