"""Fingerprints bit by bit, close pairs and groups against comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from aqzone.llm import simhash


def fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    s = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def components(ids, prints, bits):
    label = dict(zip(ids, ids))
    for a, b in combinations(ids, 2):
        if (prints[a] ^ prints[b]).bit_count() <= bits and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 7)))
    texts = []
    for _ in range(30):
        base = [word() for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.randrange(1, 5)):
            base = list(base)
            base[rng.randrange(len(base))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(base))
    texts += [None, "", " \t", "ONE", "one", "one two", "\x85 x", texts[0], "w " * 70000]
    docs = spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string").repartition(4)
    prints = {i: fingerprint(t) for i, t in enumerate(texts, 10)}
    expected = components(list(prints), prints, 3)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.group for r in rows} == expected
    kept = simhash.drop_near_duplicates(docs.withColumnRenamed("text", "body"), text="body")
    assert kept.columns == ["doc_id", "body"]
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("count", [1, 10 ** 6, 10 ** 10])
def test_any_number_of_blocks_keeps_close_pairs_together(count):
    masks = simhash.block_masks(count)
    rng = random.Random(count)
    for _ in range(300):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not flipped & m % (1 << 64) for m in masks)


def test_long_chain_is_one_group(spark):
    from aqzone.llm.components import connected_components
    n = 300
    links = spark.createDataFrame([(i + 1, i) for i in range(n)] + [(1000, 999), (5, 2)], "node long, to long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, n + 1)}, 1000: 999}
    assert connected_components(links.limit(0)).count() == 0


def test_empty_table_and_repeated_or_null_keys(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "q")], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.group or 0) for r in simhash.near_duplicate_groups(docs).collect()) == [
        (0, 0), (0, 1), (1, 1), (1, 1)]


def test_one_document_of_each_group_stays_whatever_its_key(spark):
    rows = [(None, "p q r s", "1"), (None, "p q r s", "2"), (7, "a b c", "3"), (7, "a b c", "4"), (None, "a b c", "5"),
            (9, "a b c", "6"), (None, "unlike all others", "7"), (None, None, "8"), (3, "", "9")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, simhash string").coalesce(1))
    assert kept.columns == ["doc_id", "text", "simhash"]
    assert sorted(r["simhash"] for r in kept.collect()) == ["1", "3", "7", "9"]
    assert simhash.drop_near_duplicates(kept.limit(0)).count() == 0
