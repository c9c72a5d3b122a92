"""Conversation tries against a plain grouping of all openings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from aqzone.llm.conversation_trie import conversation_trie, count_words

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def brute(rows, others=()):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), (role or "", text or "")))
    paths = {c: tuple(t for _, t in sorted(turns[c], key=lambda t: t[0])) for c in {*turns, *others}}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = lambda x: [y for y in members if len(y) == len(x) + 1 and y[:-1] == x]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in convs if paths[c] == node)))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                 sum(not children(x) for x in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def same(spark, rows, container, others=None):
    df = spark.createDataFrame(rows, SCHEMA)
    ids = None if others is None else spark.createDataFrame([(i,) for i in others], "conv_id long")
    got = conversation_trie(df, ids, container=container).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute(rows, others or ())


def talk(seed, n):
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "two words", "", None, " a\tb\nc "]), "x")
            for c in range(n) for t in range(rng.randrange(6))]


@pytest.mark.parametrize("container", [1, 4, 1024])
def test_equals_plain_grouping(spark, container):
    rows = talk(container, 60)
    rows += [(100 + i, t, "user", f"t{t}", None) for i in range(25) for t in range(i)]  # each longer than the one before
    rows += [(200 + i, t, "user", "same", None) for i in range(30) for t in range(3)]  # copies
    rows += [(300, None, "user", "first", None), (300, -1, "user", "second", None), (None, 0, "user", "lost", None)]
    rows += [(301, t, "user", f"long {t % 7}", None) for t in range(200)]
    same(spark, rows, container, others=[5, 999, 1000])


def test_only_copies_and_only_turnless(spark):
    rows = [(i, t, "user", "same", None) for i in range(12) for t in range(2)]
    same(spark, rows, 3)
    same(spark, [], 3, others=range(9))


def test_empty(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_turn_numbers_give_one_fixed_order(spark):
    rows = [(1, 0, "user", "a", None), (1, 0, "user", "b", None), (2, 0, "user", "b", None), (2, 0, "user", "a", None)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in got) == [(0, 2), (1, 2), (2, 2)]


def test_words(spark):
    texts = ["", " ", "a", " a", "a ", " a  b ", "a\x0bb\x0cc\rd", "ü ö x", "x" * 100_000 + " y"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(count_words("t")).collect()
    assert [r[0] for r in got] == [len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
