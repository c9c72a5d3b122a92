"""Word splitting over Arrow columns against plain regular expressions."""

import re

import numpy as np
import pyarrow as pa
import pytest

from aqzone.llm import words

TEXTS = ["", None, "One  two\tTHREE", "a", " lead and trail ", "x y z", "Ünï-cödé, 中文 ok!", "a" * 3000, "\x85\x1c b",
         "end", "start", "\n\n", "one two three"]
PATTERNS = [(words.WHITESPACE_WORDS, r"[^\x20\x09-\x0D]+"),
            (words.ALPHANUMERIC_WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("table, pattern", PATTERNS)
@pytest.mark.parametrize("first", [0, 2, 7])
def test_words_equal_the_pattern(table, pattern, first):
    column = pa.array(TEXTS).slice(first)
    found = words.split_words(column, table)
    expected = [re.findall(pattern, lower(t)) for t in TEXTS[first:]]
    assert [found.text(i).decode() for i in range(len(found.start))] == sum(expected, [])
    assert found.per_doc.tolist() == [len(e) for e in expected]
    assert found.doc.tolist() == [d for d, e in enumerate(expected) for _ in e]


def test_equal_words_have_equal_hashes_and_others_differ(monkeypatch):
    texts = [f"w{i} w{i % 7} {'z' * (i % 90)}" for i in range(2000)]
    one = words.split_words(pa.array(texts), words.WHITESPACE_WORDS)
    monkeypatch.setattr(words, "_HASH_BLOCK", 64)
    words._powers.cache_clear()
    two = words.split_words(pa.array(texts), words.WHITESPACE_WORDS)
    words._powers.cache_clear()
    assert np.array_equal(one.hash, two.hash)
    strings = [one.text(i) for i in range(len(one.start))]
    assert len(set(strings)) == len(np.unique(one.hash)) == len(set(zip(strings, one.hash.tolist())))


def test_blocks_hold_every_row_once():
    batch = pa.record_batch({"text": ["abc", None, "", "x" * 50, "de"], "n": [1, 2, 3, 4, 5]})
    blocks = list(words.text_blocks(iter([batch]), size=4))
    assert sum((b["n"].to_pylist() for b in blocks), []) == [1, 2, 3, 4, 5]
    assert len(blocks) > 1
