"""Token ids, cuts and both ways of packing, by exact round trips."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aqzone.llm import packing, queries, token_matrices, tokenizer


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    signs = ["the ", "don't", "  ", "\n", "é", "中文", "1234", "!!", "zq", " a", "\t", "'ll", "\x85", "🙂", "<|endof"]
    out = ["".join(rng.choice(signs) for _ in range(rng.choice([3, 40, 400]))) for _ in range(120)]
    return [*out, None, "", " ", out[3], out[3], "word " * 9000, "x" * 5000]


@pytest.fixture(scope="module")
def ids(texts):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*known.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_ids_equal_the_tokenizers_library(texts, ids):
    found, lengths = tokenizer.token_ids(pa.array(texts), tokenizer.default_ranks())
    assert found.tolist() == sum(ids, [])
    assert lengths.tolist() == [len(i) for i in ids]


def test_added_token_and_long_blanks():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    end, blank = "<|endoftext|>", lambda n: "".join(rng.choice(" \n\t\u3000\xa0\x85") for _ in range(n))
    texts = [end, f"a {end} b", end + end, f"\n {end}\n\nc", blank(20_000), f"a{blank(20_000)}b", f"a{blank(12_000)} b{' ' * 12_000}",
             f"{' ' * 12_000}{end}x{chr(10) * 12_000}!", f"1{' ' * 10_000}\x1c1", f"x{' ' * 9_999}y"]
    for text in texts:
        assert tokenizer.encode(text, tokenizer.encoding(tokenizer.default_ranks())) == known.encode(text, add_special_tokens=False).ids
    million = tokenizer.encode(" " * 3_000_000 + "end", tokenizer.encoding(tokenizer.default_ranks()))
    assert million == [220] * 2_999_999 + known.encode(" end", add_special_tokens=False).ids


def test_packed_pieces_cover_documents_and_fill_sequences(spark, texts, ids):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert len(own) == r.length and np.frombuffer(r.ids, "<u4").tolist() == own
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for doc, p in pieces.items():
        p.sort()
        assert [x[0] for x in p] == list(range(len(p)))
        assert [x[1] for x in p] == [sum(y[2] for y in p[:k]) for k in range(len(p))]
        assert sum(x[2] for x in p) == len(ids[doc]) and all(x[2] == 256 for x in p[1:])
    for s in sequences.values():
        s.sort()
        assert [x[0] for x in s] == [sum(y[1] for y in s[:k]) for k in range(len(s))]
        assert sum(x[1] for x in s) <= 256
    assert len(sequences) <= 1.05 * sum(map(len, ids)) / 256 + 1


def test_packed_sequences_report_checksums_of_the_ids(spark, texts, ids, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.packed_sequences(spark, str(tmp_path)).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert len(own) == r.length and r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())


def test_sum_of_squares_chooses_the_smallest_sum():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 13, 200)
    sequence, offset = packing.sum_of_squares(lengths, 12)
    level: dict[int, int] = {}
    total = lambda fill: sum(n * n for n in np.bincount([12 - f for f in fill.values() if f < 12], minlength=1))
    for size, at, start in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        options = [{**level, k: f + size} for k, f in level.items() if f + size <= 12] + [{**level, -1: size}]
        best = min(map(total, options))
        assert level.get(at, 0) == start
        level[at] = start + size
        assert level[at] <= 12 and total(level) == best


def test_best_fit_takes_the_smallest_gap():
    lengths = np.random.default_rng(4).integers(1, 33, 500)
    row, offset = token_matrices.best_fit_decreasing(lengths, 32)
    fill: dict[int, int] = {}
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [32 - f for f in fill.values() if f + lengths[i] <= 32]
        assert 32 - offset[i] == min(fitting, default=32)
        assert fill.get(row[i], 0) == offset[i]
        fill[row[i]] = offset[i] + lengths[i]


@pytest.mark.parametrize("buffer_tokens", [1000, 1 << 20])
def test_matrices_give_back_every_document(spark, texts, ids, buffer_tokens):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = token_matrices.matrices(docs, row_tokens=128, matrix_rows=4, pad_id=9, buffer_tokens=buffer_tokens).collect()
    found = defaultdict(dict)
    for r in rows:
        matrix, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(matrix) == len(positions) == r.n_rows * 128 == r.segment_ends[-1]
        for s, a, b in zip(r.segments, r.segment_ends[:-1], r.segment_ends[1:], strict=True):
            assert b - a == s["length"] and a // 128 == (b - 1) // 128
            assert positions[a:b].tolist() == list(range(b - a))
            if s["key"] is None:
                assert set(matrix[a:b].tolist()) == {9} and s["start"] == -1
            else:
                found[s["key"]][s["start"]] = matrix[a:b].tolist()
    assert len({r.matrix_id for r in rows}) == len(rows)
    assert {k: sum((p[s] for s in sorted(p)), []) for k, p in found.items()} == dict(enumerate(ids))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0
    assert token_matrices.matrices(docs).count() == 0
