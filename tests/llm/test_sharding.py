"""Shards: sizes, slots and copies, also where one text makes up much of the table."""

import random
import zlib
from collections import defaultdict

import pytest

from aqzone.llm.ranges import quantiles, range_of
from aqzone.llm.queries import document_shards
from aqzone.llm.sharding import balanced_shards, write_shards


@pytest.mark.parametrize("hot", [0, 1500])
def test_shards_are_nearly_equal_and_complete(spark, tmp_path, hot):
    rng = random.Random(hot)
    texts = ["é" * rng.randrange(0, 300) + str(i) for i in range(3000)]
    texts += [rng.choice(texts[:50]) for _ in range(100)] + [None, "", ""] + ["same text " * 30] * hot
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    rows = write_shards(docs.repartition(7), f"{tmp_path}/shards").collect()
    size, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.text, r.size) == (texts[r.doc_id], 5)
        size[r.shard] += len(raw) + 1
        slots[r.shard].append(r.slot)
        places[raw].add(r.shard)
    assert len(rows) == len(texts) and set(size) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.03 * sum(size.values()) / 8
    assert all(len(p) == 1 for raw, p in places.items() if not raw.startswith(b"same text"))


def test_small_empty_and_clashing_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", 7, "x"), (1, "a", 7, "x"), (None, None, None, None)],
                                 "`doc id` long, text string, shard int, `slot.1` string")
    found = write_shards(docs, f"{tmp_path}/three")
    assert found.columns == [*docs.columns, "slot", "shard_"]
    assert sorted(map(str, found.select(*docs.columns[1:3]).collect())) == sorted(map(str, docs.select(*docs.columns[1:3]).collect()))
    assert write_shards(docs.limit(0), f"{tmp_path}/none").count() == 0
    assert balanced_shards(docs, into="shard").select("shard.slot").count() == 3


def test_stored_documents(spark, tmp_path):
    spark.createDataFrame([(4, "né"), (5, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(document_shards(spark, str(tmp_path)).collect())
    assert [(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows] == [
        (4, 4, zlib.crc32("né".encode()), "bytes", None), (5, 1, 0, "bytes", None)]


def test_range_search(spark):
    values = spark.range(1000).selectExpr("if(id < 500, 7, id) AS v")
    bounds = quantiles(values, "v", 20)
    assert bounds == sorted(set(bounds)) and {7, 8} <= set(bounds)
    for v, found in values.distinct().select("v", range_of(values["v"], bounds)).collect():
        assert found == sum(b <= v for b in bounds)
